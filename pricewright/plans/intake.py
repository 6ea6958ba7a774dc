"""Ingestion jobs and data quality checks for prices, quotes and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.dates import parse_month_param
from pricewright.operators import bars, deliveries, quality
from pricewright.plans.inputs import REFERENCE_DATE, Day, load_bars
from pricewright.runtime import new_temp_path
from pricewright.sources.files import save_table, save_tables_atomically
from pricewright.sources.tables import Source, InputTables


def clean_history(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Return deduplicated bars before the reference month, numbered by date within each series."""
    return load_bars(spark, source, reference_date).rows


def monthly_bars(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Aggregate raw quotes into monthly bars and write them with the price history schema."""
    aggregated = bars.roll_up(InputTables(spark, source).quotes)
    return save_table(aggregated, output_dir or new_temp_path(spark, "monthly-bars"))


def approx_quote_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each bar's approximate median, p5, p95 and market count to detect skewed means."""
    return bars.quote_quantiles(
        InputTables(spark, source).quotes, (5, 50, 95), accuracy=400
    )


def delivery_intake(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write valid deliveries to ``accepted``, the rest to ``quarantine``; return each status."""
    raw_df = InputTables(spark, source).deliveries
    output_path = output_dir or new_temp_path(spark, "intake")
    outputs = {
        "accepted": deliveries.accepted_bars(raw_df).distinct(),
        "quarantine": deliveries.rejected(raw_df),
    }
    accepted, rejected = save_tables_atomically(spark, output_path, outputs).values()
    statuses = accepted.selectExpr(
        "delivery_id", "grain_id", "raw_dt", "dt AS bar_month", "'ok' AS status"
    )
    return statuses.union(
        rejected.withColumnRenamed("dt", "raw_dt").select(*statuses.columns)
    )


def series_coverage(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Report each series' date range, gaps and staleness, and whether it is configured."""
    tables = InputTables(spark, source)
    return quality.coverage(
        tables.prices, tables.series_spec, parse_month_param(reference_date)
    )


def conflicting_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Find dates with conflicting bars, which remain after deduplication and shift later lags."""
    return quality.find_conflicts(InputTables(spark, source).prices)


def bar_quality_checks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that fail monthly bar validation and return violation counts per rule."""
    invalid_bars = quality.offending_bars(InputTables(spark, source).prices)
    output_path = output_dir or new_temp_path(spark, "offending-bars")
    return quality.count_violations_per_rule(save_table(invalid_bars, output_path))
