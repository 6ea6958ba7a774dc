"""Jobs that ingest economic and weather indicators, and join and correlate them with prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.dates import parse_month_param, parse_date_param
from pricewright.operators.history import deduplicate_bars
from pricewright.operators.indicators import (
    FIRST_INDICATOR_MONTH,
    IndicatorSpine,
    monthly_readings,
    strongest_correlations,
)
from pricewright.operators.specs import HORIZONS
from pricewright.plans.inputs import REFERENCE_DATE, Day, load_bars, load_spine
from pricewright.runtime import run_concurrently
from pricewright.sources.readers import read_indicator_files
from pricewright.sources.tables import Source, InputTables


def indicator_spine(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    first_month: Day = FIRST_INDICATOR_MONTH,
) -> DataFrame:
    """Return the model indicators on a complete monthly date spine."""
    tables = InputTables(spark, source).indicators
    end_month = parse_month_param(reference_date)
    start_month = parse_date_param(first_month)
    return IndicatorSpine.build(spark, tables, end_month, start_month).months


def ingest_indicator_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    reference_date: Day = REFERENCE_DATE,
    first_month: Day = FIRST_INDICATOR_MONTH,
) -> DataFrame:
    """Validate the indicator files and merge all their columns by month, in long format."""
    tables = read_indicator_files(spark, paths)
    return monthly_readings(
        spark, tables, parse_date_param(first_month), parse_month_param(reference_date)
    )


def indicator_lag_join(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    lag_months: int = 2,
) -> DataFrame:
    """Join each bar with the indicators from exactly ``lag_months`` calendar months earlier."""
    bars, spine = run_concurrently(
        spark,
        lambda: load_bars(spark, source, reference_date),
        lambda: load_spine(spark, source, reference_date),
    )
    return spine.attach(bars.rows, lag_months).select(
        "grain_id", "seq", "dt", "source_dt", "v_mean", spine.as_columns()
    )


def indicator_lag_correlation(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Return the three most strongly correlated indicators per series at each horizon's lag."""
    prices = InputTables(spark, source).prices
    month = parse_month_param(reference_date)
    bars, spine = run_concurrently(
        spark,
        lambda: deduplicate_bars(prices, month, fan_out=len(HORIZONS)),
        lambda: load_spine(spark, source, month),
    )
    return strongest_correlations(bars.rows, spine, HORIZONS, min_pairs=24, keep=3)
