"""Jobs that upsert into the forecast archive, export it and evaluate its accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit, percentile_approx

from pricewright.functions.dates import parse_month_param
from pricewright.functions.metrics import error_metrics, mape, relative_error
from pricewright.models.store import forecast_with_stored
from pricewright.operators import archive
from pricewright.operators.features import HOLDOUT_ROWS
from pricewright.operators.history import deduplicate_bars
from pricewright.operators.lags import naive_errors
from pricewright.operators.ranking import top_n_per_group
from pricewright.operators.specs import HORIZONS
from pricewright.plans.inputs import REFERENCE_DATE, Day, load_inputs
from pricewright.runtime import new_temp_path
from pricewright.sources import csv_files, schemas
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.tables import Source, InputTables


def forecast_csv_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV, partitioned by reference month, and return the written lines."""
    output_path = output_dir or new_temp_path(spark, "archive-export")
    forecasts_df = InputTables(spark, source).forecast_archive.distinct()
    csv_files.write_forecasts(forecasts_df, output_path, by_snapshot=True)
    return csv_files.read_forecast_records(spark, output_path)


def forecast_archive_upsert(
    spark: SparkSession,
    source: Source,
    reference_dates: Sequence[Day] = (date(2024, 11, 1), REFERENCE_DATE),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert forecasts from stored models into a copy of the archive, one run per reference date.

    Each run replaces all existing forecasts with the same reference month and series.
    """
    tables = InputTables(spark, source)
    schema = {**schemas.FORECASTS, "origin": "string"}
    output_path = output_dir or new_temp_path(spark, "archive")
    table = KeyedTable(spark, output_path, schema, ["snapshot_dt", "grain_id"])
    table.create(
        tables.forecast_archive.distinct().withColumn("origin", lit("archive"))
    )
    for reference_date in reference_dates:
        inputs = load_inputs(spark, source, reference_date)
        forecasts_df = forecast_with_stored(inputs, tables.stored_models)
        table.replace(forecasts_df.withColumn("origin", lit("new")))
    return table.read()


def published_forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute forecast MAPE, RMSE, normalised RMSE, MAE and R squared per series and horizon."""
    per_model = _load_forecasts_with_actuals(InputTables(spark, source)).groupBy(
        "grain_id", "h"
    )
    return per_model.agg(count("*").alias("n"), *error_metrics("actual", "pred"))


def published_band_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the coverage of the published 90% prediction intervals per run and horizon."""
    return archive.band_coverage(
        _load_forecasts_with_actuals(InputTables(spark, source))
    )


def band_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the sigma multipliers that give 90% and 95% empirical coverage, per horizon."""
    return archive.calibrated_multipliers(
        _load_forecasts_with_actuals(InputTables(spark, source)), (90, 95)
    )


def forecast_skill_vs_naive(spark: SparkSession, source: Source) -> DataFrame:
    """Compare published forecasts with a naive baseline: the last price known at forecast time."""
    tables = InputTables(spark, source)
    return archive.skill_vs_naive(tables.forecast_archive, tables.prices)


def forecast_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute forecast revisions between consecutive runs, per series and target month."""
    return archive.compute_revisions(InputTables(spark, source).forecast_archive)


def worst_forecast_series(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` series with the highest MAPE in each run, as candidates for retuning."""
    tables = InputTables(spark, source)
    errors_df = (
        _load_forecasts_with_actuals(tables)
        .groupBy("snapshot_dt", "grain_id")
        .agg(count("*").alias("n"), mape("actual", "pred").alias("mape"))
    )
    return (
        top_n_per_group(errors_df, ["snapshot_dt"], [desc("mape"), "grain_id"], top_n)
        .join(tables.series_spec, "grain_id", "left")
        .select("snapshot_dt", "place", "grain_id", "product", "n", "mape")
    )


def approx_error_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate p50, p90 and p99 relative errors of published forecasts per horizon."""
    quantiles = percentile_approx(
        relative_error("actual", "pred"), [0.5, 0.9, 0.99], 10_000
    )
    return (
        _load_forecasts_with_actuals(InputTables(spark, source))
        .groupBy("h")
        .agg(count("*").alias("n"), quantiles.alias("errors"))
        .selectExpr(
            "h", "n", "errors[0] AS p50", "errors[1] AS p90", "errors[2] AS p99"
        )
    )


def naive_baseline_errors(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Compute the holdout errors of the naive and seasonal naive baselines."""
    bars_df = deduplicate_bars(
        InputTables(spark, source).prices, parse_month_param(reference_date)
    ).rows
    return naive_errors(bars_df, HORIZONS, HOLDOUT_ROWS)


def _load_forecasts_with_actuals(tables: InputTables) -> DataFrame:
    return archive.join_actuals(tables.forecast_archive, tables.prices)
