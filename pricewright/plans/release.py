"""Validate forecasts before release and calibrate their prediction intervals on past errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.bands import Z_90
from pricewright.operators import release
from pricewright.operators.archive import get_actual_prices, with_target_date
from pricewright.operators.specs import accepted
from pricewright.runtime import materialize_lookup, materialize, new_temp_path
from pricewright.sources import csv_files, schemas
from pricewright.sources.files import save_tables_atomically
from pricewright.sources.tables import Source, InputTables

_BOUND_TOLERANCE = 1e-6


def forecast_release_check(
    spark: SparkSession,
    source: Source,
    forecasts: DataFrame | None = None,
    factor: float = 5.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each run in ``forecasts`` (default: the archive) against the plan and price history.

    Atomically writes three outputs: valid forecasts as CSV to ``released``, all others with their
    status to ``quarantine``, and the keys of each run's missing forecasts to ``missing``. Returns
    the results of :func:`~pricewright.operators.release.validate_forecasts`.
    """
    tables = InputTables(spark, source)
    key = release.FORECAST_KEY
    input_df = tables.forecast_archive if forecasts is None else forecasts
    deduplicated = input_df.select(*schemas.FORECASTS).distinct()
    validated = release.validate_forecasts(
        deduplicated, accepted(tables.plan()), tables.prices, factor
    )
    results = materialize(validated)
    with_status = deduplicated.join(results.select(*key, "status"), key)
    outputs = {
        "released": csv_files.forecast_export(with_status.where("status = 'ok'")).write,
        "quarantine": with_status.where("status != 'ok'"),
        "missing": results.where("status = 'missing'").select(*key),
    }
    save_tables_atomically(
        spark, output_dir or new_temp_path(spark, "release"), outputs
    )
    return results


def calibrated_forecast_bands(
    spark: SparkSession,
    source: Source,
    coverage: float = 0.9,
    output_dir: str | None = None,
) -> DataFrame:
    """Calibrate each archived forecast's interval on the errors known as of its snapshot date.

    Falls back to 1.645 sigmas when no errors were known. The new intervals are written as CSV, and
    ``inside`` flags whether they contain the actual price. The archive is not modified.
    """
    tables = InputTables(spark, source)
    forecasts = with_target_date(tables.forecast_archive.distinct())
    actuals = get_actual_prices(tables.prices)
    with_actuals = materialize(
        forecasts.join(actuals, ["grain_id", "target_dt"], "left")
    )
    multipliers = materialize_lookup(
        release.point_in_time_multipliers(with_actuals, coverage)
    )
    margin = f"z * greatest({release.SIGMA}, 0D)"
    calibrated = (
        with_actuals.join(multipliers, ["snapshot_dt", "h"], "left")
        .fillna({"n_scores": 0, "z": Z_90})
        .selectExpr(
            "*",
            f"greatest(pred - {margin}, 0D) AS new_min",
            f"pred + {margin} AS new_max",
        )
    )
    export_df = calibrated.withColumns(
        {"pred_min": calibrated.new_min, "pred_max": calibrated.new_max}
    )
    csv_files.write_forecasts(
        export_df, output_dir or new_temp_path(spark, "calibrated-forecasts")
    )
    is_covered = (
        f"actual BETWEEN new_min - {_BOUND_TOLERANCE} AND new_max + {_BOUND_TOLERANCE}"
    )
    return calibrated.selectExpr(
        *schemas.FORECASTS,
        "n_scores",
        "z",
        "new_min",
        "new_max",
        "actual",
        f"{is_covered} AS inside",
    )
