"""Compare published forecasts with actual prices and across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    avg,
    col,
    count,
    expr,
    lag,
    last,
)

from pricewright.functions.bands import Z_90
from pricewright.operators.history import drop_null_keys
from pricewright.operators.ranking import rank_by_range_partition


def get_actual_prices(prices: DataFrame) -> DataFrame:
    """Average the distinct bar means into an ``actual`` price per series and ``target_dt``."""
    return (
        drop_null_keys(prices)
        .where("v_mean IS NOT NULL")
        .groupBy("grain_id", col("dt").alias("target_dt"))
        .agg(expr("avg(DISTINCT v_mean) AS actual"))
    )


def with_target_date(forecasts: DataFrame) -> DataFrame:
    """Add ``target_dt``, the month being forecast."""
    return forecasts.withColumn("target_dt", add_months("snapshot_dt", "h"))


def join_actuals(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Deduplicate forecasts and inner join the ``actual`` price for their target month."""
    return with_target_date(forecasts.distinct()).join(
        get_actual_prices(prices), ["grain_id", "target_dt"]
    )


def last_known_prices(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``last_known``, the latest price per series strictly before each ``snapshot_dt``.

    This as-of join unions runs with prices, giving at most two rows per series and date, then
    forward-fills the price. A non-equi join on ``<`` would match every run to every earlier bar.
    """
    runs = forecasts.selectExpr("grain_id", "snapshot_dt AS day").distinct()
    actuals = get_actual_prices(prices).withColumnRenamed("target_dt", "day")
    fill_window = Window.partitionBy("grain_id").orderBy(
        "day", asc_nulls_first("actual")
    )
    return (
        runs.unionByName(actuals, allowMissingColumns=True)
        .withColumn("last_known", last("actual", ignorenulls=True).over(fill_window))
        .where("actual IS NULL AND last_known IS NOT NULL")
        .selectExpr("grain_id", "day AS snapshot_dt", "last_known")
    )


def band_coverage(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute prediction interval coverage per run and horizon. Bounds are inclusive."""
    return forecasts_with_actuals.groupBy("snapshot_dt", "h").agg(
        count("*").alias("n"),
        expr("count_if(actual < pred_min) AS n_below"),
        expr("count_if(actual >= pred_min AND actual <= pred_max) AS n_inside"),
        expr("count_if(actual >= pred_min AND actual > pred_max) AS n_above"),
        expr("count_if(pred_min = 0) AS n_floored"),
        expr("avg(double(actual >= pred_min AND actual <= pred_max)) AS coverage"),
        expr("avg(IF(pred > 0, (pred_max - pred_min) / pred, NULL)) AS mean_rel_width"),
    )


def calibrated_multipliers(
    forecasts_with_actuals: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact sigma multiplier ``z_NN`` that covers NN% of actuals for each horizon.

    There are only a few horizons, so ranking uses range partitions to avoid one task per horizon.
    """
    scores = (
        forecasts_with_actuals.withColumn(
            "sigma", (col("pred_max") - col("pred")) / Z_90
        )
        .where("sigma > 0")
        .selectExpr(
            "h", "abs(actual - pred) / sigma AS score", "grain_id", "snapshot_dt"
        )
    )
    ranked = rank_by_range_partition(scores, ["h"], ["score"]).withColumnRenamed(
        "group_size", "n"
    )
    multipliers = (
        expr(f"min(IF(rank * 100 >= n * {percentile}, score, NULL)) AS z_{percentile}")
        for percentile in percentiles
    )
    return ranked.groupBy("h", "n").agg(*multipliers)


def skill_vs_naive(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare forecast MAE with a naive last-known-price baseline, per series and horizon."""
    return (
        join_actuals(forecasts, prices)
        .join(last_known_prices(forecasts, prices), ["grain_id", "snapshot_dt"])
        .selectExpr(
            "*", "abs(actual - pred) AS own", "abs(actual - last_known) AS naive"
        )
        .groupBy("grain_id", "h")
        .agg(
            count("*").alias("n"),
            avg("own").alias("mae"),
            avg("naive").alias("naive_mae"),
            expr("1 - try_divide(avg(own), avg(naive)) AS skill"),
            expr("count_if(naive - own > 1e-6) AS n_wins"),
        )
    )


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Compute each forecast's change from the previous run for the same series and target month."""
    run_window = Window.partitionBy("grain_id", "target_dt").orderBy("snapshot_dt")
    return (
        with_target_date(forecasts)
        .groupBy("grain_id", "target_dt", "snapshot_dt", "h")
        .agg(expr("avg(DISTINCT pred) AS pred"))
        .withColumns(
            {
                f"prev_{name}": lag(name).over(run_window)
                for name in ("snapshot_dt", "pred")
            }
        )
        .selectExpr(
            "*",
            "pred - prev_pred AS revision",
            "try_divide(pred - prev_pred, abs(prev_pred)) AS rel_revision",
        )
    )


def published_bands(forecasts: DataFrame) -> DataFrame:
    """Return one interval per run, series and horizon, using the widest bounds across reruns."""
    merged_bands = forecasts.groupBy("snapshot_dt", "grain_id", "h").agg(
        F.min("pred_min").alias("pred_min"), F.max("pred_max").alias("pred_max")
    )
    return with_target_date(merged_bands)


def find_band_breaches(bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Return delivered ``bars`` outside their month's prediction ``bands``, one row per run."""
    return (
        bars.selectExpr(
            "delivery_id", "grain_id", "dt AS target_dt", "v_mean AS actual"
        )
        .join(bands, ["grain_id", "target_dt"])
        .where("actual < pred_min OR actual > pred_max")
        .selectExpr(
            "delivery_id",
            "snapshot_dt",
            "grain_id",
            "h",
            "target_dt",
            "actual",
            "pred_min",
            "pred_max",
            "IF(actual < pred_min, 'below', 'above') AS side",
            "IF(actual < pred_min, pred_min - actual, actual - pred_max) AS excess",
        )
    )
