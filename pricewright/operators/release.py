"""Pre-release forecast validation and prediction interval calibration from historical errors."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, last, lit, row_number

from pricewright.functions.bands import Z_90
from pricewright.operators.history import drop_null_keys
from pricewright.operators.ranking import rank_by_range_partition
from pricewright.runtime import materialize_lookup, materialize

FORECAST_KEY = ["snapshot_dt", "grain_id", "h"]
SIGMA = f"(pred_max - pred) / {Z_90}D"

_SCORES_PER_BUCKET = 65_536


def validate_forecasts(
    forecasts: DataFrame, models: DataFrame, prices: DataFrame, max_ratio: float
) -> DataFrame:
    """Assign a ``status`` per run to every series and ``h`` in the run or the planned ``models``.

    ``forecasts`` must be deduplicated. The first matching status applies: ``missing``,
    ``unplanned``, ``conflicting``, ``bad_band``, ``stale`` (no price in the month before the run),
    ``implausible`` (off from that price by more than a factor of ``max_ratio``), otherwise ``ok``.
    """
    run_dates = [
        month for (month,) in forecasts.select("snapshot_dt").distinct().collect()
    ]
    planned = models.selectExpr(
        "grain_id", "horizon - 1 AS h", "true AS is_planned"
    ).withColumn("snapshot_dt", explode(lit(run_dates).cast("array<date>")))
    forecast_stats = forecasts.groupBy(*FORECAST_KEY).agg(
        count("*").alias("n_versions"),
        expr("IF(count(*) = 1, max(pred), NULL) AS pred"),
        expr(
            "count_if(0 <= pred_min AND pred BETWEEN pred_min AND pred_max) AS n_sound"
        ),
    )
    joined = forecast_stats.join(planned, FORECAST_KEY, "full").fillna(
        {"n_versions": 0}
    )
    status = f"""
        CASE WHEN n_versions = 0 THEN 'missing' WHEN is_planned IS NULL THEN 'unplanned'
             WHEN n_versions > 1 THEN 'conflicting' WHEN n_sound = 0 THEN 'bad_band'
             WHEN last_dt IS NULL OR last_dt < add_months(snapshot_dt, -1) THEN 'stale'
             WHEN pred > {max_ratio}D * last_price OR {max_ratio}D * pred < last_price THEN 'implausible'
             ELSE 'ok' END AS status"""
    return joined.join(
        _get_last_known_prices(joined, prices), ["snapshot_dt", "grain_id"]
    ).selectExpr(*FORECAST_KEY, "n_versions", "pred", "last_dt", "last_price", status)


def point_in_time_multipliers(forecasts: DataFrame, coverage: float) -> DataFrame:
    """Compute ``z``, the exact ``coverage`` quantile of ``n_scores`` errors, per run and ``h``.

    ``forecasts`` must include ``target_dt`` and ``actual``. Errors are measured in sigmas and only
    count for runs later than both their own run and their target date. Each ``h`` is sorted once,
    across tasks, and split into rank buckets. Cumulative bucket counts locate each run's quantile,
    so only one bucket has to be ranked per run.
    """
    quantile = Fraction(coverage).limit_denominator(1_000_000)
    if not 0 < quantile <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    scores = forecasts.where(f"actual IS NOT NULL AND {SIGMA} > 0").selectExpr(
        "h",
        "grain_id",
        f"abs(actual - pred) / ({SIGMA}) AS score",
        "greatest(snapshot_dt, target_dt) AS known_dt",
    )
    bucket = expr(f"rank div {_SCORES_PER_BUCKET} AS stretch")
    ranked = rank_by_range_partition(scores, ["h"], ["score"]).select(
        "h", bucket, "score", "known_dt"
    )
    run_key = ["snapshot_dt", "h"]
    ranked = materialize(ranked)
    run_window = Window.partitionBy(*run_key)
    target_rank = (
        f"(n_scores * {quantile.numerator} - 1) div {quantile.denominator} + 1"
    )
    quantile_buckets = (
        ranked.groupBy("h", "stretch", "known_dt")
        .count()
        .join(materialize_lookup(forecasts.select(*run_key).distinct()), "h")
        .where("known_dt < snapshot_dt")
        .groupBy(*run_key, "stretch")
        .agg(F.sum("count").alias("n"))
        .withColumn("n_scores", F.sum("n").over(run_window))
        .withColumn(
            "place",
            expr(f"{target_rank} + n") - F.sum("n").over(run_window.orderBy("stretch")),
        )
        .where("place BETWEEN 1 AND n")
    )
    return (
        ranked.join(materialize_lookup(quantile_buckets), ["h", "stretch"])
        .where("known_dt < snapshot_dt")
        .withColumn("own_place", row_number().over(run_window.orderBy("score")))
        .where("own_place = place")
        .selectExpr(*run_key, "n_scores", "score AS z")
    )


def _get_last_known_prices(forecast_keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each series' latest positive price before each run (as-of join by forward fill)."""
    runs = forecast_keys.selectExpr("grain_id", "snapshot_dt AS dt").distinct()
    grouped_prices = (
        drop_null_keys(prices).where("v_mean > 0").groupBy("grain_id", "dt")
    )
    bars = grouped_prices.agg(
        expr("struct(dt AS last_dt, max(v_mean) AS last_price) AS bar")
    )
    as_of_window = Window.partitionBy("grain_id").orderBy("dt", col("bar").isNotNull())
    return (
        runs.unionByName(bars, allowMissingColumns=True)
        .withColumn("latest", last("bar", ignorenulls=True).over(as_of_window))
        .where("bar IS NULL")
        .selectExpr("dt AS snapshot_dt", "grain_id", "latest.*")
    )
