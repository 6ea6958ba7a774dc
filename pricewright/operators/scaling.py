"""Per-model feature scaling and drift detection, computed as aggregates over training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop

from pricewright.operators.features import explode_features
from pricewright.operators.series import SeriesFrame
from pricewright.operators.specs import MODEL_KEY

# Relative tolerance within which a feature's values are treated as constant.
CONSTANT_TOLERANCE = 1e-12
_DRIFT_TOLERANCE = 1e-9


def fit_scalers(
    features: DataFrame, models: DataFrame, key: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Fit ``center`` and ``spread`` for each model and feature, using training rows only.

    A ``standard`` scaler uses the mean and population standard deviation; any other kind uses the
    minimum and range. Constant features get a spread of 1, and all-null features get null for both.
    """
    summary = (
        explode_features(features.where("split_role = 'train'"), *key)
        .groupBy(*key, "feature_no")
        .agg(
            expr("int(count(feature_value)) AS n_values"),
            avg("feature_value").alias("mean"),
            stddev_pop("feature_value").alias("deviation"),
            F.min("feature_value").alias("low"),
            F.max("feature_value").alias("high"),
        )
    )
    return summary.join(models.select(*key, "scaler_kind"), list(key)).selectExpr(
        *key,
        "feature_no",
        "scaler_kind AS kind",
        "n_values",
        "IF(scaler_kind = 'standard' AND low < high, mean, low) AS center",
        f"""CASE WHEN high - low <= {CONSTANT_TOLERANCE} * greatest(abs(low), abs(high)) THEN 1D
                 WHEN scaler_kind = 'standard' THEN deviation ELSE high - low END AS spread""",
    )


def collect_scaler_arrays(
    scalers: DataFrame, key: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return one row per model, with ``centers`` and ``spreads`` arrays in feature order."""
    return (
        scalers.groupBy(*key)
        .agg(
            expr(
                "sort_array(collect_list(struct(feature_no, center, spread))) AS scaler"
            )
        )
        .selectExpr(*key, "scaler.center AS centers", "scaler.spread AS spreads")
    )


def apply_scalers(features: SeriesFrame, scalers: DataFrame) -> SeriesFrame:
    """Add a ``scaled`` array with ``(x - center) / spread`` per feature, without clipping."""
    scaled = expr(
        "transform(features, (x, i) -> try_divide(x - centers[i], spreads[i]))"
    )
    return features.join(collect_scaler_arrays(scalers)).transform(
        lambda df: df.withColumn("scaled", scaled).drop("centers", "spreads")
    )


def detect_drift(features: DataFrame) -> DataFrame:
    """Return scoring features outside the model's training data, with the cause in ``finding``.

    Tree models cannot extrapolate, so these forecasts are less reliable. Training and scoring rows
    are aggregated in a single pass so that the features are built only once.
    """
    train_and_scoring = features.where(
        "n_train > 0 AND (split_role = 'train' OR is_scoring)"
    )
    summary = (
        explode_features(train_and_scoring, *MODEL_KEY, "is_scoring")
        .withColumn("trained", expr("IF(is_scoring, NULL, feature_value)"))
        .groupBy(*MODEL_KEY, "feature_no")
        .agg(
            expr("max(IF(is_scoring, feature_value, NULL)) AS feature_value"),
            F.min("trained").alias("train_min"),
            F.max("trained").alias("train_max"),
            expr("bool_and(is_scoring OR trained IS NOT NULL) AS always_known"),
        )
    )
    tolerance = f"{_DRIFT_TOLERANCE} * greatest(1D, abs(feature_value))"
    finding = f"""
        CASE WHEN train_min - feature_value > {tolerance} THEN 'below'
             WHEN feature_value - train_max > {tolerance} THEN 'above'
             WHEN feature_value IS NULL AND always_known THEN 'now_missing'
             WHEN feature_value IS NOT NULL AND train_min IS NULL THEN 'never_seen' END"""
    return summary.withColumn("finding", expr(finding)).where("finding IS NOT NULL")
