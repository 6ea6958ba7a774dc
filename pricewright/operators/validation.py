"""Cross-validation fold assignment and detection of untrainable or skipped models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from pricewright.operators.features import ForecastInputs, build_feature_rows
from pricewright.operators.history import filter_before_month
from pricewright.operators.specs import MODEL_KEY

CV_FOLDS = 5


def fold_number(row_number: str, n_rows: str, n_folds: int = CV_FOLDS) -> Column:
    """Return the 1-based fold for the row at ``row_number`` out of ``n_rows``.

    Folds are contiguous and differ in size by at most one row, with larger folds first. This is
    equivalent to ``ntile``, but computed arithmetically to avoid a window.
    """
    fold_size = f"({n_rows} div {n_folds})"
    n_large_folds = f"({n_rows} % {n_folds})"
    large_fold_index = f"({row_number} - 1) div ({fold_size} + 1)"
    small_fold_index = (
        f"({row_number} - 1 - {n_large_folds}) div greatest({fold_size}, 1)"
    )
    return expr(f"int(greatest({large_fold_index}, {small_fold_index})) + 1")


def describe_folds(features: DataFrame) -> DataFrame:
    """Return the size and boundaries of each fold, for models with at least one row per fold."""
    return (
        features.where(f"split_role = 'train' AND n_train >= {CV_FOLDS}")
        .groupBy(*MODEL_KEY, fold_number("row_no", "n_train").alias("fold"))
        .agg(
            expr("int(count(*)) AS n_valid"),
            expr("int(max(n_train) - count(*)) AS n_fit"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def find_untrainable_models(inputs: ForecastInputs) -> DataFrame:
    """Return the planned models that cannot be trained, with the ``reason`` and row counts."""
    bars = filter_before_month(inputs.prices, inputs.month).join(
        inputs.plan, "grain_id", "left_semi"
    )
    bar_counts = bars.distinct().groupBy("grain_id").agg(count("*").alias("n_bars"))
    features = build_feature_rows(inputs)
    row_counts = features.rows.groupBy(*MODEL_KEY).agg(count("label").alias("n_rows"))
    return (
        inputs.plan.join(bar_counts, "grain_id", "left")
        .join(row_counts, list(MODEL_KEY), "left")
        .fillna(0, ["n_bars", "n_rows"])
        .where(col("n_rows") <= inputs.holdout_rows)
        .selectExpr(
            *MODEL_KEY,
            """CASE WHEN status != 'ok' THEN status
                    WHEN n_bars = 0 THEN 'no_history' ELSE 'too_short' END AS reason""",
            "n_bars",
            "n_rows",
        )
    )


def find_skipped_models(plan: DataFrame, trained_models: DataFrame) -> DataFrame:
    """Return the planned models that a completed run did not train, without rescanning prices."""
    return plan.join(trained_models, list(MODEL_KEY), "left_anti").selectExpr(
        *MODEL_KEY, "IF(status = 'ok', 'too_little_history', status) AS reason"
    )
