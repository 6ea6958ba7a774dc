"""Per-model feature selection based on attributions over the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from pricewright.models import reports
from pricewright.models.fitting import FIT_COST, fit_and_report
from pricewright.operators.features import ForecastInputs, build_feature_rows
from pricewright.operators.specs import MODEL_KEY


def rank_features(inputs: ForecastInputs, importance_share: float) -> DataFrame:
    """Fit every model and return each feature's ``importance`` and ``kept`` flag.

    Importance is the mean absolute attribution over the training rows. The smallest set of top
    features that reaches ``importance_share`` of the total is kept, or all features if the model
    has no splits. The same fit gives the holdout error ``mape_full``, which does not affect
    selection.
    """
    if not 0 < importance_share <= 1:
        raise ValueError("the share to keep must be above 0 and at most 1")
    features = build_feature_rows(inputs, 4 * FIT_COST)
    attribution_sums = fit_and_report(
        features, inputs.models, reports.IMPORTANCE, "label IS NOT NULL"
    )
    rank_window = Window.partitionBy(*MODEL_KEY).orderBy(
        desc("importance"), "feature_no"
    )
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        attribution_sums.groupBy(*MODEL_KEY, "feature", "feature_no", "n_train")
        .agg(
            expr("sum(sum_abs) / sum(n_rows) AS importance"),
            expr("sort_array(flatten(collect_list(scored))) AS scored"),
        )
        .withColumn("mape_full", expr(reports.MAPE_EXPR))
        .withColumn(
            "before", coalesce(F.sum("importance").over(preceding_window), lit(0.0))
        )
        .withColumn("total", F.sum("importance").over(full_window))
        .withColumn("kept", expr(f"total = 0 OR before < {importance_share}D * total"))
        .drop("scored", "before", "total")
    )


def get_excluded_features(ranked_features: DataFrame) -> DataFrame:
    """Collect the features dropped by :func:`rank_features` as sorted ``excluded`` per model."""
    excluded = expr("sort_array(collect_list(IF(kept, NULL, feature))) AS excluded")
    return ranked_features.groupBy(*MODEL_KEY).agg(excluded)
