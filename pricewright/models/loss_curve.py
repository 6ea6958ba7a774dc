"""Training and holdout error after each round of exact greedy boosting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pricewright.models import reports
from pricewright.models.fitting import fit_and_report
from pricewright.operators.features import split_rows
from pricewright.operators.series import SeriesFrame
from pricewright.operators.specs import MODEL_KEY


def loss_curves(features: SeriesFrame, models: DataFrame) -> DataFrame:
    """Compute ``train_rmse`` and ``holdout_rmse`` for each boosted model with 0, 1, 2, ... trees.

    All training rows are used, unscaled and in single precision, so the curve has no sampling
    noise and shows only the effect of the number of trees.
    """
    float32_features = expr("CAST(CAST(features AS array<float>) AS array<double>)")
    rows = split_rows(features).transform(
        lambda df: df.withColumn("features", float32_features)
    )
    trials = models.withColumns({"unscaled": lit(True), "subsample": lit(1.0)})
    return (
        fit_and_report(rows, trials, reports.STAGED_PREDICTIONS, on="true")
        .selectExpr("*", "posexplode(stages) AS (round_no, pred)")
        .withColumn("square", expr("(label - pred) * (label - pred)"))
        .groupBy(*MODEL_KEY, "round_no")
        .agg(
            expr("sqrt(avg(square) FILTER (WHERE is_train)) AS train_rmse"),
            expr("sqrt(avg(square) FILTER (WHERE NOT is_train)) AS holdout_rmse"),
        )
    )
