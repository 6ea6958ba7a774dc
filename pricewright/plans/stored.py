"""Stored model jobs: auditing, forecasting, scoring, feature attribution and refresh."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, size

from pricewright.functions.bands import INTERVAL_COLUMNS, prediction_intervals
from pricewright.functions.dates import parse_month_param
from pricewright.models import reports, store
from pricewright.models.forecasting import to_forecasts
from pricewright.operators.features import (
    build_feature_rows,
    scoring_rows,
    training_rows,
)
from pricewright.operators.ranking import top_n_per_group
from pricewright.operators.scenarios import (
    STANDARD_SCENARIOS,
    Scenarios,
    apply_scenarios,
)
from pricewright.operators.series import SeriesFrame
from pricewright.operators.specs import MODEL_KEY, accepted
from pricewright.plans.inputs import REFERENCE_DATE, Day, load_inputs
from pricewright.runtime import run_concurrently, new_temp_path
from pricewright.sources.files import save_table
from pricewright.sources.tables import Source, InputTables

_MIN_TOTAL_ATTRIBUTION = 1e-6


def model_store_audit(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Report each model's age and status: missing, orphaned, incompatible or usable."""
    tables = InputTables(spark, source)
    models = accepted(tables.plan())
    return store.audit(tables.stored_models, models, parse_month_param(reference_date))


def forecast_from_stored_models(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast without retraining, and write a report of missing or incompatible models."""
    inputs = load_inputs(spark, source, reference_date)
    stored = InputTables(spark, source).stored_models

    def write_skipped_models() -> None:
        skipped = store.unusable_models(stored, inputs.models)
        save_table(skipped, output_dir or new_temp_path(spark, "skipped-models"))

    forecasts, _ = run_concurrently(
        spark, lambda: store.forecast_with_stored(inputs, stored), write_skipped_models
    )
    return forecasts


def indicator_stress_test(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    scenarios: Scenarios = STANDARD_SCENARIOS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each stored model's forecast under each of the ``scenarios`` with its baseline.

    ``n_changed`` counts the model's features that a scenario changes. Nothing is trained, and each
    model is read once for all scenarios. Missing or incompatible models are listed in ``output_dir``.
    """
    inputs = load_inputs(spark, source, reference_date)
    stored = InputTables(spark, source).stored_models
    rows = scoring_rows(build_feature_rows(inputs))
    scenario_rows = rows.transform(
        lambda df: apply_scenarios(df, inputs.spine.names, scenarios)
    )
    skipped = store.unusable_models(stored, inputs.models)
    save_table(skipped, output_dir or new_temp_path(spark, "skipped-models"))
    report = replace(reports.PREDICTIONS, carried=("dt", "scenario", "changed"))
    baseline_pred = F.max(expr("IF(scenario IS NULL, pred, NULL)"))
    scored = (
        store.apply_models(
            scenario_rows, store.usable_models(stored, inputs.models), report
        )
        .withColumn("base_pred", baseline_pred.over(Window.partitionBy(*MODEL_KEY)))
        .where("scenario IS NOT NULL")
        .join(stored.select(*MODEL_KEY, "scaler.feature").distinct(), list(MODEL_KEY))
    )
    n_changed = "size(array_intersect(changed, feature)) AS n_changed"
    return to_forecasts(
        scored, inputs.month, "scenario", n_changed, "base_pred"
    ).selectExpr(
        *("grain_id", "h", "scenario", "target_dt", "n_changed", "base_pred"),
        *("pred", "pred_min", "pred_max", "pred - base_pred AS pred_change"),
    )


def stored_model_scores(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Compute the stored models' fitted prices and residuals over each series' full history."""
    scored = _apply_stored_models(
        spark, source, reference_date, training_rows, reports.PREDICTIONS
    )
    return scored.selectExpr(
        *MODEL_KEY, "seq", "dt", "label AS actual", "pred", "label - pred AS residual"
    )


def stored_forest_intervals(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Compute 90% and 95% intervals for each historical row from its stored forest's trees."""
    scored = _apply_stored_models(
        spark,
        source,
        reference_date,
        training_rows,
        reports.PREDICTIONS,
        "learner = 'forest'",
    )
    return (
        reports.with_member_stats(scored)
        .withColumns(prediction_intervals(col("member_mean"), col("sigma")))
        .select(
            *MODEL_KEY,
            "seq",
            "dt",
            "n_members",
            "member_mean",
            "sigma",
            *INTERVAL_COLUMNS,
        )
    )


def stored_model_attributions(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Decompose each stored model's forecast into exact, signed feature attributions."""
    attributions = _apply_stored_models(
        spark, source, reference_date, scoring_rows, reports.ATTRIBUTIONS
    )
    return attributions.selectExpr(
        *MODEL_KEY, "feature", "sum_signed AS attribution", "expected_value"
    )


def stored_model_importance(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Compute the mean absolute attribution per stored model and feature over the full history."""
    sums = _apply_stored_models(
        spark, source, reference_date, training_rows, reports.ATTRIBUTIONS
    )
    return reports.mean_attributions(sums).select(
        *MODEL_KEY, "feature", "n_rows", "n_splits", "mean_abs"
    )


def top_indicator_drivers(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    keep: int = 10,
) -> DataFrame:
    """Return the top ``keep`` indicators per horizon by contribution to this month's forecasts.

    Attributions are normalized per model, so high- and low-priced series are weighted equally.
    """
    model_window = Window.partitionBy(*MODEL_KEY)
    horizon_window = Window.partitionBy("horizon")
    per_feature = (
        stored_model_attributions(spark, source, reference_date)
        .withColumns(
            {
                "total": F.sum(F.abs("attribution")).over(model_window),
                "opens_model": col("feature") == F.min("feature").over(model_window),
            }
        )
        .where(col("total") >= _MIN_TOTAL_ATTRIBUTION)
        .groupBy("horizon", col("feature").alias("indicator"))
        .agg(
            count("*").alias("n_models"),
            expr("sum(abs(attribution) / total) AS shares"),
            count_if("opens_model").alias("opened"),
        )
    )
    indicators = per_feature.withColumn(
        "mean_share", col("shares") / F.sum("opened").over(horizon_window)
    ).where(col("indicator").isin(*InputTables(spark, source).indicator_names))
    ranked = top_n_per_group(
        indicators, ["horizon"], [F.round("mean_share", 9).desc(), "indicator"], keep
    )
    return ranked.select("horizon", "place", "indicator", "n_models", "mean_share")


def model_store_refresh(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh a writable copy of the model store and return each model with its change type."""
    table = store.model_table(spark, output_dir or new_temp_path(spark, "model-store"))
    inputs, _ = run_concurrently(
        spark,
        lambda: load_inputs(spark, source, reference_date),
        lambda: table.create(InputTables(spark, source).stored_models),
    )
    changes = store.refresh_store(table, inputs)
    n_features = size("scaler").alias("n_features")
    return (
        store.count_trees(table.read(), "learner", "trained_for", n_features)
        .join(changes, list(MODEL_KEY), "left")
        .selectExpr(
            *MODEL_KEY,
            "coalesce(change, 'kept') AS change",
            "learner",
            "trained_for",
            "n_trees",
            "n_features",
        )
    )


def _apply_stored_models(
    spark: SparkSession,
    source: Source,
    reference_date: Day,
    select_rows: Callable[[SeriesFrame], SeriesFrame],
    report: reports.Report,
    model_filter: str = "true",
) -> DataFrame:
    inputs, stored = run_concurrently(
        spark,
        lambda: load_inputs(spark, source, reference_date),
        lambda: InputTables(spark, source).stored_models.where(model_filter),
    )
    usable = store.usable_models(stored, inputs.models)
    return store.apply_models(select_rows(build_feature_rows(inputs)), usable, report)
