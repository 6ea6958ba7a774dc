"""Feature engineering jobs: model plans, feature rows, data splits and scalers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.dates import parse_month_param
from pricewright.operators import features, scaling, validation
from pricewright.operators.indicators import WEATHER_INDICATORS
from pricewright.operators.recipes import apply_recipes, get_configured_bars
from pricewright.operators.specs import MODEL_KEY, accepted
from pricewright.plans.inputs import REFERENCE_DATE, Day, load_inputs
from pricewright.runtime import new_temp_path
from pricewright.sources.files import save_tables_atomically
from pricewright.sources.tables import Source, InputTables

EXCLUDED_FEATURES = ("holidays", "stat056", "stat077", *WEATHER_INDICATORS)


def model_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return one model per series and horizon, with its validation status and feature names."""
    plan = InputTables(spark, source).plan()
    return plan.select(*MODEL_KEY, "product", "learner", "status", "feature_names")


def recipe_rows(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Return each model's bars after preprocessing: imputation, anchors, truncation and lags."""
    tables = InputTables(spark, source)
    models = accepted(tables.plan())
    bars, extent = get_configured_bars(
        tables.prices, models, parse_month_param(reference_date)
    )
    return (
        apply_recipes(bars, models, extent)
        .rows.where("row_kind != 'future'")
        .select(
            *MODEL_KEY,
            "seq",
            "dt",
            "row_kind",
            "label",
            "low_lag",
            "high_lag",
            "std_lag",
        )
    )


def training_features(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Build each model's training set: lags, rolling statistics, calendar counts and indicators."""
    rows = features.build_feature_rows(load_inputs(spark, source, reference_date))
    return features.training_rows(rows).rows.select(
        *MODEL_KEY, "seq", "dt", "label", "features"
    )


def scoring_features(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Return each model's scoring row, exploded to one row per feature."""
    inputs = load_inputs(spark, source, reference_date)
    rows = features.scoring_rows(features.build_feature_rows(inputs)).rows
    long_df = features.join_feature_names(
        features.explode_features(rows, *MODEL_KEY, "dt"), inputs.models
    )
    return long_df.selectExpr(
        *MODEL_KEY, "feature", "feature_no", "dt AS target_dt", "feature_value"
    )


def design_matrix(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    excluded: Sequence[str] = EXCLUDED_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each model's design matrix and feature names, omitting the ``excluded`` features."""
    inputs = load_inputs(spark, source, reference_date)
    output_path = output_dir or new_temp_path(spark, "design-matrix")
    training = features.training_rows(features.build_feature_rows(inputs))
    selected, names = features.exclude_features(training, inputs.models, excluded)
    matrices = selected.rows.selectExpr(
        *MODEL_KEY,
        "seq",
        "label",
        "features",
        "size(features) AS n_features",
        "size(filter(features, value -> value IS NULL)) AS n_missing",
    )
    return save_tables_atomically(
        spark, output_path, {"matrices": matrices, "feature_names": names}
    )["matrices"]


def holdout_split(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Split each trainable model's rows into ``holdout`` (last six) and ``train`` (the rest)."""
    rows = features.build_feature_rows(load_inputs(spark, source, reference_date))
    return features.split_rows(rows).rows.select(
        *MODEL_KEY, "seq", "dt", "label", "split_role"
    )


def skipped_models(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """List each configured series and horizon that cannot be trained, with the reason."""
    return validation.find_untrainable_models(
        load_inputs(spark, source, reference_date)
    )


def cv_folds(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Summarize the five contiguous, unshuffled validation folds of each model's train split."""
    rows = features.build_feature_rows(load_inputs(spark, source, reference_date))
    return validation.describe_folds(rows.rows)


def scaler_parameters(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Fit each model's standard or min-max scaler on its train split only."""
    inputs = load_inputs(spark, source, reference_date)
    scalers = scaling.fit_scalers(
        features.build_feature_rows(inputs).rows, inputs.models
    )
    return features.join_feature_names(scalers, inputs.models).select(
        *MODEL_KEY, "feature", "kind", "n_values", "center", "spread"
    )


def scaled_features(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Scale each model's train and holdout rows with parameters fitted on its train split."""
    inputs = load_inputs(spark, source, reference_date)
    rows = features.split_rows(features.build_feature_rows(inputs))
    scaled = scaling.apply_scalers(rows, scaling.fit_scalers(rows.rows, inputs.models))
    return scaled.rows.select(*MODEL_KEY, "seq", "split_role", "label", "scaled")


def scoring_feature_drift(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Report scoring features that are out of range, newly missing or unseen in training."""
    inputs = load_inputs(spark, source, reference_date)
    drift = scaling.detect_drift(features.build_feature_rows(inputs).rows)
    return features.join_feature_names(drift, inputs.models).select(
        *MODEL_KEY, "feature", "finding", "feature_value", "train_min", "train_max"
    )
