"""Forecasts, backtests and explanations from freshly fitted per-series models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit

from pricewright.functions.bands import forecast_interval, prediction_intervals
from pricewright.functions.values import format_horizon_label
from pricewright.models import reports
from pricewright.models.fitting import (
    BATCH_COST,
    FIT_COST,
    HOLDOUT_FILTER,
    SCORING_FILTER,
    fit_and_report,
    with_batch_count,
)
from pricewright.models.shards import SMALL_ROW_GROUPS
from pricewright.operators.features import (
    ForecastInputs,
    build_feature_rows,
    with_features,
)
from pricewright.operators.history import bars_as_of
from pricewright.operators.recipes import apply_recipes, get_configured_bars
from pricewright.operators.series import SeriesFrame
from pricewright.operators.specs import MODEL_KEY
from pricewright.runtime import materialize_as_table

# A forest's members are always its own trees, so ``tree`` produces intervals for forests only.
INTERVAL_METHODS = ("bootstrap", "tree")

EXPLODE_ATTRIBUTIONS = (
    "inline(arrays_zip(feature_names, attributions)) AS (feature, attribution)"
)


def build_refit_trials(
    features: SeriesFrame, models: DataFrame, n_resamples: int, cost_factor: int = 1
) -> DataFrame:
    """Build trial 0 for each base model, plus one trial per refit batch for boosted models.

    ``cost_factor`` is a refit's total cost relative to training alone. Higher values shrink batches.
    """
    n_refits = f"IF(learner = 'boosted', {n_resamples}, 0)"
    last_resample = f"int({{}} * {n_resamples} div n_batches)".format
    trial_resamples = (
        f"sequence({last_resample('(trial - 1)')} + 1, {last_resample('trial')})"
    )
    return (
        with_batch_count(
            models,
            features,
            f"n_estimators * max_depth * {n_refits} * {cost_factor}",
            n_refits,
        )
        .selectExpr("*", f"explode(sequence(0, least({n_refits}, n_batches))) AS trial")
        .selectExpr("*", "trial % n_batches AS batch")
        .selectExpr("*", f"IF(trial = 0, array(0), {trial_resamples}) AS resamples")
    )


def predict_with_members(
    inputs: ForecastInputs, on: str, method: str = "bootstrap"
) -> DataFrame:
    """Train every accepted model and return ``pred`` and ``members`` for rows matching ``on``."""
    if method not in INTERVAL_METHODS:
        raise ValueError(
            f"unknown interval method {method!r}; use {' or '.join(INTERVAL_METHODS)}"
        )
    if method == "tree":
        features = build_feature_rows(inputs, FIT_COST)
        return fit_and_report(features, inputs.models, reports.PREDICTIONS, on)
    features = build_feature_rows(inputs, BATCH_COST)
    trials = build_refit_trials(features, inputs.models, inputs.resamples)
    return reports.collect_members(
        fit_and_report(features, trials, reports.PREDICTIONS, on)
    )


def forecast(inputs: ForecastInputs) -> DataFrame:
    """Train every accepted model and forecast its target month with a 90% prediction interval."""
    return to_forecasts(predict_with_members(inputs, SCORING_FILTER), inputs.month)


def to_forecasts(predictions: DataFrame, month: date, *extra_columns: str) -> DataFrame:
    """Format scoring predictions as forecasts. ``h`` is zero-based, unaffected by skipped horizons."""
    return (
        reports.with_member_stats(predictions)
        .withColumns(
            {"snapshot_dt": lit(month), **forecast_interval(col("pred"), col("sigma"))}
        )
        .selectExpr(
            "snapshot_dt",
            "grain_id",
            "horizon - 1 AS h",
            "dt AS target_dt",
            "pred",
            "pred_min",
            "pred_max",
            *extra_columns,
        )
    )


def to_intervals(predictions: DataFrame) -> DataFrame:
    """Add 90% and 95% intervals around the ensemble mean and rename ``label`` to ``actual``."""
    with_stats = reports.with_member_stats(predictions).withColumnRenamed(
        "label", "actual"
    )
    return with_stats.withColumns(
        prediction_intervals(col("member_mean"), col("sigma"))
    )


def to_backtest(predictions: DataFrame) -> DataFrame:
    """Convert holdout predictions with a ``product`` column to the backtest table schema."""
    return predictions.selectExpr(
        "product",
        "horizon AS month",
        "seq",
        "dt AS date",
        "label AS price_test",
        "pred AS price_pred",
    )


def replay_forecasts(inputs: ForecastInputs, months: Sequence[date]) -> DataFrame:
    """Compute point forecasts as of each of ``months``, up to ``inputs.month``.

    The reference month is an additional key column, so all months are trained in a single job.
    """
    bars, lookback = get_configured_bars(inputs.prices, inputs.models, inputs.month)
    snapshots = bars_as_of(bars, months)
    prepared_bars = apply_recipes(
        snapshots, inputs.models, lookback, cost=FIT_COST, variants=len(months)
    )
    trials = inputs.models.withColumn("snapshot_dt", explode(lit(list(months))))
    features = with_features(prepared_bars, inputs, lookback)
    return fit_and_report(
        features, trials, reports.PREDICTIONS, SCORING_FILTER
    ).selectExpr(
        "snapshot_dt",
        "grain_id",
        "horizon - 1 AS h",
        "n_train",
        "dt AS target_dt",
        "pred",
    )


def holdout_predictions(features: SeriesFrame, trials: DataFrame) -> DataFrame:
    """Return ``pred`` and ``label`` for the holdout rows of every trial."""
    return fit_and_report(features, trials, reports.PREDICTIONS, HOLDOUT_FILTER).drop(
        "members"
    )


def holdout_intervals(inputs: ForecastInputs, method: str = "bootstrap") -> DataFrame:
    """Train every accepted model and apply :func:`to_intervals` to its holdout predictions."""
    return to_intervals(predict_with_members(inputs, HOLDOUT_FILTER, method))


def train_models(
    features: SeriesFrame,
    trials: DataFrame,
    month: date,
    report: reports.Report = reports.STORED_MODEL,
) -> DataFrame:
    """Build model table rows. A model's first row has its ``scored`` holdout and rounded ``mape``."""
    return _to_model_table(
        fit_and_report(
            _with_feature_names(features, trials), trials, report, HOLDOUT_FILTER
        ),
        month,
    )


def explain(inputs: ForecastInputs, on: str) -> DataFrame:
    """Train every accepted model and average its Shapley values over rows matching ``on``."""
    attribution_sums = fit_and_report(
        build_feature_rows(inputs, FIT_COST), inputs.models, reports.ATTRIBUTIONS, on
    )
    return reports.mean_attributions(attribution_sums)


@dataclass(frozen=True)
class FittedModels:
    """All accepted models and their refits, fitted once and reused across outputs.

    ``fitted`` is materialized as a table, so only outputs that include the trees read them.
    """

    fitted: DataFrame
    month: date

    @classmethod
    def of(
        cls, inputs: ForecastInputs, explained: str, keep_trees: bool = True
    ) -> FittedModels:
        """Train, predict the holdout and scoring rows, and explain those matching ``explained``.

        If ``keep_trees`` is false, :meth:`models` omits the serialized trees.
        """
        report = (
            reports.FULL_REPORT if keep_trees else reports.FULL_REPORT_WITHOUT_TREES
        )
        features = build_feature_rows(inputs, BATCH_COST)
        trials = build_refit_trials(features, inputs.models, inputs.resamples)
        flagged_features = _with_feature_names(features, inputs.models).transform(
            lambda df: df.withColumn("is_explained", expr(explained))
        )
        fitted = fit_and_report(
            flagged_features, trials, report, f"{HOLDOUT_FILTER} OR {SCORING_FILTER}"
        )
        return cls(materialize_as_table(fitted, **SMALL_ROW_GROUPS), inputs.month)

    def models(self) -> DataFrame:
        """Return the same rows as :func:`train_models`."""
        return _to_model_table(
            self.fitted.where("trial = 0").drop("details"), self.month
        )

    def predictions(self, on: str) -> DataFrame:
        """Return the same rows as :func:`predict_with_members`."""
        return reports.collect_members(self._details().where(on))

    def attributions(self) -> DataFrame:
        """Return each explained row with its model's ``feature_names`` and ``attributions``."""
        explained = self._details().where("attributions IS NOT NULL")
        return explained.select(
            *MODEL_KEY, "product", "seq", "feature_names", "attributions"
        )

    def exported_attributions(self) -> DataFrame:
        """Explode the explained rows by feature into the attribution export schema."""
        by_feature = self.attributions().selectExpr(
            "product", "horizon", EXPLODE_ATTRIBUTIONS
        )
        return by_feature.select(
            "feature",
            F.abs("attribution").alias("shap_value_mean_abs"),
            format_horizon_label(col("horizon")).alias("month"),
            "product",
        )

    def _details(self) -> DataFrame:
        model_columns = ("product", "trial", "n_train", "feature_names")
        return self.fitted.select(*MODEL_KEY, *model_columns, inline("details"))


def _with_feature_names(features: SeriesFrame, trials: DataFrame) -> SeriesFrame:
    """Join the product names before fitting to avoid shuffling the fitted trees."""
    return features.join(trials.select(*MODEL_KEY, "product").distinct())


def _to_model_table(fitted: DataFrame, month: date) -> DataFrame:
    """Add ``trained_for`` and ``mape``. Refit batches keep ``trial`` to group their shards."""
    mape = expr(f"bround({reports.MAPE_EXPR}, 4)")
    model_table = fitted.withColumns({"trained_for": lit(month), "mape": mape})
    return (
        model_table
        if "refit_bases" in model_table.columns
        else model_table.drop("trial")
    )
