"""Build feature rows for each model from its configured lags, rolling windows and flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
)

from pricewright.functions.arrays import array_stddev, array_mean
from pricewright.operators.calendar import with_calendar_counts
from pricewright.operators.indicators import IndicatorSpine
from pricewright.operators.recipes import (
    LOOKBACK_ROWS,
    WindowBounds,
    apply_recipes,
    get_configured_bars,
)
from pricewright.operators.series import SeriesFrame
from pricewright.operators.specs import MODEL_KEY, accepted
from pricewright.runtime import with_join_hint, materialize_lookup

HOLDOUT_ROWS = 6
BOOTSTRAP_RESAMPLES = 100
FEATURE_COST = 4.0


def _labels_in_window(length: str) -> str:
    """Return SQL for the ``length`` labels ending ``first_lag`` rows before the current row."""
    return f"slice(earlier, 1 - first_lag - {length}, {length})"


# Sample standard deviation is undefined for a one-row window, making every row incomplete. Spark
# orders NaN above any number, so array_max is a cheap check for missing labels.
_WIDEST_WINDOW = "greatest(first_window, second_window, 1)"
_HAS_PRICE_FEATURES = f"""
    CASE WHEN label IS NULL AND row_kind != 'future' THEN false
         WHEN first_window = 1 THEN false
         WHEN size(earlier) - first_lag + 1 < {_WIDEST_WINDOW} THEN false
         WHEN NOT isnan(array_max(earlier)) THEN true
         ELSE NOT isnan(array_max({_labels_in_window(_WIDEST_WINDOW)}))
              AND forall(price_lags, n -> NOT isnan(element_at(earlier, -n))) END"""

# Feature values, in the same order as the plan's ``feature_names``.
_FEATURES = """
    concat(
        IF(bar_lags, array(low_lag, high_lag, std_lag), array()),
        IF(use_holidays, array(double(holidays)), array()),
        IF(use_weekends, array(double(weekends)), array()),
        transform(flag_months, m -> IF(month(dt) = m, 1D, 0D)),
        transform(price_lags, n -> element_at(earlier, -n)),
        IF(first_window IS NULL, array(),
           array(first_mean, first_std, array_min(first_values), array_max(first_values))),
        IF(second_window IS NULL, array(), array(second_mean, second_std)),
        indicators)"""


@dataclass(frozen=True)
class ForecastInputs:
    """Input data and settings for building the models of one reference ``month``."""

    month: date
    prices: DataFrame
    plan: DataFrame
    holidays: DataFrame
    spine: IndicatorSpine
    holdout_rows: int = HOLDOUT_ROWS
    resamples: int = BOOTSTRAP_RESAMPLES

    @property
    def models(self) -> DataFrame:
        """The plan rows accepted for training."""
        return accepted(self.plan)

    def where(self, condition: Column | str) -> ForecastInputs:
        """Return a copy with the plan filtered by ``condition``."""
        return replace(self, plan=self.plan.where(condition))

    def excluding(self, feature_names: Sequence[str]) -> ForecastInputs:
        """Return a copy with every model's excluded features set to ``feature_names``."""
        excluded = lit(list(feature_names)).cast("array<string>")
        return replace(self, plan=self.plan.withColumn("excluded", excluded))

    def excluding_per_model(self, exclusions: DataFrame) -> ForecastInputs:
        """Return a copy with per-model ``exclusions`` added to the existing excluded features."""
        model_exclusions = exclusions.groupBy(*MODEL_KEY).agg(
            flatten(collect_set("excluded")).alias("own")
        )
        merged_exclusions = expr(
            "array_sort(array_union(excluded, coalesce(own, array())))"
        )
        plan = self.plan.join(model_exclusions, list(MODEL_KEY), "left").withColumn(
            "excluded", merged_exclusions
        )
        return replace(self, plan=plan.drop("own"))

    def only(self, keys: DataFrame) -> ForecastInputs:
        """Return a copy limited to the series, or (series, horizon) pairs, in ``keys``."""
        return replace(self, plan=self.plan.join(keys, keys.columns, "left_semi"))

    def without(self, keys: DataFrame) -> ForecastInputs:
        """Return a copy without the series, or (series, horizon) pairs, in ``keys``."""
        return replace(self, plan=self.plan.join(keys, keys.columns, "left_anti"))


def build_feature_rows(
    inputs: ForecastInputs, cost: float = FEATURE_COST
) -> SeriesFrame:
    """Build all models' features from raw bars via :func:`apply_recipes` and :func:`with_features`."""
    bars, bounds = get_configured_bars(inputs.prices, inputs.models, inputs.month)
    prepared = apply_recipes(bars, inputs.models, bounds, cost=cost)
    return with_features(prepared, inputs, bounds)


def with_features(
    prepared: SeriesFrame, inputs: ForecastInputs, reach: WindowBounds
) -> SeriesFrame:
    """Return each model's complete feature rows, for both training and scoring.

    A row is complete if it has all required lagged prices and its lagged month is in the indicator
    spine; individual indicators may be null. In addition to ``seq``, ``dt``, ``label`` and
    ``features``, the output includes:

    * ``split_role``: ``holdout`` for the last labelled rows, ``train`` before, ``future`` after.
    * ``row_no``: 1-based row number among the model's complete rows.
    * ``n_train``: the model's training row count; zero or negative if it cannot be trained.
    * ``is_scoring``: whether this is the model's last row, which is used for the forecast.

    Rows are filtered and numbered before the wide feature array is built, so the array is never
    shuffled or sorted, and is not computed for rows that a job filters out.
    """

    def collect_history_for_frame(prev_frame_size: int, frame_size: int) -> SeriesFrame:
        frame_rows = prepared.where(
            f"{LOOKBACK_ROWS} BETWEEN {prev_frame_size + 1} AND {frame_size}"
        )
        return frame_rows.windowed(
            frame_size, partial(_with_label_history, reach=frame_size)
        )

    return (
        reduce(
            SeriesFrame.union,
            map(collect_history_for_frame, (0, *reach.frames), reach.frames),
        )
        .where(expr(_HAS_PRICE_FEATURES) & inputs.spine.covers("first_lag"))
        .numbered(prepared.order, "row_no")
        .with_totals(n_labelled=count("label"), last_seq=F.max("seq"))
        .transform(
            lambda rows: _assemble_features(
                rows, (*prepared.key, *prepared.order), inputs
            )
        )
    )


def training_rows(features: SeriesFrame) -> SeriesFrame:
    """Return all labelled rows, including those of models with too few rows to train."""
    return features.where("label IS NOT NULL")


def split_rows(features: SeriesFrame) -> SeriesFrame:
    """Return the training and holdout rows of trainable models."""
    return features.where("label IS NOT NULL AND n_train > 0")


def scoring_rows(features: SeriesFrame) -> SeriesFrame:
    """Return the single row each model uses for its forecast."""
    return features.where("is_scoring")


def split_by_model_size(
    features: SeriesFrame, max_train_rows: int
) -> tuple[SeriesFrame, DataFrame | None]:
    """Split rows into models with at most ``max_train_rows`` training rows and larger models.

    The second result is ``None`` if no model can exceed the limit. The 2x margin allows for season
    anchors, which the bar counts omit. The semi join with potentially oversized series is pushed
    down to the scan, so features for the other series are not computed twice.
    """
    if 2 * features.sizes.longest <= max_train_rows:
        return features, None
    large_series = materialize_lookup(
        features.sizes.counts.where(f"2 * count > {max_train_rows}")
    )
    large_series_features = features.transform(
        lambda rows: rows.join(large_series, "grain_id", "left_semi")
    )
    return features.where(
        f"n_train <= {max_train_rows}"
    ), large_series_features.rows.where(f"n_train > {max_train_rows}")


def explode_features(rows: DataFrame, *columns: str) -> DataFrame:
    """Explode ``features`` into 1-based ``feature_no`` and ``feature_value``, keeping ``columns``.

    Using ``posexplode_outer`` stops Spark from building each array again just to check its size.
    """
    exploded = rows.selectExpr(
        *columns, "posexplode_outer(features) AS (slot, feature_value)"
    )
    return exploded.selectExpr(*columns, "slot + 1 AS feature_no", "feature_value")


def join_feature_names(indexed_features: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ``feature`` name to rows that have a model key and a ``feature_no``."""
    return (
        indexed_features.join(
            with_join_hint(models.select(*MODEL_KEY, "feature_names")), list(MODEL_KEY)
        )
        .withColumn("feature", expr("feature_names[feature_no - 1]"))
        .drop("feature_names")
    )


def exclude_features(
    features: SeriesFrame, models: DataFrame, excluded: Sequence[str]
) -> tuple[SeriesFrame, DataFrame]:
    """Drop ``excluded`` features; return the rows and each model's remaining ``feature_names``."""
    feature_masks = models.withColumn(
        "excluded", lit(list(excluded)).cast("array<string>")
    ).selectExpr(
        *MODEL_KEY,
        "transform(feature_names, name -> NOT array_contains(excluded, name)) AS is_kept",
        "array_except(feature_names, excluded) AS feature_names",
    )
    filtered_features = expr("filter(features, (value, slot) -> is_kept[slot])")
    rows = features.join(feature_masks.drop("feature_names")).transform(
        lambda rows: rows.withColumn("features", filtered_features).drop("is_kept")
    )
    return rows, feature_masks.drop("is_kept")


def _with_label_history(rows: DataFrame, window: WindowSpec, reach: int) -> DataFrame:
    """Collect the preceding ``reach`` labels into ``earlier``, with NaN in place of nulls."""
    labels = collect_list(expr("coalesce(label, double('nan'))"))
    return rows.withColumn("earlier", labels.over(window.rowsBetween(-reach, -1)))


def _assemble_features(
    rows: DataFrame, passthrough_cols: Sequence[str], inputs: ForecastInputs
) -> DataFrame:
    enriched = inputs.spine.attach(
        with_calendar_counts(rows, inputs.holidays), col("first_lag"), "left"
    )
    window_names = ("first", "second")
    value_exprs = (
        f"{_labels_in_window(f'{w}_window')} AS {w}_values" for w in window_names
    )
    mean_exprs = (f"{array_mean(f'{w}_values')} AS {w}_mean" for w in window_names)
    stddev_exprs = (
        f"{array_stddev(f'{w}_values', f'{w}_mean', sample=True)} AS {w}_std"
        for w in window_names
    )
    return (
        enriched.selectExpr(
            "*", *value_exprs, f"int(n_labelled - {inputs.holdout_rows}) AS n_train"
        )
        .selectExpr("*", *mean_exprs)
        .selectExpr("*", *stddev_exprs)
        .selectExpr(
            *passthrough_cols,
            "seq",
            "dt",
            "label",
            f"{_FEATURES} AS features",
            """CASE WHEN label IS NULL THEN 'future'
                    WHEN row_no <= n_train THEN 'train' ELSE 'holdout' END AS split_role""",
            "row_no",
            "n_train",
            "seq = last_seq AS is_scoring",
        )
    )
