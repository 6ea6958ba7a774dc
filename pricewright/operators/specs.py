"""Build one validated model spec per series and horizon from the two configuration tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from pricewright.operators.indicators import MODEL_INDICATORS

MODEL_KEY = ("grain_id", "horizon")
HORIZONS = (1, 2, 3, 4, 5, 6, 7)

_STATUS = """
    CASE WHEN configured IS NULL THEN 'no_series'
         WHEN lags IS NULL OR size(lags) = 0 OR exists(lags, n -> n IS NULL) OR window_rows < 2
             THEN 'bad_spec'
         WHEN array_min(lags) < horizon THEN 'leaks'
         WHEN n_estimators IS NULL OR max_depth IS NULL THEN 'no_settings'
         ELSE 'ok' END"""

# Feature settings derived from the configuration. An unused window has a null length, and the
# second window is unused if it would duplicate the first.
_DERIVED_SETTINGS = {
    "first_lag": "get(lags, 0)",
    "price_lags": "array_distinct(lags)",
    "first_window": "IF(lags = array(1), NULL, array_max(lags))",
    "second_window": "nullif(window_rows, array_max(lags))",
    "flag_months": "array_sort(array_distinct(array_compact(coalesce(onehot_months, array()))))",
}

_BASE_FEATURE_NAMES = """
    concat(
        IF(bar_lags, transform(array('low', 'high', 'std'), s -> concat('v_', s, '_', horizon)),
           array()),
        IF(use_holidays, array('holidays'), array()),
        IF(use_weekends, array('weekends'), array()),
        transform(flag_months, m -> concat('month_', m)),
        transform(price_lags, n -> concat('v_prev_', n)),
        IF(first_window IS NULL, array(),
           transform(array('mean', 'std', 'min', 'max'),
                     s -> concat('v_mw_', s, '_', first_window))),
        IF(second_window IS NULL, array(),
           transform(array('mean', 'std'), s -> concat('v_mw_', s, '_', second_window))))"""


def plan_models(
    series_spec: DataFrame,
    horizon_spec: DataFrame,
    indicator_names: Sequence[str] = MODEL_INDICATORS,
) -> DataFrame:
    """Join ``horizon_spec`` with the series settings and add ``status`` and ``feature_names``.

    The status is ``no_series`` if no ``series_spec`` row matches, ``bad_spec`` for invalid lags or
    windows, ``leaks`` if a lag is shorter than the horizon and would leak a future price,
    ``no_settings`` if ``n_estimators`` or ``max_depth`` is null and still needs tuning, and
    otherwise ``ok``. ``feature_names`` is populated only for the last two.
    """
    series_settings = series_spec.withColumnsRenamed(
        {
            "holidays": "use_holidays",
            "weekends": "use_weekends",
            "scaler": "scaler_kind",
        }
    ).withColumns(
        {
            "configured": lit(True),
            "scaler_kind": F.expr("IF(scaler_kind = 'standard', 'standard', 'minmax')"),
        }
    )
    derived_exprs = (f"{expr} AS {name}" for name, expr in _DERIVED_SETTINGS.items())
    feature_names = concat(F.expr(_BASE_FEATURE_NAMES), lit(list(indicator_names)))
    return (
        horizon_spec.join(series_settings, "grain_id", "left")
        .selectExpr("*", f"{_STATUS} AS status", *derived_exprs)
        .withColumn(
            "feature_names",
            when(col("status").isin("ok", "no_settings"), feature_names),
        )
        .drop("configured")
    )


def accepted(plan: DataFrame) -> DataFrame:
    """Filter the plan to the models that are eligible for training."""
    return plan.where("status = 'ok'")
