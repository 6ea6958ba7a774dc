"""Apply each series' preprocessing steps (its recipe) to its bars for every forecast horizon."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pricewright.functions.values import truncate_sql
from pricewright.operators import history
from pricewright.operators.series import SeriesFrame, SeriesSizes
from pricewright.runtime import run_concurrently

_SERIES_SETTINGS = ("fix_single_std", "anchor_month", "anchor_value")
_MODEL_SETTINGS = (
    "bar_lags",
    "use_holidays",
    "use_weekends",
    "flag_months",
    "first_lag",
    "price_lags",
    "first_window",
    "second_window",
)

# Number of preceding rows needed to compute a model's features.
LOOKBACK_ROWS = "(bigint(first_lag) - 1 + greatest(first_window, second_window, 1))"
_DEFAULT_FRAME_ROWS = 128
# Upper bound on synthetic rows per series: one anchor per year plus a few future rows.
_MAX_ADDED_ROWS = 10_100


@dataclass(frozen=True)
class WindowBounds:
    """A plan's model count, maximum horizon (in months) and lookback frame sizes (in rows).

    Window frames require literal bounds, so models share a few ``frames`` and read their own lags
    from them. Lookbacks of up to 128 rows share the first frame. Longer lookbacks are bucketed by
    factors of four, so a model with a very large window does not widen the frame for typical models.
    """

    n_models: int
    ahead: int
    frames: tuple[int, ...]

    @classmethod
    def of(cls, summaries: Sequence[Row], sizes: SeriesSizes) -> WindowBounds:
        """Build from :func:`summarize_window_bounds`, skipping buckets no series is long enough for."""
        max_rows = sizes.longest + _MAX_ADDED_ROWS
        frames = sorted(
            min(row.widest, max_rows) for row in summaries if row.narrowest <= max_rows
        )
        n_models = sum(row.n for row in summaries)
        max_horizon = max([1, *(row.ahead for row in summaries)])
        return cls(n_models, max_horizon, tuple(frames) or (1,))


def summarize_window_bounds(models: DataFrame) -> list[Row]:
    """Bucket ``models`` by shared window frame and collect one summary per bucket (at most 14)."""
    frame_bucket = expr(
        f"greatest(ceil(log(4, {LOOKBACK_ROWS} / {_DEFAULT_FRAME_ROWS})), 0)"
    )
    summaries = models.groupBy(frame_bucket).agg(
        count("*").alias("n"),
        F.max("horizon").alias("ahead"),
        expr(f"min({LOOKBACK_ROWS}) AS narrowest"),
        expr(f"max({LOOKBACK_ROWS}) AS widest"),
    )
    return summaries.collect()


def get_configured_bars(
    prices: DataFrame, models: DataFrame, month: date
) -> tuple[SeriesFrame, WindowBounds]:
    """Return ordered bars before ``month`` with series settings, and the models' window bounds."""
    historical_bars = history.filter_before_month(prices, month)
    sizes, summaries = run_concurrently(
        prices.sparkSession,
        lambda: SeriesSizes.count(historical_bars, models),
        lambda: summarize_window_bounds(models),
    )
    bounds = WindowBounds.of(summaries, sizes)
    return (
        prepare_recipe_bars(
            SeriesFrame.split(historical_bars, sizes), models, bounds.n_models
        ),
        bounds,
    )


def prepare_recipe_bars(
    bars: SeriesFrame, settings: DataFrame, n_settings: int
) -> SeriesFrame:
    """Join bars to their series' ``settings``, then deduplicate and number them in order."""
    series_settings = settings.select("grain_id", *_SERIES_SETTINGS).distinct()
    return bars.join(series_settings, n_settings).distinct().numbered(history.BAR_ORDER)


def apply_recipes(
    bars: SeriesFrame,
    models: DataFrame,
    reach: WindowBounds,
    model_columns: Sequence[str] = ("horizon",),
    cost: float = 1.0,
    variants: int = 1,
) -> SeriesFrame:
    """Build one row sequence per model, numbered by ``seq``, with ``label`` and lagged bar ranges.

    Preprocessing repairs standard deviations and inserts season anchors. For series with
    ``bar_lags``, it also truncates the label and lags the low, high and standard deviation by
    ``horizon`` rows. Each model gets one unlabelled ``future`` row per month up to its horizon.
    These follow the last bar, so they never affect earlier rows. Steps common to all horizons run
    once per series.

    ``model_columns`` identify a model within its series, and ``cost`` is the downstream processing
    cost per row (see :meth:`SeriesFrame.colocated`). ``variants`` is the number of sequences per
    series and horizon, e.g. one per reference month.
    """
    key_cols = (*bars.key, *model_columns)
    return (
        history.with_neighbours(bars)
        .transform(lambda df: _add_synthetic_rows(df, reach.ahead))
        .numbered(["dt", "seq"], "place")
        .windowed(
            reach.ahead, lambda df, window: _with_range_history(df, window, reach.ahead)
        )
        .join(
            models.select("grain_id", *model_columns, *_MODEL_SETTINGS),
            n_rows=reach.n_models,
        )
        .transform(lambda df: _select_complete_rows(df, key_cols))
        .keyed_by(*key_cols)
        .colocated(cost, fan_out=reach.ahead * variants)
        .numbered(["place"])
    )


def _add_synthetic_rows(bars: DataFrame, n_months: int) -> DataFrame:
    stddev = expr(f"IF(fix_single_std, {history.REPAIRED_DEVIATION}, v_std)")
    bars_with_anchors = history.insert_anchors(bars.withColumn("v_std", stddev)).where(
        "NOT collides"
    )
    return history.append_future(bars_with_anchors, n_months).drop(
        "collides", "fix_single_std", "v_count"
    )


def _with_range_history(
    df: DataFrame, window: WindowSpec, max_horizon: int
) -> DataFrame:
    """Collect the preceding rows' low, high and standard deviation into ``earlier_ranges``."""
    range_history = expr("collect_list(struct(v_low, v_high, v_std))")
    return df.withColumn(
        "earlier_ranges", range_history.over(window.rowsBetween(-max_horizon, -1))
    )


def _select_complete_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    lag_exprs = (
        f"IF(bar_lags, try_element_at(earlier_ranges, -horizon).v_{name}, NULL) AS {name}_lag"
        for name in ("low", "high", "std")
    )
    label_expr = f"IF(bar_lags, {truncate_sql('v_mean')}, v_mean) AS label"
    return (
        df.where("step <= horizon")
        .selectExpr(
            *key_cols,
            "place",
            "dt",
            "row_kind",
            label_expr,
            *lag_exprs,
            *_MODEL_SETTINGS,
        )
        .where(
            """NOT bar_lags OR ((label IS NOT NULL OR row_kind = 'future')
               AND low_lag IS NOT NULL AND high_lag IS NOT NULL AND std_lag IS NOT NULL)"""
        )
    )
