"""Jobs that each apply one feature transformation to all series, using shared settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewright.functions.dates import parse_month_param
from pricewright.operators import history
from pricewright.operators.calendar import month_flags, with_calendar_counts
from pricewright.operators.lags import (
    with_lagged_ranges,
    with_rolling_statistics,
    with_target_lags,
)
from pricewright.operators.specs import HORIZONS
from pricewright.plans.inputs import REFERENCE_DATE, Day, load_bars
from pricewright.sources.tables import Source, InputTables

LAGS = (2, 3, 6)
WINTER_SEASON = (11, 12, 1, 2, 3, 4, 5)


def target_lags(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Return every bar with a lagged price column for each row offset in ``lags``."""
    lagged = with_target_lags(load_bars(spark, source, reference_date), lags)
    return lagged.rows.drop(*history.BAR_RANGES, "v_count")


def lagged_bar_ranges(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    horizon: int = 2,
) -> DataFrame:
    """Return each bar's truncated price with the low, high and stddev lagged by ``horizon``."""
    return with_lagged_ranges(load_bars(spark, source, reference_date), horizon).rows


def shifted_rolling_stats(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    lags: Sequence[int] = LAGS,
    window_rows: int | None = 8,
) -> DataFrame:
    """Compute rolling statistics over two windows that end before each bar to avoid leakage."""
    rolling_stats = with_rolling_statistics(
        load_bars(spark, source, reference_date), lags, window_rows
    )
    return rolling_stats.rows.drop("v_mean", *history.BAR_RANGES, "v_count")


def calendar_features(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    season: Sequence[int] = WINTER_SEASON,
) -> DataFrame:
    """Return each bar's monthly holiday and weekend-day counts and one-hot season month flags."""
    bars = load_bars(spark, source, reference_date).rows.select("grain_id", "seq", "dt")
    bars_with_counts = with_calendar_counts(bars, InputTables(spark, source).holidays)
    return bars_with_counts.withColumns(month_flags(season))


def future_rows(
    spark: SparkSession, source: Source, reference_date: Day = REFERENCE_DATE
) -> DataFrame:
    """Return the future months for each series and horizon, with the series' staleness."""
    return history.get_future_months(
        InputTables(spark, source).prices, parse_month_param(reference_date), HORIZONS
    )


def season_anchors(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    anchor_month: int = 11,
    anchor_value: float = 2000.0,
) -> DataFrame:
    """Insert a synthetic bar at each season start in every series, even if a real bar exists."""
    anchor_cols = {
        "anchor_month": lit(anchor_month),
        "anchor_value": lit(float(anchor_value)),
    }
    anchored = (
        history.with_neighbours(load_bars(spark, source, reference_date))
        .transform(lambda bars: history.insert_anchors(bars.withColumns(anchor_cols)))
        .numbered(["dt", "collides", "seq"], "place")
    )
    return anchored.rows.selectExpr(
        "grain_id",
        "place AS seq",
        "dt",
        "row_kind",
        "collides",
        "v_mean",
        *history.BAR_RANGES,
    )
