"""Prepare price history for modelling: deduplicate, filter by date, order and add synthetic rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lag, lit

from pricewright.functions.dates import months_until
from pricewright.operators.series import SeriesFrame

# Conflicting bars for the same date are all retained, so the value columns act as tie-breakers.
BAR_ORDER = ("dt", "v_mean", "v_low", "v_high", "v_std", "v_count")
BAR_RANGES = ("v_low", "v_high", "v_std")
# Sample standard deviation is undefined for a bar with a single price, so use 0.
REPAIRED_DEVIATION = "IF(v_count = 1, 0D, v_std)"


def drop_null_keys(prices: DataFrame) -> DataFrame:
    """Drop bars with a null ``grain_id`` or ``dt``."""
    return prices.where("grain_id IS NOT NULL AND dt IS NOT NULL")


def filter_before_month(prices: DataFrame, month: date) -> DataFrame:
    """Return bars with non-null keys dated strictly before ``month``."""
    return drop_null_keys(prices).where(col("dt") < lit(month))


def deduplicate_bars(prices: DataFrame, month: date, fan_out: int = 1) -> SeriesFrame:
    """Return the bars before ``month`` with exact duplicates removed.

    ``fan_out`` is the number of rows each bar produces downstream, used to size the partitions.
    """
    return SeriesFrame.split(filter_before_month(prices, month)).distinct(fan_out)


def ordered_bars(prices: DataFrame, month: date, fan_out: int = 1) -> SeriesFrame:
    """Return deduplicated bars before ``month`` with a 1-based row number ``seq`` per series."""
    numbered = deduplicate_bars(prices, month, fan_out).numbered(BAR_ORDER)
    return numbered.transform(lambda bars: bars.select("grain_id", "seq", *BAR_ORDER))


def bars_as_of(bars: SeriesFrame, months: Sequence[date]) -> SeriesFrame:
    """Build a point-in-time sequence per series of the bars before each ``snapshot_dt`` in ``months``."""
    snapshot = explode(lit(list(months)))
    return bars.transform(
        lambda df: df.withColumn("snapshot_dt", snapshot).where("dt < snapshot_dt")
    ).keyed_by("snapshot_dt", *bars.key)


def with_neighbours(bars: SeriesFrame) -> SeriesFrame:
    """Add ``previous_dt`` and ``is_last``, used to generate synthetic rows adjacent to each bar."""
    return (
        bars.windowed(1, lambda df, w: df.withColumn("previous_dt", lag("dt").over(w)))
        .with_totals(n_bars=count("dt"))
        .transform(
            lambda df: df.selectExpr("*", "seq = n_bars AS is_last").drop("n_bars")
        )
    )


# Each bar generates the anchor dates between the previous bar's date and its own.
_ANCHOR_DATES = """
    filter(
        transform(sequence(year(coalesce(previous_dt, dt)), year(dt)),
                  y -> make_date(y, anchor_month, 1)),
        d -> (previous_dt IS NULL OR d >= previous_dt) AND (d < dt OR (d = dt AND is_last)))"""


def insert_anchors(bars: DataFrame) -> DataFrame:
    """Insert a synthetic bar at each season start, from a series' first year to its last bar.

    ``bars`` must come from :func:`with_neighbours` and include ``anchor_month`` and
    ``anchor_value``; a series gets no anchors if either is null. ``row_kind`` is ``bar`` or
    ``anchor``, and ``collides`` flags anchors that share a date with a real bar.
    """
    anchor_dates = (
        f"IF(anchor_month IS NULL OR anchor_value IS NULL, array(), {_ANCHOR_DATES})"
    )
    anchor_values = {
        "dt": "anchor_dt",
        "v_mean": "anchor_value",
        **dict.fromkeys(BAR_RANGES, "0D"),
    }
    column_exprs = {
        name: f"IF(anchor_dt IS NULL, {name}, {value})"
        for name, value in anchor_values.items()
    }
    column_exprs["row_kind"] = "IF(anchor_dt IS NULL, 'bar', 'anchor')"
    column_exprs["collides"] = "coalesce(anchor_dt IN (previous_dt, dt), false)"
    column_exprs["is_last"] = "is_last AND anchor_dt IS NULL"
    return (
        bars.selectExpr(
            "*", f"explode(array_append({anchor_dates}, date(NULL))) AS anchor_dt"
        )
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop("anchor_dt", "previous_dt", "anchor_month", "anchor_value")
    )


def append_future(bars: DataFrame, n_months: int) -> DataFrame:
    """Append ``n_months`` ``future`` rows after each series' last bar, numbered by ``step``."""
    column_exprs = {
        name: f"IF(step = 0, {name}, NULL)" for name in ("v_mean", *BAR_RANGES)
    }
    column_exprs["dt"] = "IF(step = 0, dt, add_months(dt, step))"
    column_exprs["row_kind"] = "IF(step = 0, row_kind, 'future')"
    return (
        bars.selectExpr(
            "*", f"explode(sequence(0, IF(is_last, {n_months}, 0))) AS step"
        )
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop("is_last")
    )


def get_future_months(
    prices: DataFrame, month: date, horizons: Sequence[int]
) -> DataFrame:
    """Return the future months for each series and horizon, along with the series' staleness.

    Horizons are relative to the last observed bar, so a stale series (``months_behind`` > 0)
    targets earlier months than an up-to-date one.
    """
    return (
        filter_before_month(prices, month)
        .groupBy("grain_id")
        .agg(F.max("dt").alias("last_dt"))
        .withColumn("horizon", explode(lit(list(horizons))))
        .withColumn("step", F.expr("explode(sequence(1, horizon))"))
        .select(
            "grain_id",
            "horizon",
            "step",
            add_months("last_dt", "step").alias("dt"),
            F.expr("step = horizon AS is_target"),
            (months_until(col("last_dt"), month) - 1).alias("months_behind"),
        )
    )


def find_changed_series(
    old_prices: DataFrame, new_prices: DataFrame, month: date
) -> DataFrame:
    """Return IDs of series whose distinct bars before ``month`` differ in a model input column."""

    def deduplicate_with_sign(prices: DataFrame, sign: int) -> DataFrame:
        return (
            filter_before_month(prices, month).distinct().withColumn("sign", lit(sign))
        )

    return (
        deduplicate_with_sign(old_prices, -1)
        .unionByName(deduplicate_with_sign(new_prices, 1))
        .groupBy("grain_id", *BAR_ORDER)
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus != 0")
        .select("grain_id")
        .distinct()
    )
