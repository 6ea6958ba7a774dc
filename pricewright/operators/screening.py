"""Price outlier detection and trading season detection for each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import avg, count, expr, size, sort_array, when

from pricewright.operators.series import SeriesFrame

REJECTED_STATUSES = ("nonpositive", "high", "low")

_MIN_PRICES = 3
_MEDIAN = "(near[int((size(near) - 1) div 2)] + near[int(size(near) div 2)]) / 2"
# Month index counted from January of year 0, so the index modulo 12 gives the calendar month.
_MONTH_NO = "year(dt) * 12 + month(dt) - 1"
_MONTH_OCCURRENCES = "floor((last_no - (m - 1)) / 12) - floor((first_no - m) / 12)"
# Number of consecutive off-season months immediately before month ``m``.
_GAP_MONTHS_BEFORE = (
    "array_min(transform(onehot_months, other -> pmod(m - other - 1, 12)))"
)


def screen_spikes(bars: SeriesFrame, half_window: int, max_ratio: float) -> DataFrame:
    """Add a centered rolling median, ``usual_price``, and a ``status`` to numbered ``bars``.

    The median covers the positive prices of the bar and ``half_window`` rows on either side, and
    requires at least three. A price is ``high`` or ``low`` if it is off by more than a factor of
    ``max_ratio``; otherwise the status is ``no_price``, ``nonpositive``, ``unchecked`` or ``ok``.
    """

    def with_window_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        positive_prices = expr("collect_list(IF(v_mean > 0, v_mean, NULL))")
        centered_window = window.rowsBetween(-half_window, half_window)
        return df.withColumn("near", sort_array(positive_prices.over(centered_window)))

    status = f"""
        CASE WHEN v_mean IS NULL THEN 'no_price'
             WHEN v_mean <= 0 THEN 'nonpositive'
             WHEN usual_price IS NULL THEN 'unchecked'
             WHEN v_mean > {max_ratio}D * usual_price THEN 'high'
             WHEN {max_ratio}D * v_mean < usual_price THEN 'low'
             ELSE 'ok' END"""
    return (
        bars.windowed(half_window, with_window_prices, ahead=half_window)
        .rows.withColumn(
            "usual_price", when(size("near") >= _MIN_PRICES, expr(_MEDIAN))
        )
        .withColumn("status", expr(status))
        .drop("near")
    )


def detect_seasons(
    bars: SeriesFrame, min_months: int = 24, one_in_n_years: int = 10
) -> DataFrame:
    """Detect the trading season of series with at least ``min_months`` months of prices.

    Year-round series are omitted. ``onehot_months`` lists the calendar months with a price in at
    least ``1 / one_in_n_years`` of their occurrences between the series' first and last price.
    ``anchor_month`` is the first month after the longest off-season gap, ``break_months`` is the
    length of that gap, and ``anchor_value`` is the anchor month's median price.
    """
    priced_bars = bars.where("v_mean IS NOT NULL")
    in_season = f"{one_in_n_years} * size(filter(traded, n -> pmod(n, 12) = m - 1)) >= {_MONTH_OCCURRENCES}"
    gaps = f"transform(onehot_months, m -> struct({_GAP_MONTHS_BEFORE} AS months, -m AS earliness))"

    def compute_seasons(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("grain_id")
            .agg(expr(f"collect_set({_MONTH_NO}) AS traded"))
            .where(size("traded") >= min_months)
            .selectExpr(
                "*", "array_min(traded) AS first_no", "array_max(traded) AS last_no"
            )
            .selectExpr(
                "grain_id",
                f"filter(sequence(1, 12), m -> {in_season}) AS onehot_months",
            )
            .where("size(onehot_months) BETWEEN 1 AND 11")
            .selectExpr("*", f"inline(array(array_max({gaps})))")
            .selectExpr(
                "grain_id",
                "onehot_months",
                "months AS break_months",
                "-earliness AS anchor_month",
            )
        )

    seasons = priced_bars.transform(compute_seasons).rows
    ranked = (
        priced_bars.join(seasons)
        .where("month(dt) = anchor_month")
        .numbered(["v_mean"], "place")
        .with_totals(n_prices=count("*"))
    )
    median_rows = ranked.rows.where("2 * place - n_prices BETWEEN 0 AND 2")
    return median_rows.groupBy(*seasons.columns).agg(
        avg("v_mean").alias("anchor_value")
    )
