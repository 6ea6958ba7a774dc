"""Calendar features derived from the month of each row's ``dt``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, trunc

from pricewright.functions.dates import count_weekend_days


def with_calendar_counts(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the number of distinct holidays and the number of weekend days in each row's month.

    The broadcast side has one row per calendar month, regardless of the size of ``holidays``.
    Holidays are aggregated into a day-of-month bitmask, so duplicate dates count once.
    """
    holiday_counts = holidays.groupBy(
        trunc("holiday_date", "month").alias("holiday_month")
    ).agg(expr("bit_count(bit_or(shiftleft(1L, day(holiday_date)))) AS holidays"))
    return (
        df.join(
            broadcast(holiday_counts),
            expr("trunc(dt, 'month') = holiday_month"),
            "left",
        )
        .drop("holiday_month")
        .withColumns(
            {
                "holidays": expr("coalesce(holidays, 0)"),
                "weekends": count_weekend_days("dt"),
            }
        )
    )


def month_flags(months: Iterable[int]) -> dict[str, Column]:
    """Return a one-hot ``month_M`` column for each listed month, even if absent from the data."""
    return {
        f"month_{month}": expr(f"int(month(dt) = {month})")
        for month in sorted(set(months))
    }
