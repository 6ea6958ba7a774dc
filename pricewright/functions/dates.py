"""Date parsing and calendar arithmetic for run parameters and date columns."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_extract, trunc, when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date_param(value: date | str) -> date:
    """Parse a run parameter as a date. Strings must be valid dates in yyyy-MM-dd format."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    error_message = f"{value!r} is not a date in the form yyyy-MM-dd"
    if not re.fullmatch(_DATE_PATTERN, value):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(error_message) from error


def parse_month_param(value: date | str) -> date:
    """Parse a run parameter as a date and truncate it to the first day of the month."""
    return parse_date_param(value).replace(day=1)


def month_range(start: date | str, end: date | str) -> list[date]:
    """Return all month start dates between ``start`` and ``end``, inclusive."""
    start, end = parse_date_param(start), parse_date_param(end)
    years = range(start.year, end.year + 1)
    month_starts = (date(year, month, 1) for year in years for month in range(1, 13))
    return [month_start for month_start in month_starts if start <= month_start <= end]


def text_to_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string column as a date, returning null for invalid values."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def text_to_month(text: Column) -> Column:
    """Parse optionally space-padded ``yyyy-MM-dd[ HH:mm:ss]`` to its month, or null if invalid."""
    date_str = regexp_extract(
        text, rf"\A *({_DATE_PATTERN})(?: {_TIME_PATTERN})? *\z", 1
    )
    return trunc(date_str.try_cast("date"), "month")


def to_month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so that differences are in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def months_until(date_col: Column, month: date) -> Column:
    """Count calendar months from ``date_col`` to ``month``; negative if ``month`` is earlier."""
    return lit(month.year * 12 + month.month) - to_month_index(date_col)


def count_weekend_days(date_col: str) -> Column:
    """Count the Saturdays and Sundays in the month containing ``date_col``."""

    def cumulative_count_sql(epoch_day: str) -> str:
        # Epoch days 2 and 3 are the first Saturday and Sunday of 1970.
        return f"(floor(({epoch_day} - 2) / 7) + floor(({epoch_day} - 3) / 7))"

    prev_end = f"unix_date(trunc({date_col}, 'month')) - 1"
    end = f"unix_date(last_day({date_col}))"
    return expr(f"int({cumulative_count_sql(end)} - {cumulative_count_sql(prev_end)})")
