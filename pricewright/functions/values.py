"""Cleaning and formatting of scalar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, expr, format_string, lit, when


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null_sql(name: str) -> str:
    """Return a select expression casting column ``name`` to double, with non-finite values as null.

    Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    """
    value = f"double({quote_identifier(name)})"
    return (
        f"IF(abs({value}) < double('inf'), {value}, NULL) AS {quote_identifier(name)}"
    )


def is_finite(name: str) -> Column:
    """Check whether column ``name`` holds a finite number. The result is never null."""
    return expr(f"coalesce(abs({quote_identifier(name)}) < double('inf'), false)")


def truncate_sql(name: str) -> str:
    """Return SQL that truncates a column toward zero. Very large doubles are already integral."""
    return f"IF(abs({name}) < 1e18, double(bigint({name})), {name})"


def round_to_cents(value: Column) -> Column:
    """Round to two decimals, the precision of published prices, and normalise -0.0 to 0.0."""
    return bround(value, 2) + 0.0


def format_two_decimals(value: Column) -> Column:
    """Format a number with exactly two decimals and no thousands separators or exponent."""
    return when(value.isNotNull(), format_string("%.2f", round_to_cents(value)))


def format_horizon_label(horizon: Column) -> Column:
    """Format a horizon as a report label, such as ``3_months``."""
    return concat(horizon.cast("string"), lit("_months"))
