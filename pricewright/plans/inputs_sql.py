"""Shared DuckDB SQL fragments for the reference implementations in the ``*_sql`` modules.

The queries read the input tables as views of the same names. They favour readability over
performance and serve as an independent check of the Spark jobs.
"""

from pricewright.operators.indicators import MODEL_INDICATORS
from pricewright.sources.schemas import PRICE_MEASURES

MONTH = "DATE '2024-12-01'"
BAR_COLUMNS = f"grain_id, dt, source_freq, {', '.join(PRICE_MEASURES)}, v_count"
INDICATORS = ", ".join(MODEL_INDICATORS)
INDICATOR_NAMES = "[" + ", ".join(f"'{name}'" for name in MODEL_INDICATORS) + "]"
HORIZONS = "(SELECT unnest(range(1, 8))::INT AS horizon)"


def select_finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values in ``columns`` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def plus_months(date_expr: str, months: str | int) -> str:
    return f"({date_expr} + to_months(({months})::INT))::DATE"


def deviation(expr: str, over: str = "") -> str:
    """Build a sample standard deviation expression, exactly 0 for two or more all-equal values."""
    is_constant = (
        f"count({expr}) {over} > 1 AND min({expr}) {over} = max({expr}) {over}"
    )
    return f"CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({expr}) {over} END"


def relative_error(actual: str, predicted: str) -> str:
    return f"abs({actual} - {predicted}) / greatest(abs({actual}), pow(2, -52))"


def calendar_counts(date_expr: str) -> str:
    """Build the ``holidays`` and ``weekends`` count expressions for the month of ``date_expr``."""
    return f"""
        (SELECT count(DISTINCT holiday_date) FROM holiday_calendar
         WHERE date_trunc('month', holiday_date) = date_trunc('month', {date_expr}))::INT AS holidays,
        len([d FOR d IN range(1, day(last_day({date_expr})) + 1)
             IF isodow(make_date(year({date_expr}), month({date_expr}), d)) >= 6])::INT AS weekends"""


PRICES = f"SELECT * REPLACE ({select_finite(*PRICE_MEASURES)}) FROM price_history"
DISTINCT_PRICES = f"""
SELECT DISTINCT {BAR_COLUMNS} FROM ({PRICES}) WHERE grain_id IS NOT NULL AND dt IS NOT NULL"""


def ordered_bars(month: str = MONTH, prices_sql: str = DISTINCT_PRICES) -> str:
    return f"""
SELECT grain_id,
       row_number() OVER (
           PARTITION BY grain_id
           ORDER BY dt, v_mean NULLS FIRST, v_low NULLS FIRST, v_high NULLS FIRST,
                    v_std NULLS FIRST, v_count NULLS FIRST)::INT AS seq,
       dt, v_mean, v_low, v_high, v_std, v_count
FROM ({prices_sql}) WHERE dt < {month}"""


def spine(month: str = MONTH) -> str:
    return f"""
SELECT dt, {select_finite(*MODEL_INDICATORS)}
FROM (SELECT unnest(generate_series(DATE '2000-01-01', {month}, INTERVAL 1 MONTH))::DATE AS dt)
LEFT JOIN stat_indicators USING (dt) LEFT JOIN weather_indicators USING (dt)"""
