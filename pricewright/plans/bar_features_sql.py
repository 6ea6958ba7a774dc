"""DuckDB SQL reference implementations of the bar feature jobs."""

from pricewright.plans.inputs_sql import (
    HORIZONS,
    calendar_counts,
    deviation,
    ordered_bars,
    plus_months,
)

_BARS_CTE = f"WITH bars AS ({ordered_bars()})"

TARGET_LAGS = f"""{_BARS_CTE}
SELECT grain_id, seq, dt, v_mean, lag(v_mean, 2) OVER w AS v_prev_2,
       lag(v_mean, 3) OVER w AS v_prev_3, lag(v_mean, 6) OVER w AS v_prev_6
FROM bars WINDOW w AS (PARTITION BY grain_id ORDER BY seq)"""

LAGGED_BAR_RANGES = f"""{_BARS_CTE}
SELECT * FROM (
    SELECT b.grain_id, b.seq, b.dt, trunc(b.v_mean) AS label, e.v_low AS v_low_2,
           e.v_high AS v_high_2, CASE WHEN e.v_count = 1 THEN 0 ELSE e.v_std END AS v_std_2
    FROM bars b JOIN bars e ON e.grain_id = b.grain_id AND e.seq = b.seq - 2)
WHERE COLUMNS(*) IS NOT NULL"""

SHIFTED_ROLLING_STATS = f"""{_BARS_CTE}
SELECT grain_id, seq, dt,
       if(count(v_mean) OVER six = 6, avg(v_mean) OVER six, NULL) AS v_mw_mean_6,
       if(count(v_mean) OVER six = 6, {deviation("v_mean", "OVER six")}, NULL) AS v_mw_std_6,
       if(count(v_mean) OVER six = 6, min(v_mean) OVER six, NULL) AS v_mw_min_6,
       if(count(v_mean) OVER six = 6, max(v_mean) OVER six, NULL) AS v_mw_max_6,
       if(count(v_mean) OVER eight = 8, avg(v_mean) OVER eight, NULL) AS v_mw_mean_8,
       if(count(v_mean) OVER eight = 8, {deviation("v_mean", "OVER eight")}, NULL) AS v_mw_std_8
FROM bars
WINDOW six AS (PARTITION BY grain_id ORDER BY seq ROWS BETWEEN 7 PRECEDING AND 2 PRECEDING),
       eight AS (PARTITION BY grain_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND 2 PRECEDING)"""

_MONTH_FLAGS = ", ".join(
    f"(month(dt) = {m})::INT AS month_{m}" for m in (1, 2, 3, 4, 5, 11, 12)
)
CALENDAR_FEATURES = f"{_BARS_CTE} SELECT grain_id, seq, dt, {calendar_counts('dt')}, {_MONTH_FLAGS} FROM bars"

FUTURE_ROWS = f"""{_BARS_CTE}
SELECT grain_id, horizon, step, {plus_months("last_dt", "step")} AS dt, step = horizon AS is_target,
       date_diff('month', last_dt, DATE '2024-11-01')::INT AS months_behind
FROM (SELECT grain_id, max(dt) AS last_dt FROM bars GROUP BY 1),
     (SELECT horizon, unnest(range(1, horizon + 1))::INT AS step FROM {HORIZONS})"""

SEASON_ANCHORS = f"""{_BARS_CTE},
novembers AS (
    SELECT grain_id, last_dt,
           make_date(unnest(range(year(first_dt), year(last_dt) + 1)), 11, 1) AS dt
    FROM (SELECT grain_id, min(dt) AS first_dt, max(dt) AS last_dt FROM bars GROUP BY 1)
),
together AS (
    SELECT grain_id, seq, dt, 'bar' AS row_kind, false AS collides, v_mean, v_low, v_high, v_std
    FROM bars
    UNION ALL
    SELECT grain_id, NULL, dt, 'anchor',
           EXISTS (FROM bars WHERE bars.grain_id = n.grain_id AND bars.dt = n.dt), 2000, 0, 0, 0
    FROM novembers n WHERE dt <= last_dt
)
SELECT * REPLACE (row_number() OVER (PARTITION BY grain_id ORDER BY dt, seq NULLS LAST)::INT AS seq)
FROM together"""
