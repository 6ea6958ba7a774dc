"""DuckDB SQL reference implementations of the indicator jobs."""

from pricewright.plans.inputs_sql import (
    HORIZONS,
    INDICATORS,
    ordered_bars,
    plus_months,
    spine,
)

INDICATOR_SPINE = spine()

INDICATOR_LAG_JOIN = f"""
SELECT grain_id, seq, b.dt, s.dt AS source_dt, v_mean, {INDICATORS}
FROM ({ordered_bars()}) b JOIN ({spine()}) s ON s.dt = {plus_months("b.dt", -2)}"""

INDICATOR_LAG_CORRELATION = f"""
WITH readings AS (
    SELECT {plus_months("dt", "horizon")} AS dt, horizon AS lag_months, indicator, reading
    FROM (UNPIVOT ({spine()}) ON {INDICATORS} INTO NAME indicator VALUE reading), {HORIZONS}
),
correlations AS (
    SELECT grain_id, lag_months, indicator, count(*)::INT AS n, corr(v_mean, reading) AS correlation
    FROM ({ordered_bars()}) JOIN readings USING (dt)
    WHERE v_mean IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL
    HAVING n >= 24 AND min(v_mean) < max(v_mean) AND min(reading) < max(reading)
)
SELECT grain_id, lag_months,
       row_number() OVER (PARTITION BY grain_id, lag_months
                          ORDER BY round(abs(correlation), 9) DESC, indicator)::INT AS place,
       indicator, n, correlation
FROM correlations QUALIFY place <= 3"""
