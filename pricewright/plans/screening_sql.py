"""DuckDB SQL equivalents of the outlier and seasonality screening jobs."""

from pricewright.plans.inputs_sql import ordered_bars

PRICE_SPIKE_SCREEN = f"""
WITH placed AS (
    SELECT grain_id, seq, dt, v_mean,
           CASE WHEN count(positive) OVER near >= 3 THEN median(positive) OVER near END
               AS usual_price
    FROM (SELECT *, CASE WHEN v_mean > 0 THEN v_mean END AS positive FROM ({ordered_bars()}))
    WINDOW near AS (PARTITION BY grain_id ORDER BY seq ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
)
SELECT *, CASE WHEN v_mean IS NULL THEN 'no_price' WHEN v_mean <= 0 THEN 'nonpositive'
               WHEN usual_price IS NULL THEN 'unchecked' WHEN v_mean > 5 * usual_price THEN 'high'
               WHEN 5 * v_mean < usual_price THEN 'low' ELSE 'ok' END AS status
FROM placed
"""

SEASON_SETTINGS = f"""
WITH priced AS (SELECT * FROM ({ordered_bars()}) WHERE v_mean IS NOT NULL),
traded AS (SELECT DISTINCT grain_id, date_trunc('month', dt)::DATE AS dt, 1 AS has_bar FROM priced),
spans AS (
    SELECT grain_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 MONTH))::DATE AS dt
    FROM traded GROUP BY grain_id HAVING count(*) >= 24
),
in_season AS (
    SELECT grain_id, month(dt)::INT AS month_no FROM spans LEFT JOIN traded USING (grain_id, dt)
    GROUP BY ALL HAVING 10 * count(has_bar) >= count(*)
),
breaks AS (
    SELECT *, month_no - 1 - coalesce(lag(month_no) OVER (PARTITION BY grain_id ORDER BY month_no),
                                      max(month_no) OVER (PARTITION BY grain_id) - 12) AS idle
    FROM in_season
),
seasons AS (
    SELECT grain_id, list(month_no ORDER BY month_no) AS onehot_months, max(idle) AS break_months,
           first(month_no ORDER BY idle DESC, month_no) AS anchor_month
    FROM breaks GROUP BY grain_id HAVING count(*) < 12
)
SELECT grain_id, onehot_months, break_months, anchor_month, median(v_mean) AS anchor_value
FROM seasons JOIN priced USING (grain_id) WHERE month(dt) = anchor_month GROUP BY ALL
"""
