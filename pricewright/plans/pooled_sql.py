"""DuckDB SQL equivalents of the panel feature table and pooled regression tree jobs."""

from pricewright.plans.inputs_sql import (
    HORIZONS,
    INDICATORS,
    calendar_counts,
    ordered_bars,
    plus_months,
    spine,
)

PANEL_FEATURES = f"""
WITH remembered AS (
    SELECT *, {calendar_counts("dt")},
           list_reverse(list(v_mean) OVER (PARTITION BY grain_id ORDER BY seq
                                           ROWS BETWEEN 18 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM ({ordered_bars()})
),
framed AS (SELECT *, earlier[horizon:horizon + 11] AS frame FROM remembered, {HORIZONS})
SELECT grain_id, horizon, seq, f.dt,
       if(f.dt >= DATE '2024-06-01', 'holdout', 'train') AS split_role,
       v_mean AS label, earlier[horizon] AS lag_h, earlier[horizon + 1] AS lag_next,
       earlier[12] AS lag_12, list_avg(frame) AS mw_mean, list_stddev_samp(frame) AS mw_std,
       list_min(frame) AS mw_min, list_max(frame) AS mw_max, holidays, weekends,
       [{INDICATORS}] AS indicators
FROM framed f JOIN ({spine()}) s ON s.dt = {plus_months("f.dt", "-horizon")}
WHERE v_mean IS NOT NULL AND list_count(frame) = 12"""


def _tree_level_ctes(depth: int) -> str:
    """Build CTEs that split the nodes at ``depth`` by exhaustive search and route rows to children."""
    return f"""
candidates_{depth} AS (
    SELECT *, sum(n) OVER so_far AS left_n, sum(total) OVER so_far AS left_sum,
           sum(n) OVER (PARTITION BY horizon, node_no, slot) AS node_n
    FROM (SELECT horizon, node_no, slot, x, count(*) AS n, sum(target - mean_target) AS total
          FROM (SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS slot
                FROM (SELECT *, avg(target) OVER (PARTITION BY horizon, node_no) AS mean_target
                      FROM rows_{depth}))
          GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY horizon, node_no, slot ORDER BY x)
),
splits_{depth} AS MATERIALIZED (
    SELECT DISTINCT ON (horizon, node_no) horizon, node_no, slot, x
    FROM (SELECT *, left_sum ** 2 / left_n + left_sum ** 2 / (node_n - left_n) AS gain
          FROM candidates_{depth} WHERE left_n >= 20 AND node_n - left_n >= 20)
    QUALIFY gain > 1e-9 AND gain >= max(gain) OVER (PARTITION BY horizon, node_no) * (1 - 1e-9)
    ORDER BY slot, x
),
rows_{depth + 1} AS MATERIALIZED (
    SELECT horizon, 2 * node_no + (features[slot] > x)::INT AS node_no, target, features
    FROM rows_{depth} JOIN splits_{depth} USING (horizon, node_no)
)"""


_RATIO_FEATURES = ["lag_h", "lag_next", "lag_12", "mw_std", "mw_min", "mw_max"]
POOLED_REGRESSION_TREE = f"""
WITH rows_0 AS MATERIALIZED (
    SELECT horizon, 1 AS node_no, label / mw_mean AS target,
           ([price / mw_mean FOR price IN [{", ".join(_RATIO_FEATURES)}]] || [holidays, weekends])::FLOAT[]
               AS features
    FROM ({PANEL_FEATURES}) WHERE split_role = 'train' AND mw_mean > 0
), {", ".join(_tree_level_ctes(depth) for depth in range(3))}
SELECT horizon, node_no, n_rows, mean_target,
       {[*_RATIO_FEATURES, "holidays", "weekends"]}[slot] AS feature, x::DOUBLE AS threshold
FROM (SELECT horizon, node_no, count(*) AS n_rows, avg(target) AS mean_target
      FROM (FROM rows_0 UNION ALL FROM rows_1 UNION ALL FROM rows_2 UNION ALL FROM rows_3)
      GROUP BY ALL)
LEFT JOIN (FROM splits_0 UNION ALL FROM splits_1 UNION ALL FROM splits_2)
USING (horizon, node_no)"""
