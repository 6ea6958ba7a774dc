"""DuckDB SQL equivalents of stored model auditing and scoring, using recursive tree traversal."""

from pricewright.plans.inputs_sql import DISTINCT_PRICES, MONTH
from pricewright.plans.model_features_sql import PLAN, unnest_features, feature_ctes

_NODES_CTE = """
tree_nodes AS (SELECT grain_id, horizon, unnest(nodes, recursive := true) FROM stored_models)"""


def _scored_cte(
    table: str,
    month: str = MONTH,
    prices: str = DISTINCT_PRICES,
    value: str = "feature_value",
) -> str:
    """Build a ``WITH`` clause whose ``scored`` CTE has a prediction for each row of ``table``."""
    return f"""WITH RECURSIVE {feature_ctes(month, prices)}, {_NODES_CTE},
usable AS (
    SELECT m.* FROM stored_models m JOIN planned USING (grain_id, horizon)
    WHERE list_has_all(feature_names, [s.feature FOR s IN m.scaler])
),
scaled AS MATERIALIZED (
    SELECT grain_id, horizon, seq, feature, ({value} - center) / spread AS x,
           {value} IS DISTINCT FROM feature_value AS is_changed
    FROM {unnest_features(table)}
    JOIN (SELECT grain_id, horizon, unnest(scaler, recursive := true) FROM usable)
    USING (grain_id, horizon, feature)
),
walk AS (
    SELECT grain_id, horizon, seq, tree_no, node_no
    FROM {table} JOIN tree_nodes USING (grain_id, horizon) WHERE node_no = 0
    UNION ALL
    SELECT grain_id, horizon, seq, tree_no,
           if(coalesce(x <= threshold, missing_left), left_no, right_no)
    FROM walk JOIN tree_nodes USING (grain_id, horizon, tree_no, node_no)
    JOIN scaled USING (grain_id, horizon, seq, feature)
),
scored AS (
    SELECT grain_id, horizon, seq, dt, label, learner, count(*)::INT AS n_members,
           if(learner = 'forest', avg(leaf_value), base_value + sum(leaf_value)) AS pred,
           if(learner = 'forest', stddev_pop(leaf_value), NULL) AS sigma
    FROM walk JOIN tree_nodes USING (grain_id, horizon, tree_no, node_no)
    JOIN {table} USING (grain_id, horizon, seq) JOIN usable USING (grain_id, horizon)
    WHERE leaf_value IS NOT NULL
    GROUP BY grain_id, horizon, seq, dt, label, learner, base_value
)"""


def stored_forecasts(month: str = MONTH, prices: str = DISTINCT_PRICES) -> str:
    """Build a query that forecasts from the stored models for one reference month."""
    return f"""{_scored_cte("scoring", month, prices)}
SELECT {month} AS snapshot_dt, grain_id, horizon - 1 AS h, dt AS target_dt, pred,
       if(sigma IS NULL, NULL, greatest(pred - 1.645 * sigma, 0)) AS pred_min,
       pred + 1.645 * sigma AS pred_max
FROM scored"""


def _scenario_forecasts(scenario: str, feature_pattern: str, override_expr: str) -> str:
    """Build a forecast query with features matching ``feature_pattern`` set to ``override_expr``."""
    value = f"if(feature LIKE '{feature_pattern}', {override_expr}, feature_value)"
    return f"""({_scored_cte("scoring", value=value)}
SELECT grain_id, horizon - 1 AS h, '{scenario}' AS scenario, pred, sigma,
       (SELECT count(*) FILTER (is_changed) FROM scaled
        WHERE grain_id = s.grain_id AND horizon = s.horizon)::INT AS n_changed
FROM scored s)"""


MODEL_STORE_AUDIT = f"""WITH RECURSIVE {PLAN}, {_NODES_CTE},
descent AS (
    SELECT grain_id, horizon, tree_no, node_no, 0 AS depth FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT grain_id, horizon, tree_no, unnest([left_no, right_no]), depth + 1
    FROM descent JOIN tree_nodes USING (grain_id, horizon, tree_no, node_no)
    WHERE leaf_value IS NULL
),
sizes AS (
    SELECT grain_id, horizon, count(DISTINCT tree_no)::INT AS n_trees,
           count(leaf_value)::INT AS n_leaves, max(depth) AS tree_depth
    FROM descent JOIN tree_nodes USING (grain_id, horizon, tree_no, node_no) GROUP BY ALL
)
SELECT grain_id, horizon,
       CASE WHEN nodes IS NULL THEN 'missing' WHEN feature_names IS NULL THEN 'orphan'
            WHEN list_has_all(feature_names, [s.feature FOR s IN m.scaler]) THEN 'usable'
            ELSE 'mismatch' END AS status,
       date_diff('month', trained_for, {MONTH})::INT AS age_months, n_trees, n_leaves, tree_depth
FROM planned FULL JOIN (FROM stored_models JOIN sizes USING (grain_id, horizon)) m
USING (grain_id, horizon)"""

FORECAST_FROM_STORED_MODELS = stored_forecasts()

INDICATOR_STRESS_TEST = f"""
SELECT grain_id, h, scenario, target_dt, n_changed, base.pred AS base_pred, moved.pred,
       if(sigma IS NULL, NULL, greatest(moved.pred - 1.645 * sigma, 0)) AS pred_min,
       moved.pred + 1.645 * sigma AS pred_max, moved.pred - base.pred AS pred_change
FROM ({_scenario_forecasts("warm", "%temp%", "feature_value + 2")}
      UNION ALL {_scenario_forecasts("dry", "rainfall", "feature_value / 2")}
      UNION ALL {_scenario_forecasts("stats_up", "stat%", "feature_value * 1.1")}
      UNION ALL {_scenario_forecasts("stats_late", "stat%", "NULL")}) moved
JOIN ({FORECAST_FROM_STORED_MODELS}) base USING (grain_id, h)"""

STORED_MODEL_SCORES = f"""{_scored_cte("training")}
SELECT grain_id, horizon, seq, dt, label AS actual, pred, label - pred AS residual FROM scored"""

STORED_FOREST_INTERVALS = f"""{_scored_cte("training")}
SELECT grain_id, horizon, seq, dt, n_members, pred AS member_mean, sigma,
       pred - 1.645 * sigma AS lower_90, pred + 1.645 * sigma AS upper_90,
       pred - 1.96 * sigma AS lower_95, pred + 1.96 * sigma AS upper_95
FROM scored WHERE learner = 'forest'"""
