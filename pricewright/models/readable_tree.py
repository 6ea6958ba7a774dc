"""Small, interpretable regression trees with exact splits, one per horizon across all series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, expr, get, lit

from pricewright.models.exact_splits import SplitCriterion, best_splits
from pricewright.operators.panel import PRICE_FEATURES, Panel
from pricewright.runtime import materialize, new_temp_path
from pricewright.sources.files import save_table

MAX_DEPTH = 3
CRITERION = SplitCriterion(penalty=0.0, min_leaf_rows=20, min_gain=1e-9)

_RATIO_FEATURES = tuple(name for name in PRICE_FEATURES if name != "mw_mean")
FEATURES = (*_RATIO_FEATURES, "holidays", "weekends")
_NODE_KEY = ["horizon", "node_no"]


def grow_readable_trees(panel: Panel, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Fit a tree per horizon to predict price relative to its yearly mean, and return the nodes.

    Node k has children 2k and 2k + 1, and leaves have a null ``feature``. The node tables have at
    most ``2 ** max_depth`` rows per horizon, so rows are assigned to nodes with broadcast joins.
    """
    train = panel.price_rows().where("split_role = 'train' AND mw_mean > 0")
    normalized = panel.with_month_features(train).selectExpr(
        "horizon",
        "label / mw_mean AS ratio",
        *(f"float({name} / mw_mean) AS {name}" for name in _RATIO_FEATURES),
        *(f"float({name}) AS {name}" for name in FEATURES[len(_RATIO_FEATURES) :]),
    )
    rows = save_table(
        normalized, new_temp_path(train.sparkSession, "tree-rows")
    ).selectExpr(
        "horizon", "1 AS node_no", "ratio", f"array({', '.join(FEATURES)}) AS features"
    )
    level = _aggregate_node_stats(rows)
    completed_levels = []
    for _ in range(max_depth):
        rows_with_stats = rows.join(broadcast(level), _NODE_KEY)
        centered = rows_with_stats.selectExpr("*", "ratio - mean_target AS target")
        splits = materialize(best_splits(centered, _NODE_KEY, CRITERION))
        completed_levels.append(level.join(splits, _NODE_KEY, "left"))
        rows = rows.join(broadcast(splits), _NODE_KEY).selectExpr(
            "horizon",
            "2 * node_no + int(features[slot] > value) AS node_no",
            "ratio",
            "features",
        )
        level = _aggregate_node_stats(rows)
    for completed_level in completed_levels:
        level = level.unionByName(completed_level, allowMissingColumns=True)
    return level.select(
        *_NODE_KEY,
        "n_rows",
        "mean_target",
        get(lit(list(FEATURES)), "slot").alias("feature"),
        expr("double(value) AS threshold"),
    )


def _aggregate_node_stats(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy(*_NODE_KEY).agg(
            count("*").alias("n_rows"), avg("ratio").alias("mean_target")
        )
    )
