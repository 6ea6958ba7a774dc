"""Compact tree serialization, nine bytes per node, for ensembles used only for prediction.

Nodes are stored in breadth-first order, so no child pointers are needed. Each holds its threshold
or leaf value and a ``test`` code: zero for a leaf, otherwise the split feature and the default
direction for missing values.
"""

from __future__ import annotations

import numpy as np

from pricewright.trees.ensemble import LEAF, Ensemble, SplitRules, Trees


def pack_trees(ensemble: Ensemble, feature_mask: np.ndarray) -> bytes:
    """Serialize every member's trees, reindexing features to those selected by ``feature_mask``."""
    trees = ensemble.trees.part(ensemble.trees.roots)
    rules = ensemble.rules
    nodes = np.empty(len(trees.rule), _get_node_dtype(np.count_nonzero(feature_mask)))
    codes = 2 * feature_mask.cumsum()[rules.feature] + rules.missing_left
    is_split = trees.rule != LEAF
    nodes["test"] = codes[trees.rule] * is_split
    nodes["number"] = np.where(is_split, rules.threshold[trees.rule], trees.value)
    return nodes.tobytes()


def unpack_trees(packed: bytes, n_features: int) -> tuple[Trees, SplitRules]:
    """Deserialize trees packed with ``n_features`` selected features. Covers are set to NaN."""
    nodes = np.frombuffer(packed, _get_node_dtype(n_features))
    is_split = nodes["test"] > 0
    values = nodes["number"].copy()
    (splits,) = is_split.nonzero()
    codes = nodes["test"][splits]
    n_trees = len(nodes) - 2 * len(splits)
    columns = is_split.cumsum() * is_split, values, np.full(len(nodes), np.nan)
    roots, descendants = zip(
        *((column[:n_trees], column[n_trees:]) for column in columns)
    )
    rules = SplitRules.numbered_from_one(codes // 2 - 1, values[splits], codes & 1)
    return Trees.from_levels([roots, descendants]), rules


def _get_node_dtype(n_features: int) -> np.dtype:
    code_dtype = np.min_scalar_type(2 * n_features + 1).newbyteorder("<")
    return np.dtype([("test", code_dtype), ("number", "<f8")])
