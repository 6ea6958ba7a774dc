"""Brute-force reference implementations for verifying the optimized tree algorithms."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np


def scale(
    model: Mapping, values: Mapping[str, float | None]
) -> dict[str, float | None]:
    """Apply a stored model's scaler to ``values``, keyed by feature name."""
    return {
        s["feature"]: (
            None
            if (x := values[s["feature"]]) is None
            else (x - s["center"]) / s["spread"]
        )
        for s in model["scaler"]
    }


def compute_coalition_value(
    model: Mapping, coalition: Mapping[str, float | None]
) -> float:
    """Predict from the scaled features in ``coalition``, marginalizing out the rest by cover."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}

    def evaluate(node: Mapping) -> float:
        if node["leaf_value"] is not None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature"] not in coalition:
            return (
                left["cover"] * evaluate(left) + right["cover"] * evaluate(right)
            ) / node["cover"]
        x = coalition[node["feature"]]
        return evaluate(
            left
            if (node["missing_left"] if x is None else x <= node["threshold"])
            else right
        )

    preds = [evaluate(node) for node in model["nodes"] if node["node_no"] == 0]
    return (
        np.mean(preds)
        if model["learner"] == "forest"
        else model["base_value"] + sum(preds)
    )


def compute_shapley_values(
    model: Mapping, row: Mapping[str, float | None]
) -> dict[str, float]:
    """Compute each feature's Shapley value by enumerating all coalitions."""
    coalitions = (
        frozenset(c) for size in range(len(row) + 1) for c in combinations(row, size)
    )
    values = {
        c: compute_coalition_value(model, {name: row[name] for name in c})
        for c in coalitions
    }
    return {
        name: sum(
            (values[c | {name}] - values[c])
            / len(row)
            / math.comb(len(row) - 1, len(c))
            for c in values
            if name not in c
        )
        for name in row
    }


def split_gain(targets: np.ndarray, left: np.ndarray, penalty: float) -> float:
    def score(subset: np.ndarray) -> float:
        return subset.sum() ** 2 / max(len(subset) + penalty, 1)

    return score(targets[left]) + score(targets[~left]) - score(targets)


def iter_split_gains(
    x: np.ndarray, targets: np.ndarray, penalty: float
) -> Iterator[float]:
    """Yield the gain for every feature and threshold, trying missing values on both sides."""
    for column in x.T:
        for value in np.unique(column[~np.isnan(column)])[:-1]:
            yield split_gain(targets, column <= value, penalty)
            yield split_gain(targets, ~(column > value), penalty)


def brute_force_boost(
    x: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> Sequence[np.ndarray]:
    """Return staged predictions for all rows (0 to ``n_trees`` trees), using exhaustive search."""

    def add_tree(
        in_node: np.ndarray, residuals: np.ndarray, levels: int, pred: np.ndarray
    ) -> None:
        train_mask, splits = in_node & is_train, []
        for column in x.T if levels else ():
            values = np.unique(column[train_mask & ~np.isnan(column)])
            for threshold in (values[:-1] + values[1:]) / 2:
                for left in (
                    (column <= threshold) | np.isnan(column),
                    column <= threshold,
                ):
                    splits.append(
                        (split_gain(residuals[train_mask], left[train_mask], 1), left)
                    )
        best_gain = max((gain for gain, _ in splits), default=0)
        if best_gain <= 1e-6:
            pred[in_node] += (
                learning_rate * residuals[train_mask].sum() / (train_mask.sum() + 1)
            )
            return
        left = next(left for gain, left in splits if gain >= best_gain * (1 - 1e-9))
        add_tree(in_node & left, residuals, levels - 1, pred)
        add_tree(in_node & ~left, residuals, levels - 1, pred)

    stages = [np.full(len(x), labels[is_train].mean())]
    for _ in range(n_trees):
        stages.append(stages[-1].copy())
        add_tree(
            np.ones(len(x), dtype=bool), labels - stages[-2], max_depth, stages[-1]
        )
    return stages
