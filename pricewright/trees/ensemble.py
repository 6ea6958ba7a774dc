"""Regression trees stored as flat arrays for vectorized traversal."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

FOREST, BOOSTED = "forest", "boosted"
LEAF = 0

_NODES_PER_SHARED_RULE = 16


class SplitRules(NamedTuple):
    """Split conditions of the form "feature <= threshold". Rule ``LEAF`` sends every row left."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray

    @classmethod
    def numbered_from_one(cls, feature, threshold, missing_left) -> SplitRules:
        return cls(
            np.append(0, feature).astype(np.intp),
            np.append(np.inf, threshold),
            np.append(True, missing_left).astype(bool),
        )

    def send_left(
        self, x: np.ndarray, rows: np.ndarray, rule: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``rows`` of ``x`` that go left under the corresponding ``rule``."""
        values = x[rows, self.feature[rule]]
        return (values <= self.threshold[rule]) | (
            np.isnan(values) & self.missing_left[rule]
        )


class Trees(NamedTuple):
    """Node arrays for a set of trees. A leaf has rule ``LEAF`` and is its own left child."""

    roots: np.ndarray
    rule: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_levels(
        cls, levels: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> Trees:
        """Build trees from per-level rule, value and cover arrays in breadth-first order."""
        rule, value, cover = (np.concatenate(column) for column in zip(*levels))
        n_trees = len(levels[0][0])
        is_split = rule != LEAF
        left = np.where(
            is_split, n_trees - 2 + 2 * np.cumsum(is_split), np.arange(len(rule))
        )
        return cls(np.arange(n_trees), rule, left, left + is_split, value, cover)

    @classmethod
    def joined(cls, parts: Sequence[Trees], axis: int = 0) -> Trees:
        """Combine the trees in ``parts``, concatenating their roots along ``axis``."""
        offsets = np.cumsum([0, *(len(part.rule) for part in parts)])
        reindexed = [
            part._replace(
                roots=part.roots + offset,
                left=part.left + offset,
                right=part.right + offset,
            )
            for part, offset in zip(parts, offsets)
        ]
        roots, *node_arrays = zip(*reindexed)
        return cls(np.concatenate(roots, axis), *map(np.concatenate, node_arrays))

    def walk(
        self,
        send_left: Callable,
        rows: np.ndarray,
        start: np.ndarray,
        max_depth: float = np.inf,
    ) -> np.ndarray:
        """Return the node each row reaches from ``start`` in at most ``max_depth`` steps."""
        node, depth = start + np.zeros_like(rows), 0
        while depth < max_depth and (rule := self.rule.take(node)).any():
            right = self.right.take(node)
            node = right + (self.left.take(node) - right) * send_left(rows, rule)
            depth += 1
        return node

    def part(self, roots: np.ndarray, max_depth: float = np.inf) -> Trees:
        """Extract the trees with the given ``roots``, truncated to ``max_depth``."""
        levels, level = [], roots.ravel()
        while len(level):
            rule = np.where(len(levels) < max_depth, self.rule[level], LEAF)
            levels.append((rule, self.value[level], self.cover[level]))
            level = np.column_stack([self.left[level], self.right[level]])[
                rule != LEAF
            ].ravel()
        return Trees.from_levels(levels)._replace(
            roots=np.arange(roots.size).reshape(roots.shape)
        )

    def depth(self) -> int:
        """Return the maximum number of splits on any root-to-leaf path."""
        return int(self.depths().max(initial=0))

    def depths(self) -> np.ndarray:
        """Return the :meth:`depth` of each tree."""
        level = self.roots.ravel()
        tree_ids = np.arange(len(level))
        depths = np.zeros(len(level), np.int32)
        while (is_split := self.rule[level] != LEAF).any():
            splits = level[is_split]
            tree_ids = tree_ids[is_split]
            depths[np.unique(tree_ids)] += 1
            level = np.append(self.left[splits], self.right[splits])
            tree_ids = np.tile(tree_ids, 2)
        return depths


class Ensemble(NamedTuple):
    """Forests or boosted models with shared rules. ``trees.roots`` has shape (members, trees).

    A single model has one member; bootstrap or cross-validation refits have one member per refit.
    """

    learner: str
    base: np.ndarray
    trees: Trees
    rules: SplitRules

    def leaves(self, x: np.ndarray, max_depth: float = np.inf) -> np.ndarray:
        """Return the leaf values for ``x``, with shape (members, trees, rows)."""
        return next(self.leaves_by_depth(x, [max_depth]))

    def leaves_by_depth(
        self, x: np.ndarray, depths: Sequence[float]
    ) -> Iterator[np.ndarray]:
        """Yield the :meth:`leaves` at each of the ascending ``depths`` in a single traversal.

        When many trees share few rules, as in pooled models, each rule is evaluated once per row
        and cached.
        """

        def cached_send_left(rows: np.ndarray, rule: np.ndarray) -> np.ndarray:
            return goes_left.take(rows * n_rules + rule)

        rows = np.arange(len(x))
        node = self.trees.roots[:, :, None]
        send_left = partial(self.rules.send_left, x)
        n_rules = len(self.rules.feature)
        if n_rules * _NODES_PER_SHARED_RULE <= len(self.trees.rule):
            goes_left = send_left(slice(None), np.arange(n_rules)).ravel()
            send_left = cached_send_left
        for prev_depth, depth in pairwise([0, *depths]):
            node = self.trees.walk(send_left, rows, node, depth - prev_depth)
            yield self.trees.value.take(node)

    def staged(self, leaves: np.ndarray) -> np.ndarray:
        """Return predictions after 0, 1, 2, ... trees, with shape (members, trees + 1, rows)."""
        base_scores = np.broadcast_to(self.base[:, None, None], leaves[:, :1].shape)
        totals = np.cumsum(leaves, axis=1)
        if self.learner == BOOSTED:
            return np.concatenate([base_scores, base_scores + totals], axis=1)
        means = totals / np.arange(1, leaves.shape[1] + 1)[:, None]
        clipped_means = means.clip(
            leaves.min(1, keepdims=True), leaves.max(1, keepdims=True)
        )
        return np.concatenate([base_scores, clipped_means], axis=1)

    def member(self, index: int) -> Ensemble:
        """Return the member at ``index`` as a single-member ensemble."""
        trees = self.trees._replace(roots=self.trees.roots[[index]])
        return self._replace(base=self.base[[index]], trees=trees)

    def as_shard(self, first_tree: int, n_trees: int) -> Ensemble:
        """Return these trees as a shard of an ``n_trees`` ensemble, padded with zero leaves."""
        zero_leaf = Trees.from_levels([(np.array([LEAF]), np.zeros(1), np.ones(1))])
        padded = Trees.joined(
            [self.trees._replace(roots=self.trees.roots[0]), zero_leaf]
        )
        roots = np.full((len(self.base), n_trees), len(self.trees.rule))
        roots[:, first_tree : first_tree + self.trees.roots.shape[1]] = self.trees.roots
        return self._replace(
            base=self.base * (first_tree == 0), trees=padded._replace(roots=roots)
        )
