"""Exact split search over all columns and thresholds, vectorized across the nodes of a level.

The matrix is presorted once. Large nodes scan the presorted order to shortlist candidate splits,
while small nodes sort the integer ranks of their rows. Both paths select splits using exact sums.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricewright.trees.ensemble import SplitRules
from pricewright.trees.nodes import NodeBatch, find_run_starts, expand_ranges
from pricewright.trees.shortlist import SortedBlocks, shortlist_splits

# Performance tuning only; these never affect which split is selected.
_VALUES_PER_SCAN = 64_000
_ENTRIES_PER_SORT = 128
_VALUES_PER_SHORTLIST = 3_000_000
_LEAST_VALUES_SHORTLISTED = 36_000
_LEAST_SHORTLISTED = 7
_MIN_SHORTLIST_FRACTION = 0.03
_MIN_STACK_FRACTION = 0.15

# Above this node weight, 16-bit sums are too imprecise to prune many candidates.
_MAX_SHORTLIST_WEIGHT = 600


class _SplitCandidates(NamedTuple):
    """Splits tied for the best score in their ``node``, each between ranks ``low`` and ``high``."""

    node: np.ndarray
    column: np.ndarray
    missing_left: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SortedColumns(NamedTuple):
    """Presorted non-constant columns of ``x``. Columns with missing values come first.

    ``ranks`` has shape (columns, rows) and holds each value's 1-based dense rank in the column's
    distinct ``values``, or 0 if it is missing. ``margin`` is added to thresholds. ``model_rows`` is
    the maximum row count per model, which is less than ``len(x)`` if ``x`` stacks the matrices of
    several models.
    """

    x: np.ndarray
    margin: float
    feature: np.ndarray
    values: np.ndarray
    ranks: np.ndarray
    blocks: SortedBlocks
    model_rows: int

    @classmethod
    def of(
        cls, x: np.ndarray, margin: float = 0.0, sizes: Sequence[int] = ()
    ) -> SortedColumns:
        """Presort ``x``. With ``sizes``, treat it as stacked matrices and rank each separately."""
        sizes = np.array(sizes or [len(x)])
        varies = np.fmin.reduce(x) < np.fmax.reduce(x)
        has_missing = np.isnan(x).any(axis=0)
        _, feature_ids = np.stack(
            [varies & has_missing, varies & ~has_missing]
        ).nonzero()
        columns = x.T[feature_ids]
        bounds = np.append(0, sizes.cumsum())
        order = np.hstack(
            [
                columns[:, start:end].argsort(axis=1) + start
                for start, end in pairwise(bounds)
            ]
        )
        sorted_values = np.take_along_axis(columns, order, axis=1)
        is_new_value = np.diff(sorted_values, prepend=np.nan) > 0
        is_new_value[:, bounds[1:-1]] = True
        sorted_ranks = (1 + is_new_value.cumsum(axis=1)) * ~np.isnan(sorted_values)
        values = np.empty((len(feature_ids), len(x) + 1))
        ranks = np.empty(order.shape, np.int32)
        np.put_along_axis(values, sorted_ranks, sorted_values, axis=1)
        np.put_along_axis(ranks, order, sorted_ranks, axis=1)
        blocks = SortedBlocks.of(
            order, sorted_ranks, np.count_nonzero(varies & has_missing), sizes
        )
        return cls(x, margin, feature_ids, values, ranks, blocks, int(sizes.max()))

    def best_splits(
        self, node: np.ndarray, weight: np.ndarray, target: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, SplitRules]:
        """Return the nodes that gain from a split, in ascending order, and their split rules.

        Array arguments have one element per entry. Rows with weighted target sum G and total
        weight n score ``G * G / (n + penalty)``. Thresholds are midpoints between adjacent distinct
        values in the node, and missing values all go to the same side. Ties are broken by lowest
        feature index, then lowest threshold, then sending missing values left. Weights and the
        penalty must be integer-valued, and zero-weight entries are ignored.
        """
        nodes = NodeBatch.of(
            len(self.x), node, weight, target, penalty, self.model_rows
        )
        if not (results := self._best_cuts(nodes)):
            return node[:0], SplitRules(node[:0], np.empty(0), np.empty(0, bool))
        splits = (
            results[0]
            if len(results) == 1
            else _SplitCandidates(*map(np.concatenate, zip(*results)))
        )
        order = np.lexsort(
            [~splits.missing_left, splits.low, self.feature[splits.column], splits.node]
        )
        best_idx = order[find_run_starts(splits.node[order])]
        node, column, missing_left, *adjacent_ranks = (
            field[best_idx] for field in splits
        )
        low, high = self.values[column, adjacent_ranks]
        threshold = (low + high) / 2 + self.margin
        threshold = np.where(threshold < high, threshold, low)
        return node, SplitRules(self.feature[column], threshold, missing_left)

    def _best_cuts(self, nodes: NodeBatch) -> list[_SplitCandidates]:
        """Find the best split candidates for each node.

        Large nodes use shortlists if there are enough of them. The remaining nodes, and any whose
        shortlist is too long, fall back to sorting.
        """
        results = []
        is_pending = nodes.could_gain() & (len(self.feature) > 0)
        is_stacked = self.model_rows < len(self.x)
        is_large = (
            nodes.sizes > _LEAST_SHORTLISTED + _MIN_SHORTLIST_FRACTION * self.model_rows
        )
        (large_nodes,) = (
            is_pending & is_large & (nodes.whole <= _MAX_SHORTLIST_WEIGHT)
        ).nonzero()
        min_values = max(
            _LEAST_VALUES_SHORTLISTED,
            _MIN_STACK_FRACTION * self.ranks.size * is_stacked,
        )
        if nodes.sizes[large_nodes].sum() * len(self.feature) < min_values:
            large_nodes = large_nodes[:0]
        batch_size = max(
            _VALUES_PER_SHORTLIST // max(self.model_rows * len(self.feature), 1), 1
        )
        for batch in (
            large_nodes[i : i + batch_size]
            for i in range(0, len(large_nodes), batch_size)
        ):
            slot, column, low = shortlist_splits(self.blocks, nodes.take(batch))
            is_pending[batch] = np.bincount(slot, minlength=len(batch)) > len(
                self.feature
            )
            mask = ~is_pending[batch[slot]]
            results.append(
                self._best_listed(nodes, batch[slot[mask]], column[mask], low[mask])
            )
        if is_pending.any():
            pending_nodes = (
                nodes if is_pending.all() else nodes.take(is_pending.nonzero()[0])
            )
            sort_bounds = _coalesce_bounds(
                pending_nodes.bounds.tolist(), _ENTRIES_PER_SORT
            )
            for start, end in pairwise(
                _coalesce_bounds(sort_bounds, _VALUES_PER_SCAN // len(self.feature))
            ):
                bounds = sort_bounds[
                    bisect_left(sort_bounds, start) : bisect_right(sort_bounds, end)
                ]
                results.append(self._best_sorted(pending_nodes, bounds))
        return results

    def _best_listed(
        self,
        nodes: NodeBatch,
        node_idx: np.ndarray,
        column: np.ndarray,
        low: np.ndarray,
    ) -> _SplitCandidates:
        """Return the best shortlisted splits for each node.

        Each candidate splits node ``node_idx`` on ``column``, just after rank ``low``.
        """
        batch = nodes.take(node_idx)
        ranks = self.ranks.take((column * len(self.x))[batch.owner] + batch.rows)
        is_right = ranks > low[batch.owner]
        starts = batch.bounds[:-1]
        sentinel = len(self.x) + 1
        high = np.minimum.reduceat(np.where(is_right, ranks, sentinel), starts)
        sums = batch.last_sum - np.add.reduceat(batch.steps * is_right, starts)
        sums = np.stack(
            [sums, sums - np.add.reduceat(batch.steps * (ranks == 0), starts)]
        )
        scores = nodes.scores(node_idx, sums, high < sentinel)
        missing_side, best = (
            scores >= nodes.winning_scores(node_idx, scores.max(axis=0))
        ).nonzero()
        return _SplitCandidates(
            batch.numbers[best], column[best], missing_side == 0, low[best], high[best]
        )

    def _best_sorted(self, nodes: NodeBatch, bounds: list[int]) -> _SplitCandidates:
        """Score every split of the nodes with entries within ``bounds`` and return the best.

        Missing values sort first, so they go left by default. Only splits preceded by missing
        values are rescored with those values sent right.
        """
        ranks, sums, can_split = self._running_sums(nodes, bounds)
        node_idx = nodes.owner[bounds[0] : bounds[-1]]
        nullable_cols = slice(self.blocks.n_patchy)
        last_missing = np.flatnonzero(
            can_split[nullable_cols] & (ranks[nullable_cols] == 0)
        )
        can_split.put(last_missing, False)
        nan_left_scores = nodes.scores(node_idx, sums, can_split)

        pos = last_missing % len(node_idx)
        n_non_missing = nodes.bounds[node_idx[pos] + 1] - bounds[0] - pos - 1
        run_idx, flat_idx = expand_ranges(last_missing + 1, n_non_missing)
        missing_sums = sums.take(last_missing) - nodes.first_sum[node_idx[pos]]
        split_nodes = node_idx[pos][run_idx]
        nan_right_scores = nodes.scores(
            split_nodes,
            sums.take(flat_idx) - missing_sums[run_idx],
            can_split.take(flat_idx),
        )

        scores = np.concatenate([nan_left_scores.max(axis=0), nan_right_scores])
        cutoffs = nodes.winning_scores(np.concatenate([node_idx, split_nodes]), scores)
        is_best = scores >= cutoffs
        (pos,), feature_order = (
            is_best[: len(node_idx)].nonzero(),
            self.feature.argsort(),
        )
        first_best = (nan_left_scores.take(pos, axis=1) >= cutoffs[pos])[
            feature_order
        ].argmax(axis=0)
        flat_idx = np.concatenate(
            [
                feature_order[first_best] * len(node_idx) + pos,
                flat_idx[is_best[len(node_idx) :]],
            ]
        )
        node = nodes.numbers[node_idx[flat_idx % len(node_idx)]]
        adjacent_ranks = ranks.take([flat_idx, flat_idx + 1])
        return _SplitCandidates(
            node,
            flat_idx // len(node_idx),
            np.arange(len(flat_idx)) < len(pos),
            *adjacent_ranks,
        )

    def _running_sums(
        self, nodes: NodeBatch, bounds: list[int]
    ) -> tuple[np.ndarray, ...]:
        """Return sorted ranks, prefix sums and a mask of rank increases, per column and node."""
        entry_slice = slice(bounds[0], bounds[-1])
        node_slice = slice(*nodes.bounds.searchsorted(bounds)[[0, -1]])
        node_idx = nodes.owner[entry_slice] - node_slice.start
        starts = nodes.bounds[node_slice] - bounds[0]
        pos_bits = len(node_idx).bit_length()
        rank_bits = len(self.x).bit_length()
        key_type = (
            np.int32
            if len(starts).bit_length() + rank_bits + pos_bits < 32
            else np.int64
        )
        keys = self.ranks.take(nodes.rows[entry_slice], 1, mode="clip").astype(
            key_type, copy=False
        )
        keys <<= pos_bits
        keys |= (node_idx << rank_bits + pos_bits | np.arange(len(node_idx))).astype(
            key_type
        )
        for start, end in pairwise(bounds):
            keys[:, start - bounds[0] : end - bounds[0]].sort()
        sums = nodes.steps[entry_slice].take(keys & (1 << pos_bits) - 1, mode="clip")
        sums[:, starts] += nodes.first_sum[node_slice] - np.concatenate(
            [[0], nodes.last_sum[node_slice][:-1]]
        )
        ranks = keys >> pos_bits & (1 << rank_bits) - 1
        can_split = np.empty(keys.shape, bool)
        np.less(ranks.ravel()[:-1], ranks.ravel()[1:], out=can_split.ravel()[:-1])
        can_split[:, starts - 1] = False
        return ranks, sums.cumsum(axis=1, out=sums), can_split


def _coalesce_bounds(bounds: list[int], max_size: int) -> list[int]:
    """Merge adjacent ranges into as few as possible, each spanning at most ``max_size``.

    Ranges that already exceed ``max_size`` are left unchanged.
    """
    coalesced, i = bounds[:1], 0
    while i < len(bounds) - 1:
        i = max(bisect_right(bounds, bounds[i] + max_size) - 1, i + 1)
        coalesced.append(bounds[i])
    return coalesced
