"""Prune the candidate splits of large nodes without sorting their rows.

All nodes scan the same presorted columns together, accumulating 16-bit prefix sums of ``D`` and of
the imbalance ``a - b``. Rows outside a node contribute zero. A block is scanned row by row only if
its bounds could beat the best split found so far. Every bound accounts for rounding error, so a
best or tied split is never pruned. When several models' matrices are stacked, each model's nodes
scan that model's columns, and all models advance in lockstep.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricewright.trees.nodes import SUM_BITS, NodeBatch, expand_ranges

_BLOCK_ROWS = 12
_COARSE_UNIT = 2.0 ** (15 - SUM_BITS)
_FLOAT_SLACK = 1 - 2e-4


class SortedBlocks(NamedTuple):
    """Each column's sorted non-missing values, indexed by offset in block, block, column and model.

    ``rows`` is padded with the index one past the last row, and ``rises`` marks values followed by
    a greater one. The first ``n_patchy`` columns have missing values.
    """

    rows: np.ndarray
    ranks: np.ndarray
    rises: np.ndarray
    model_of_row: np.ndarray
    n_patchy: int

    @classmethod
    def of(
        cls, rows: np.ndarray, ranks: np.ndarray, n_nullable: int, sizes: np.ndarray
    ) -> SortedBlocks:
        """Build blocks from each column's ``rows``, sorted by model and value.

        ``ranks`` holds the corresponding value ranks, with 0 for missing values.
        """

        def to_blocks(by_column: np.ndarray, fill_value: int) -> np.ndarray:
            padded = np.full(shape, fill_value, by_column.dtype)
            padded[position % _BLOCK_ROWS, position // _BLOCK_ROWS, :, model] = (
                by_column.T
            )
            return padded

        model, position = expand_ranges(np.zeros_like(sizes), sizes)
        shape = _BLOCK_ROWS, -(-sizes.max() // _BLOCK_ROWS), len(rows), len(sizes)
        increases = (np.diff(ranks, append=0) > 0) & (position + 1 < sizes[model])
        valid_rows = to_blocks(np.where(ranks > 0, rows, len(model)), len(model))
        return cls(
            valid_rows, to_blocks(ranks, 0), to_blocks(increases, 0), model, n_nullable
        )


def shortlist_splits(
    blocks: SortedBlocks, nodes: NodeBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, column and last left-side rank of each split that could be optimal."""
    scan, (n_columns, n_models) = _QuantizedScan(blocks, nodes), blocks.rows.shape[2:]
    lane, cell = scan.leading_cuts()
    return (
        scan.node_in_lane[lane],
        cell // n_models % n_columns,
        blocks.ranks.take(cell),
    )


class _QuantizedScan:
    """A split scan over sums quantized to 16 bits, each within ``error`` of the exact ``D``.

    Nodes always lie along the last axis, which has ``width`` lanes per model. Unused lanes never
    produce a candidate. Scores are a quarter of the exact ones. ``known`` is a lower bound on each
    node's best score, unless none of its splits has positive gain.
    """

    def __init__(self, blocks: SortedBlocks, nodes: NodeBatch):
        def to_lanes(by_node: np.ndarray, fill_value: float = 0) -> np.ndarray:
            lanes = np.full(
                (*by_node.shape[:-1], n_models * self.width), fill_value, by_node.dtype
            )
            lanes[..., model * self.width + local_lane] = by_node
            return lanes

        exact = nodes.steps * _COARSE_UNIT
        starts = nodes.bounds[:-1]
        n_models = blocks.rows.shape[3]
        counts = np.bincount(blocks.model_of_row[nodes.rows[starts]])
        model, local_lane = expand_ranges(np.zeros_like(counts), counts)
        # NumPy copies short rows fastest if their length is a power of two.
        self.width = (
            len(starts) if n_models == 1 else 1 << int(counts.max() - 1).bit_length()
        )
        rounded = np.rint(exact)
        flat_idx = nodes.rows * self.width + local_lane[nodes.owner]
        self.blocks = blocks
        self.steps = np.zeros((2, len(blocks.model_of_row) + 1, self.width), np.int16)
        quantized = rounded.astype(np.int16), 2 * (
            nodes.steps & nodes.weight_mask
        ).astype(np.int16)
        self.steps[0].ravel()[flat_idx], self.steps[1].ravel()[flat_idx] = quantized
        totals = np.array(
            [np.add.reduceat(steps, starts, dtype=np.int16) for steps in quantized]
        )
        first_sum = nodes.first_sum * _COARSE_UNIT
        self.first = to_lanes(np.array([first_sum, totals[1] // -2], np.int16))
        self.last = self.first + to_lanes(totals)
        error = np.add.reduceat(np.abs(rounded - exact), starts) + np.abs(
            totals[0] + 2 * first_sum
        )
        self.error = to_lanes(np.int16(error / 2 + 3))
        # Round up by one ULP so that neither side of a split ever has zero weight.
        weight_squared = np.nextafter(np.float32(nodes.whole**2), np.float32(np.inf))
        self.whole_squared = to_lanes(weight_squared, np.inf)
        self.known = to_lanes(
            np.float32(nodes.toll / nodes.scale * _COARSE_UNIT**2 / 4), np.inf
        )
        self.node_in_lane = to_lanes(np.arange(len(starts)))

    def leading_cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lane and the preceding block cell of each split that could be optimal."""
        edges, pos_peaks, neg_peaks = self._block_sums()
        left_sum, imbalance = edges[:, 1:-1]
        abs_sum = np.abs(left_sum) * (
            (edges[1, 0] < imbalance) & (imbalance < edges[1, -1])
        )
        abs_sum *= self.blocks.rises[-1, :-1].repeat(self.width, axis=-1)
        best = np.sqrt(
            self._scores(abs_sum, imbalance).max(axis=0, initial=0).max(axis=0)
        )
        max_error = self.error / np.sqrt(
            self.whole_squared - np.square(self.last[1] - 2.0)
        )
        self.known = np.maximum(self.known, np.float32(best - max_error).clip(0) ** 2)

        nullable = np.s_[:, :, : self.blocks.n_patchy]
        scan_mask = np.zeros((2, *pos_peaks.shape[1:]), bool)
        missing = self.last[:, None, None] - edges[:, -1:][nullable]
        shifted = pos_peaks[nullable] + missing
        is_viable = self._may_reach(
            np.maximum(shifted, neg_peaks[nullable] - missing, out=shifted)
        )
        np.logical_and(is_viable, missing[1] > 0, out=scan_mask[nullable][1])
        scan_mask[0] = self._may_reach(np.maximum(pos_peaks, neg_peaks, out=pos_peaks))
        right, left = map(np.flatnonzero, scan_mask)
        to_scan = np.concatenate([right, left])
        block_stride = edges[0, 0].size
        starts = edges.reshape(2, -1).take(to_scan, axis=1)
        remaining = edges[1, -1].take(to_scan % block_stride) - starts[1]
        starts[:, len(right) :] += missing.reshape(2, -1).take(
            left % block_stride, axis=1
        )
        return self._cuts_inside(
            *np.divmod(to_scan, len(self.known)), starts, remaining
        )

    def _block_sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both prefix sums at block edges, and their per-block maxima and negated minima."""
        (steps, weights), (first, *rest) = self.steps, self.blocks.rows
        weights = weights.astype(np.min_scalar_type(_BLOCK_ROWS * int(weights.max())))
        edges = np.empty((2, len(first) + 1, first.shape[1], len(self.known)), np.int16)
        (pos_peaks, neg_peaks), sums = (
            np.empty((2, *edges[:, 1:].shape), np.int16),
            edges[0, 1:],
        )
        shape_by_model = (*first.shape, self.width)
        steps.take(first, axis=0, out=sums.reshape(shape_by_model), mode="clip")
        high = low = sums.copy()
        for rows in rest:
            steps.take(
                rows, axis=0, out=pos_peaks[1].reshape(shape_by_model), mode="clip"
            )
            sums += pos_peaks[1]
            high = np.maximum(high, sums, out=pos_peaks[0])
            low = np.minimum(low, sums, out=neg_peaks[0])
        total = weights.take(first, axis=0, mode="clip")
        for rows in rest:
            total += weights.take(rows, axis=0, mode="clip")
        edges[:, 0], edges[1, 1:] = self.first[:, None], total.reshape(sums.shape)
        for previous, current in (*pairwise(edges[0]), *pairwise(edges[1])):
            current += previous
        high += edges[0, :-1]
        np.negative(np.add(low, edges[0, :-1], out=low), out=low)
        pos_peaks[1] = edges[1, 1:]
        np.subtract(-2, edges[1, :-1], out=neg_peaks[1])
        return edges, pos_peaks, neg_peaks

    def _may_reach(self, bounds: np.ndarray) -> np.ndarray:
        """Check whether a split with sums within ``bounds`` could score at least ``known``."""
        bounds[0] += self.error
        np.minimum(bounds[1], self.last[1] - 2, out=bounds[1])
        return self._scores(*bounds) >= self.known * _FLOAT_SLACK

    def _cuts_inside(
        self,
        block: np.ndarray,
        node: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan blocks row by row for candidate splits, beginning at the prefix sums ``starts``.

        A split is valid only until the ``remaining`` weight of non-missing values is exhausted.
        """
        model = node // self.width
        block = block * self.blocks.rows.shape[3] + model
        flat_idx = self.blocks.rows.reshape(_BLOCK_ROWS, -1).take(
            block, axis=1, mode="clip"
        )
        flat_idx *= self.width
        flat_idx += node - model * self.width
        sums = self.steps.reshape(2, -1).take(flat_idx, axis=1, mode="clip")
        can_split = sums[1] > 0
        for offset in range(1, _BLOCK_ROWS):
            sums[:, offset] += sums[:, offset - 1]
        can_split &= sums[1] < remaining
        left_sum, imbalance = np.add(sums, starts[:, None], out=sums)
        max_score = self._scores(np.abs(left_sum) + self.error[node], imbalance, node)
        candidates = np.flatnonzero(
            can_split & (max_score >= self.known[node] * _FLOAT_SLACK)
        )

        offset, slot = np.divmod(candidates, len(node))
        node = node[slot]
        cell = offset * self.blocks.rows[0].size + block[slot]
        min_sum = (
            np.abs(left_sum.take(candidates)) - self.error[node]
        ) * self.blocks.rises.take(cell)
        np.maximum.at(
            self.known,
            node,
            self._scores(min_sum.clip(0), imbalance.take(candidates), node),
        )
        is_viable = max_score.take(candidates) >= self.known[node] * _FLOAT_SLACK
        return node[is_viable], cell[is_viable]

    def _scores(
        self,
        peak: np.ndarray,
        imbalance: np.ndarray,
        node: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        peak = peak.astype(np.float32)
        denom = imbalance.astype(np.float32)
        np.subtract(self.whole_squared[node], np.square(denom, out=denom), out=denom)
        return np.divide(np.square(peak, out=peak), denom, out=peak)
