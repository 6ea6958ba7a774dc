"""Fixed-point representation of one tree level's active nodes, used to score splits.

Let ``a`` and ``b`` be the left and right weights of a split, each plus the penalty, and ``D`` the
left sum minus ``a`` times the node's mean. The gain is ``D * D * (a + b) / (a * b)`` minus a
per-node regularization cost. One integer packs ``D`` into its high bits and ``a`` into its low
bits, so a single sum computes both and does not depend on summation order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_GAIN = 1e-6
TIE_TOLERANCE = 1e-9

# Each node's absolute deviations are scaled to sum to 2**SUM_BITS.
SUM_BITS = 61
_DIVISION_EPSILON = 1e-100


class NodeBatch(NamedTuple):
    """A batch of nodes whose samples are stored contiguously.

    Each sample has a node index (``owner``), a row index and a packed increment (``steps``). The
    prefix sums of node ``k`` start at ``first_sum[k]`` and add the increments from ``bounds[k]``
    on. ``whole`` is ``a + b``, ``toll`` is the regularization cost, and ``scale`` converts a score
    ``D * D / (a * b)`` to label units.
    """

    numbers: np.ndarray
    whole: np.ndarray
    scale: np.ndarray
    toll: np.ndarray
    first_sum: np.ndarray
    last_sum: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    rows: np.ndarray
    steps: np.ndarray
    weight_mask: int

    @classmethod
    def of(
        cls,
        n_rows: int,
        node: np.ndarray,
        weight: np.ndarray,
        target: np.ndarray,
        penalty: float,
        model_rows: int,
    ) -> NodeBatch:
        """Build a batch of all nodes that have a sample with positive weight.

        Sample ``t * n_rows + r`` is row ``r`` in copy ``t``. The model's row count, ``model_rows``,
        sets the precision of the sums.
        """
        (active,) = (weight > 0).nonzero()
        active = active[
            node[active].astype(np.min_scalar_type(node.max())).argsort(kind="stable")
        ]
        node = node[active]
        weight = weight[active]
        target = target[active]
        starts = find_run_starts(node)
        bounds = np.concatenate([starts, [len(active)]])
        sizes = bounds[1:] - starts
        node_idx = np.arange(len(starts)).repeat(sizes)
        cover = np.add.reduceat(weight, starts)
        total = np.add.reduceat(weight * target, starts)
        total_weight = cover + 2.0 * penalty
        mean = total / total_weight
        deviations = weight * (target - mean[node_idx])
        abs_deviation_sum = np.add.reduceat(
            np.abs(deviations), starts
        ) + penalty * np.abs(mean)
        unit = (abs_deviation_sum + _DIVISION_EPSILON) * 2.0**-SUM_BITS
        weight_bits = max(
            int(total_weight.max(initial=0)).bit_length(), get_weight_bits(model_rows)
        )
        quantized = np.rint(deviations * (2.0 ** -(weight_bits + 1) / unit)[node_idx])
        steps = quantized.astype(np.int64) << weight_bits + 1
        half_sum = np.add.reduceat(steps, starts) >> 1
        reg_cost = total * mean * penalty / (cover + penalty)
        endpoints = int(penalty) - half_sum, int(penalty) + half_sum + cover
        samples = sizes, bounds, node_idx, active % n_rows, steps + weight
        return cls(
            node[starts],
            total_weight,
            unit**2 * total_weight,
            reg_cost,
            *endpoints,
            *samples,
            2**weight_bits - 1,
        )

    def could_gain(self) -> np.ndarray:
        """Return a mask that excludes nodes with a single sample or negligible deviations."""
        return (self.sizes > 1) & (
            2 * 4.0**SUM_BITS * self.scale > MIN_GAIN * self.whole
        )

    def take(self, indices: np.ndarray) -> NodeBatch:
        """Select the nodes at ``indices``, which may contain duplicates."""
        sizes = self.sizes[indices]
        bounds = np.concatenate([[0], sizes.cumsum()])
        node_idx, samples = expand_ranges(self.bounds[indices], sizes)
        node_fields = (
            column[indices] for column in self[: self._fields.index("bounds")]
        )
        return NodeBatch(
            *node_fields,
            bounds,
            node_idx,
            self.rows[samples],
            self.steps[samples],
            self.weight_mask,
        )

    def scores(
        self, node_idx: np.ndarray, sums: np.ndarray, can_split: np.ndarray
    ) -> np.ndarray:
        """Score each split from its packed left-side ``sums``. Invalid splits score 0."""
        left = sums & self.weight_mask
        scores = (sums - left).astype(float)
        left = left.astype(float)
        scores *= scores
        scores *= can_split
        left *= self.whole[node_idx] - left
        left += _DIVISION_EPSILON
        return np.divide(scores, left, out=scores)

    def winning_scores(self, node_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return, for each split, the minimum score that ties with its node's best.

        The result is infinite for nodes whose best gain does not exceed ``MIN_GAIN``.
        """
        best = np.zeros(len(self.numbers))
        np.maximum.at(best, node_idx, scores)
        gain = best * self.scale - self.toll
        return np.where(
            gain > MIN_GAIN, best - TIE_TOLERANCE * gain / self.scale, np.inf
        )[node_idx]


def get_weight_bits(n_rows: int) -> int:
    """Return how many low bits of a packed sum hold the weight, for a model with ``n_rows``."""
    return (n_rows + 2).bit_length()


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by ``starts`` and ``sizes`` into ``(range_indices, values)``."""
    range_idx = np.arange(len(sizes)).repeat(sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + sizes - sizes.cumsum())[range_idx],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]
