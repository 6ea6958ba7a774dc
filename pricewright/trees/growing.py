"""Level-wise training of squared-error regression trees for random forests and gradient boosting.

Forests follow Breiman, "Random Forests" (2001). Boosting follows Chen and Guestrin, "XGBoost: A
Scalable Tree Boosting System" (2016), whose L2 leaf penalty shrinks the values of small leaves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from pricewright.trees.ensemble import (
    BOOSTED,
    FOREST,
    LEAF,
    Ensemble,
    SplitRules,
    Trees,
)
from pricewright.trees.exact_search import SortedColumns
from pricewright.trees.nodes import get_weight_bits, find_run_starts
from pricewright.trees.sampling import RandomPurpose, resamples, uniform

# Approximate limit on trees * rows * columns for a batch of trees grown in one pass.
_ELEMENTS_PER_PASS = 2_500_000
# Small models are stacked up to this many rows, which is enough to amortize the per-level overhead.
_ROWS_PER_STACK = 4_096
# After freeing a block this large, glibc reuses memory for scratch arrays instead of calling mmap.
_SCRATCH_BYTES = 31 << 20


class LearnerParams(NamedTuple):
    """Model hyperparameters. Forests ignore ``learning_rate`` and ``subsample``."""

    kind: str
    n_estimators: int
    max_depth: int
    learning_rate: float = 0.3
    subsample: float = 1.0

    @property
    def penalty(self) -> float:
        return get_leaf_penalty(self.kind)


def get_leaf_penalty(kind: str) -> float:
    """Return the L2 penalty that ``kind`` adds to a leaf's row count when computing its mean."""
    if kind not in (FOREST, BOOSTED):
        raise ValueError(f"unknown learner {kind!r}")
    return 1.0 if kind == BOOSTED else 0.0


class FitRequest(NamedTuple):
    """A request to fit one model per array of row indices in ``members``, on those rows only."""

    members: Sequence[np.ndarray]
    learner: LearnerParams


class BoostingProblem(NamedTuple):
    """Inputs for fitting one boosted model on the given ``rows`` of its own feature matrix."""

    x: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    learner: LearnerParams
    margin: float = 0.0


def fit(
    x: np.ndarray,
    labels: np.ndarray,
    members: Sequence[np.ndarray],
    learner: LearnerParams,
    margin: float = 0.0,
) -> Ensemble:
    """Fit a single request. See :func:`fit_all`."""
    return fit_all(x, labels, [FitRequest(members, learner)], margin)[0]


def fit_all(
    x: np.ndarray,
    labels: np.ndarray,
    requests: Sequence[FitRequest],
    margin: float = 0.0,
) -> list[Ensemble]:
    """Fit all ``requests`` together, with the same results as fitting each one separately.

    Boosted models are batched regardless of hyperparameters. Forests must have the same members,
    and are all truncated from the largest one. Boosting samples each training row with probability
    ``subsample``; a tree whose sample is empty uses all of them. Each threshold is ``margin`` above
    the midpoint of the two values it separates.
    """
    enable_memory_reuse()
    learners = [request.learner for request in requests]
    (kind,) = {learner.kind for learner in learners}
    grower = _TreeGrower(SortedColumns.of(x, margin), labels, get_leaf_penalty(kind))
    n_trees = max(p.n_estimators for p in learners)
    sizes = [len(group) for group, _ in requests]
    if kind == FOREST:
        members, offsets = requests[0].members, [0] * len(requests)
        depth, base = max(p.max_depth for p in learners), np.zeros(len(members))
        parts = [grower.bag(members, n_trees, depth)]
    else:
        members, offsets = [rows for group, _ in requests for rows in group], np.cumsum(
            [0, *sizes]
        )
        base = np.array([bounded_mean(labels[rows]) for rows in members])
        hyperparams = np.repeat([p[1:] for p in learners], sizes, axis=0)
        parts = []
        for batch in grower.passes(len(members)):
            samples = _TreeSamples.of_copies(members[batch], len(labels))
            parts.append(grower.boost(samples, base[batch], *hyperparams[batch].T))
    trees = Trees.joined(parts)
    rules = grower.all_rules()

    def extract(learner: LearnerParams, member_slice: slice) -> Ensemble:
        roots = trees.roots[member_slice, : learner.n_estimators]
        return Ensemble(
            kind, base[member_slice], trees.part(roots, learner.max_depth), rules
        )

    return [
        extract(p, slice(i, i + size)) for p, i, size in zip(learners, offsets, sizes)
    ]


def fit_boosted_models(
    problems: Sequence[BoostingProblem],
) -> Iterator[tuple[int, Ensemble]]:
    """Yield ``(index, model)`` for each problem, with the same results as fitting it separately.

    For a small tree, call overhead dominates the cost of each level. Matrices of similar shape are
    therefore stacked and their trees grown in one batch, each on its own rows.
    """
    enable_memory_reuse()
    buckets = defaultdict(list)
    for i, problem in sorted(
        enumerate(problems), key=lambda pair: pair[1].learner.n_estimators
    ):
        n_rows, n_columns = problem.x.shape
        buckets[
            get_weight_bits(n_rows), round(math.log2(n_columns + 1)), problem.margin
        ].append(i)
    for (row_bits, *_), indices in buckets.items():
        for batch in batched(indices, max(_ROWS_PER_STACK >> row_bits, 1)):
            yield from zip(batch, _fit_boosted_stack([problems[i] for i in batch]))


def _fit_boosted_stack(problems: Sequence[BoostingProblem]) -> Iterator[Ensemble]:
    sizes = [len(problem.x) for problem in problems]
    offsets = np.cumsum([0, *sizes])
    x = np.zeros((offsets[-1], max(problem.x.shape[1] for problem in problems)))
    for problem, offset in zip(problems, offsets):
        x[offset : offset + len(problem.x), : problem.x.shape[1]] = problem.x
    columns = SortedColumns.of(x, problems[0].margin, sizes)
    labels = np.concatenate([problem.labels for problem in problems])
    grower = _TreeGrower(columns, labels, get_leaf_penalty(BOOSTED))
    train_rows = [problem.rows + offset for problem, offset in zip(problems, offsets)]
    samples = _TreeSamples(
        np.arange(len(sizes)).repeat(sizes), np.arange(len(x)), train_rows
    )
    base = np.array([bounded_mean(labels[rows]) for rows in train_rows])
    trees = grower.boost(
        samples, base, *np.transpose([p.learner[1:] for p in problems])
    )
    rules = grower.all_rules()
    for i, problem in enumerate(problems):
        roots = trees.roots[[i], : problem.learner.n_estimators]
        yield Ensemble(BOOSTED, base[[i]], trees.part(roots), rules)


def enable_memory_reuse() -> None:
    """Make the allocator reuse scratch array memory in this process, to avoid page faults."""
    np.empty(_SCRATCH_BYTES, np.uint8)


def bounded_mean(values: np.ndarray) -> float:
    """Return the mean, clamped to the range of ``values`` so it is exact for constant input."""
    return min(max(values.mean(), values.min()), values.max())


class _TreeSamples(NamedTuple):
    """Each sample's ``tree`` and ``row``, with each tree's training samples in ``listed``."""

    tree: np.ndarray
    row: np.ndarray
    listed: Sequence[np.ndarray]

    @classmethod
    def of_copies(cls, rows_by_tree: Sequence[np.ndarray], n_rows: int) -> _TreeSamples:
        """Build samples that give each tree its own copy of all rows."""
        train_idx = [rows + k * n_rows for k, rows in enumerate(rows_by_tree)]
        return cls(*np.indices((len(train_idx), n_rows)).reshape(2, -1), train_idx)


class _TreeGrower:
    """Grows trees on one feature matrix and collects the split ``rules`` they index into."""

    def __init__(self, columns: SortedColumns, labels: np.ndarray, penalty: float):
        self.columns = columns
        self.labels = labels
        self.penalty = penalty
        self.rules = [SplitRules.numbered_from_one([], [], [])]
        self._n_rules = 1

    def all_rules(self) -> SplitRules:
        return SplitRules(*map(np.concatenate, zip(*self.rules)))

    def passes(self, n_trees: int) -> list[slice]:
        """Split ``n_trees`` into batches of roughly equal size, one per pass."""
        n_elements = n_trees * len(self.labels) * max(len(self.columns.feature), 1)
        batch_size = math.ceil(n_trees / math.ceil(n_elements / _ELEMENTS_PER_PASS))
        return [
            slice(start, start + batch_size) for start in range(0, n_trees, batch_size)
        ]

    def bag(self, members: Sequence[np.ndarray], n_trees: int, max_depth: int) -> Trees:
        """Grow ``n_trees`` bagged trees per member, clipping values to its label range."""
        member_ids, streams = np.indices((len(members), n_trees)).reshape(2, -1)
        ranges = [
            (self.labels[rows].min(), self.labels[rows].max()) for rows in members
        ]
        ranges = np.repeat(ranges, n_trees, axis=0)
        parts = []
        for batch in self.passes(len(streams)):
            bags = []
            for member_id in np.unique(member_ids[batch]):
                member_streams = streams[batch][member_ids[batch] == member_id]
                bags.extend(
                    resamples(members[member_id], RandomPurpose.BAGGING, member_streams)
                )
            samples = _TreeSamples.of_copies(bags, len(self.labels))
            targets = np.tile(self.labels, len(bags))
            depths = np.full(len(bags), max_depth)
            weight = np.bincount(np.concatenate(samples.listed), minlength=len(targets))
            trees, tree_ids, _ = self._grow(samples, weight, targets, depths)
            parts.append(
                trees._replace(value=trees.value.clip(*ranges[batch][tree_ids].T))
            )
        trees = Trees.joined(parts)
        return trees._replace(roots=trees.roots.reshape(len(members), n_trees))

    def boost(
        self,
        samples: _TreeSamples,
        base: np.ndarray,
        n_trees: np.ndarray,
        max_depth: np.ndarray,
        learning_rate: np.ndarray,
        subsample: np.ndarray,
    ) -> Trees:
        """Fit one boosted model per tree index in ``samples``, each with its own hyperparameters.

        Models with fewer boosting rounds are padded with single-leaf trees.
        """
        train_idx = np.concatenate(samples.listed)
        starts = find_run_starts(samples.tree)
        positions = np.concatenate(
            [np.arange(len(indices)) for indices in samples.listed]
        )
        residuals = self.labels[samples.row] - base[samples.tree]
        stages = []
        counts = np.bincount(train_idx, None, len(residuals))
        probs = subsample[samples.tree[train_idx]]
        for stage in range(int(n_trees.max())):
            (draws,) = uniform(
                RandomPurpose.SUBSAMPLING, [stage], np.arange(positions.max() + 1)
            )
            dropped = np.bincount(
                train_idx.compress(draws[positions] >= probs), None, len(residuals)
            )
            weight = counts - dropped
            depths = max_depth * (stage < n_trees)
            np.copyto(
                weight,
                counts,
                where=(np.add.reduceat(weight, starts) == 0)[samples.tree],
            )
            trees, member_ids, leaf = self._grow(samples, weight, residuals, depths)
            value = learning_rate[member_ids] * trees.value
            stages.append(trees._replace(roots=trees.roots[:, None], value=value))
            residuals -= value[leaf]
        return Trees.joined(stages, axis=1)

    def _grow(
        self,
        samples: _TreeSamples,
        weight: np.ndarray,
        target: np.ndarray,
        max_depth: np.ndarray,
    ) -> tuple[Trees, np.ndarray, np.ndarray]:
        """Grow the trees and return them with each node's tree index and each sample's leaf.

        Zero-weight samples are excluded from the split search but are still routed to a leaf.
        """
        tree_ids_by_level, start = [np.arange(len(max_depth))], 0
        node, row = samples.tree.copy(), samples.row
        levels = []
        sample_stats = (weight.astype(float), weight * target)
        while len(tree_ids := tree_ids_by_level[-1]):
            end = start + len(tree_ids)
            cover, total = (
                np.bincount(node, stat, end)[start:] for stat in sample_stats
            )
            rule = np.full(end, LEAF)
            is_active = np.zeros(end, bool)
            is_active[start:] = max_depth[tree_ids] > len(levels)
            levels.append((rule[start:], total / (cover + self.penalty), cover))
            if not is_active.any():
                break
            active_weight = weight * is_active[node]
            parents, rules = self.columns.best_splits(
                node, active_weight, target, self.penalty
            )
            rule[parents] = self._n_rules + np.arange(len(parents))
            split_idx = (rule - self._n_rules)[node]
            (to_route,) = (split_idx >= 0).nonzero()
            split_idx = split_idx[to_route]
            goes_right = ~rules.send_left(self.columns.x, row[to_route], split_idx)
            node[to_route] = end + 2 * split_idx + goes_right
            tree_ids_by_level.append(tree_ids[parents - start].repeat(2))
            self.rules.append(rules)
            self._n_rules, start = self._n_rules + len(parents), end
        return Trees.from_levels(levels), np.concatenate(tree_ids_by_level), node
