"""Serialize fit requests for ``GrowTrees.java`` and deserialize its nodes into ensembles.

Most nodes for a monthly series hold a few dozen rows. At that size, split search is several times
faster in compiled loops than in array operations, so it runs in Java on the executor. ``GrowTrees``
takes a prebuilt matrix; the functions in ``models/java_fits.py`` start from feature rows.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from pricewright.trees.ensemble import FOREST, Ensemble, SplitRules, Trees
from pricewright.trees.growing import LearnerParams, FitRequest, bounded_mean

GROW_TREES_CLASS = "pricewright.trees.GrowTrees"

# Row count, column count and margin. Followed by the labels, the column values, and each column's
# row indices sorted by value.
_MATRIX_HEADER_FORMAT = "<iid"
# Penalty, tree count, max depth, forest flag, learning rate, subsample ratio, base score, and the
# number of row indices that follow.
_FIT_HEADER_FORMAT = "<iii?dddi"
# Nodes are stored in breadth-first order. Leaves have column -1.
_NODE_DTYPE = np.dtype(
    [
        ("value", "<f8"),
        ("threshold", "<f8"),
        ("cover", "<i4"),
        ("column", "<i4"),
        ("left", "?"),
    ]
)


def pack_fits(
    x: np.ndarray,
    labels: np.ndarray,
    requests: Sequence[FitRequest],
    margin: float = 0.0,
) -> tuple[bytes, tuple]:
    """Serialize :func:`~.growing.fit_all` arguments, returning the bytes and the result layout."""
    feature_ids = np.flatnonzero(np.fmin.reduce(x) < np.fmax.reduce(x))
    columns = x.T[feature_ids]
    learners = [request.learner for request in requests]
    parts = [
        struct.pack(_MATRIX_HEADER_FORMAT, len(x), len(feature_ids), margin),
        np.asarray(labels, "<f8").tobytes(),
        np.asarray(columns, "<f8").tobytes(),
        columns.argsort(axis=1).astype("<i4").tobytes(),
    ]
    (kind,) = {learner.kind for learner in learners}
    if kind == FOREST:
        n_trees, max_depth = map(
            max, zip(*((params.n_estimators, params.max_depth) for params in learners))
        )
        base_scores = [[0.0] * len(requests[0].members)] * len(requests)
        requests = [
            FitRequest(requests[0].members, LearnerParams(FOREST, n_trees, max_depth))
        ]
    else:
        base_scores = [
            [float(bounded_mean(labels[rows])) for rows in members]
            for members, _ in requests
        ]
    for (members, params), member_bases in zip(requests, base_scores):
        tree_params = (
            int(params.penalty),
            params.n_estimators,
            params.max_depth,
            kind == FOREST,
        )
        for rows, base in zip(members, member_bases):
            header = struct.pack(
                _FIT_HEADER_FORMAT,
                *tree_params,
                params.learning_rate,
                params.subsample,
                base,
                len(rows),
            )
            parts += header, rows.astype("<i4").tobytes()
    return b"".join(parts), (feature_ids, base_scores)


def unpack_fits(
    payload: bytes, learners: Sequence[LearnerParams], layout: tuple
) -> list[Ensemble]:
    """Deserialize the nodes in ``payload`` using the ``layout`` from :func:`pack_fits`.

    Returns the same ensembles as :func:`~.growing.fit_all`.
    """
    (feature_ids, base_scores), nodes = layout, np.frombuffer(payload, _NODE_DTYPE)
    is_split = nodes["column"] >= 0
    (splits,) = is_split.nonzero()
    rules = SplitRules.numbered_from_one(
        feature_ids[nodes["column"][splits]],
        nodes["threshold"][splits],
        nodes["left"][splits],
    )
    columns = is_split.cumsum() * is_split, nodes["value"], nodes["cover"].astype(float)
    n_roots = len(nodes) - 2 * len(splits)
    roots, descendants = zip(
        *((column[:n_roots], column[n_roots:]) for column in columns)
    )
    trees = Trees.from_levels([roots, descendants])
    ensembles = []
    offset = 0
    for learner, base in zip(learners, base_scores):
        if learner.kind == FOREST:
            roots = trees.roots.reshape(len(base), -1)[:, : learner.n_estimators]
        else:
            roots = trees.roots[offset:][: len(base) * learner.n_estimators].reshape(
                len(base), -1
            )
            offset += roots.size
        is_only_learner = len(learners) == 1
        learner_trees = (
            trees._replace(roots=roots)
            if is_only_learner
            else trees.part(roots, learner.max_depth)
        )
        ensembles.append(Ensemble(learner.kind, np.array(base), learner_trees, rules))
    return ensembles
