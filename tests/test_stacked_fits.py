"""Tests for batched fitting of small boosted models, each with its own feature matrix."""

from __future__ import annotations

import numpy as np
import pytest

from pricewright.trees import exact_search
from pricewright.trees.exact_search import SortedColumns
from pricewright.trees.growing import (
    LearnerParams,
    BoostingProblem,
    fit_boosted_models,
    fit,
)
from pricewright.trees.sampling import EnsembleMember


def make_random_problem(
    seed: int, n_rows: int, learner: LearnerParams
) -> BoostingProblem:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 6 + seed % 4)).round(seed % 3)
    labels = 10.0 ** (seed % 5) * (3 + x[:, 0] + rng.normal(size=n_rows)).round(
        seed % 2
    )
    x[rng.random(x.shape) < 0.1 * (seed % 3)] = np.nan
    x[:, seed % 6] *= 0
    return BoostingProblem(
        x, labels, EnsembleMember(resample=seed % 2).rows(np.ones(n_rows)), learner
    )


def ensemble_to_tuple(ensemble) -> tuple:
    trees = ensemble.trees
    return (
        ensemble.base,
        trees.roots,
        *trees[2:],
        *(field[trees.rule] for field in ensemble.rules),
    )


@pytest.mark.parametrize("least_values", [0, np.inf])
def test_batched_boosting_matches_individual_fits(monkeypatch, least_values):
    row_counts = [1, 2, 5, 20, 25, 29, 30, 61, 62, 70, 90, 125, 126, 520, 700] * 3
    problems = [
        make_random_problem(
            k,
            n,
            LearnerParams("boosted", 2 + k % 5, 1 + k % 4, 0.3, (1, 0.7, 0.01)[k % 3]),
        )
        for k, n in enumerate(row_counts)
    ]
    individual_fits = [
        ensemble_to_tuple(fit(x, y, [rows], learner))
        for x, y, rows, learner, _ in problems
    ]
    monkeypatch.setattr(exact_search, "_LEAST_VALUES_SHORTLISTED", least_values)
    batched_fits = {
        index: ensemble_to_tuple(ensemble)
        for index, ensemble in fit_boosted_models(problems)
    }
    np.testing.assert_equal(batched_fits, dict(enumerate(individual_fits)))


def test_batched_models_share_one_split_search_per_level(monkeypatch):
    original_best_splits = SortedColumns.best_splits
    calls = []
    monkeypatch.setattr(
        SortedColumns,
        "best_splits",
        lambda *args: calls.append(1) or original_best_splits(*args),
    )
    problems = [
        make_random_problem(k, 70 + k, LearnerParams("boosted", 4, 3))
        for k in range(20)
    ]
    assert len(dict(fit_boosted_models(problems))) == 20
    assert len(calls) == 4 * 3
