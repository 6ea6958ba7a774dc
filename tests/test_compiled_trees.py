"""Check that the Java UDF for per-series trees matches the NumPy implementation bit for bit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import call_udf, lit

from pricewright import java_functions
from pricewright.java_functions import register_java_function
from pricewright.runtime import run_concurrently
from pricewright.trees.compiled import GROW_TREES_CLASS, pack_fits, unpack_fits
from pricewright.trees.growing import LearnerParams, FitRequest, fit_all
from pricewright.trees.sampling import EnsembleMember
from tests.test_stacked_fits import ensemble_to_tuple


def make_random_fit_args(seed: int, kind: str) -> tuple:
    """Build ``fit_all`` args with ties, NaNs, duplicate/constant columns and edge-case labels."""
    rng = np.random.default_rng(seed)
    n_rows = (1, 2, 3, 6, 7, 14, 30, 62, 64, 129, 300, 700, 2_100)[seed % 13]
    x = rng.normal(size=(n_rows, rng.integers(2, 12))).round(rng.integers(3))
    labels = (x[:, 0] + rng.normal(size=n_rows)).round(rng.choice([0, 1, 9]))
    labels = rng.choice([0, 1e-3, 1, 1, 1e5]) * labels + rng.choice(
        [0, -3.7, 1e9 + 0.1]
    )
    x[rng.random(x.shape) < rng.choice([0, 0.05, 0.6], x.shape[1])] = np.nan
    x = np.column_stack(
        [x, -x[:, 0], x[:, 1], np.ones(n_rows), np.full(n_rows, np.nan)]
    )
    members = [
        EnsembleMember(),
        EnsembleMember(resample=1),
        EnsembleMember(resample=2, fold=2),
        EnsembleMember(fold=2),
    ]
    rows = [
        member.rows(np.arange(n_rows) % 3 + 1) for member in members[: 1 + seed % 4]
    ]
    learners = (
        LearnerParams(
            kind, *map(int, rng.integers(1, 9, 2)), 0.3, rng.choice([1, 0.7, 0.01])
        )
        for _ in range(1 + seed % 3)
    )
    return (
        x,
        labels,
        [FitRequest(rows, learner) for learner in learners],
        seed % 2 * 1e-10,
    )


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_java_trees_match_numpy(spark, kind):
    cases = [make_random_fit_args(seed, kind) for seed in range(156)]
    packed, layouts = zip(*(pack_fits(*case) for case in cases))
    fits_df = spark.createDataFrame(list(zip(packed)), "fits binary")
    results = fits_df.select(
        call_udf(register_java_function(spark, GROW_TREES_CLASS), "fits")
    ).collect()
    for case, layout, (nodes,) in zip(cases, layouts, results, strict=True):
        ensembles = unpack_fits(nodes, [request.learner for request in case[2]], layout)
        np.testing.assert_equal(
            [*map(ensemble_to_tuple, ensembles)],
            [*map(ensemble_to_tuple, fit_all(*case))],
        )


def test_concurrent_registration_in_new_session_returns_same_udf(spark):
    session = spark.newSession()
    first, second = run_concurrently(
        session, *[lambda: register_java_function(session, GROW_TREES_CLASS)] * 2
    )
    packed, _ = pack_fits(*make_random_fit_args(5, "forest"))
    assert first == second
    assert session.range(1).select(call_udf(first, lit(packed))).first()[0]


def test_registration_warns_and_returns_none_without_compiler(
    spark, monkeypatch, caplog
):
    for env_var in ("PATH", "JAVA_HOME"):
        monkeypatch.setenv(env_var, "/no/such/folder")
    monkeypatch.setattr(
        java_functions, "_compiled", java_functions._compiled.__wrapped__
    )
    assert register_java_function(spark.newSession(), GROW_TREES_CLASS) is None
    assert "going on more slowly" in caplog.text
