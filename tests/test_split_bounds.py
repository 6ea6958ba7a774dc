"""JVM trees match NumPy trees bit for bit on features with a loose upper bound on split gain."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import call_udf

from pricewright.java_functions import register_java_function
from pricewright.trees.compiled import GROW_TREES_CLASS, pack_fits, unpack_fits
from pricewright.trees.growing import LearnerParams, FitRequest, fit_all
from pricewright.trees.sampling import EnsembleMember
from tests.test_stacked_fits import ensemble_to_tuple


def assert_same_trees(
    spark, x: np.ndarray, labels: np.ndarray, learner: LearnerParams
) -> None:
    requests = [
        FitRequest([EnsembleMember(n).rows(np.ones(len(x))) for n in range(9)], learner)
    ]
    packed, layout = pack_fits(x, labels, requests)
    fits_df = spark.createDataFrame([(packed,)], "fits binary")
    ((nodes,),) = fits_df.select(
        call_udf(register_java_function(spark, GROW_TREES_CLASS), "fits")
    ).collect()
    (actual,), (expected,) = unpack_fits(nodes, [learner], layout), fit_all(
        x, labels, requests
    )
    np.testing.assert_equal(ensemble_to_tuple(actual), ensemble_to_tuple(expected))


@pytest.mark.parametrize("kind", ["forest", "boosted"])
@pytest.mark.parametrize("jump", [0, 3, 1e6])
def test_finds_best_split_with_shared_missing_rows_and_many_ties(spark, kind, jump):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.integers(2, size=(200, 6)), rng.normal(size=(200, 14))])
    labels = np.linspace(0, 5, 200) + rng.normal(size=200)
    x[[3, 90, 91], 4:16], x[:120, 16], x[2:, 17] = np.nan, np.nan, np.nan
    labels[[3, 90, 91]] += jump
    assert_same_trees(spark, x, labels, LearnerParams(kind, 6, 6, 0.3, 0.8))


def test_subsample_with_only_missing_values_becomes_leaf(spark):
    x = np.full((100, 2), np.nan)
    x[:2] = [[1, 2], [2, 1]]
    assert_same_trees(
        spark, x, np.arange(100.0), LearnerParams("boosted", 6, 2, 0.3, 0.2)
    )
