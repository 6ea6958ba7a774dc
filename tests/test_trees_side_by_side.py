"""JVM trees whose nodes share one pass over the feature matrix match NumPy trees bit for bit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import call_udf

from pricewright.java_functions import register_java_function
from pricewright.trees.compiled import GROW_TREES_CLASS, pack_fits, unpack_fits
from pricewright.trees.growing import LearnerParams, FitRequest, fit_all
from pricewright.trees.sampling import EnsembleMember
from tests.test_stacked_fits import ensemble_to_tuple


@pytest.mark.parametrize("kind", ["forest", "boosted"])
@pytest.mark.parametrize(("n_rows", "n_members"), [(150, 37), (9_000, 2)])
def test_distinguishes_features_with_nearly_equal_gain(spark, kind, n_rows, n_members):
    rng = np.random.default_rng(n_rows)
    x = (np.arange(n_rows)[:, None] + rng.normal(size=(n_rows, 24))).round()
    labels = (
        1e4 + np.sin(np.arange(n_rows) * 9 / n_rows) + 1e-3 * rng.normal(size=n_rows)
    )
    x[rng.random(x.shape) < rng.choice([0, 0.02], x.shape[1])] = np.nan
    learner = LearnerParams(kind, 3, 5, 0.3, 0.8)
    requests = [
        FitRequest(
            [EnsembleMember(n).rows(np.ones(n_rows)) for n in range(n_members)], learner
        )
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
