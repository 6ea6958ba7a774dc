"""Refitted ensembles give the same predictions after a pack/unpack round trip."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pricewright.trees.growing import LearnerParams, fit
from pricewright.trees.packing import pack_trees, unpack_trees
from pricewright.trees.sampling import EnsembleMember


@pytest.mark.parametrize("n_features", [3, 128, 129, 300])
@pytest.mark.parametrize("slope", [0, 2])
def test_pack_round_trip_preserves_leaves(n_features, slope):
    rng = np.random.default_rng(n_features)
    x = rng.normal(size=(40, n_features))
    labels = slope * x[:, -1]
    x[rng.random(x.shape) < 0.1], x[:, 1] = np.nan, np.nan
    members = [EnsembleMember(n).rows(np.ones(40)) for n in (1, 2, 3)]
    refits = fit(x, labels, members, LearnerParams("boosted", 5, 3, 0.3, 0.8))
    feature_mask = np.arange(n_features) != 1
    trees, rules = unpack_trees(pack_trees(refits, feature_mask), n_features - 1)
    reloaded = refits._replace(
        trees=trees._replace(roots=trees.roots.reshape(3, 5)), rules=rules
    )
    np.testing.assert_array_equal(reloaded.leaves(x[:, feature_mask]), refits.leaves(x))
