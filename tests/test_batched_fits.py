"""Refits and grid searches shuffle wide feature rows only when the work needs multiple batches."""

from __future__ import annotations

import re

import pytest

from pricewright.models import fitting, forecasting
from pricewright.operators.features import build_feature_rows
from pricewright.plans.inputs import REFERENCE_DATE, load_inputs
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("job", [forecasting.forecast])
def test_features_are_shuffled_only_with_multiple_batches(
    spark, odd_dir, capsys, monkeypatch, job
):
    def shuffles_features(df) -> bool:
        df.explain("formatted")
        return bool(
            re.search(r"\) Exchange\nInput .*\bfeatures#", capsys.readouterr().out)
        )

    inputs = load_inputs(spark, odd_dir, REFERENCE_DATE)
    single_batch_df = job(inputs)
    assert not shuffles_features(single_batch_df)
    monkeypatch.setattr(fitting, "_STEPS_PER_BATCH", 20_000)
    multi_batch_df = job(inputs)
    assert shuffles_features(multi_batch_df)
    assert_same_rows(multi_batch_df, single_batch_df, tolerance=1e-12)
