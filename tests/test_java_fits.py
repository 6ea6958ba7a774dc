"""Tests for jobs that scale, fit, score and store models entirely in the JVM."""

from __future__ import annotations

import re

import pytest

from pricewright.java_functions import JAVA_FUNCTIONS_CONF_KEY
from pricewright.models import forecasting
from pricewright.operators.features import build_feature_rows
from pricewright.plans.inputs import REFERENCE_DATE, load_inputs
from pricewright.runtime import SHARD_NODES


def run_with_numpy(spark, job):
    spark.conf.set(JAVA_FUNCTIONS_CONF_KEY, "false")
    try:
        return job().toArrow()
    finally:
        spark.conf.unset(JAVA_FUNCTIONS_CONF_KEY)


@pytest.mark.parametrize("nodes_per_row", [SHARD_NODES.default, 40])
def test_training_uses_no_python_udfs_and_matches_numpy(
    spark, odd_dir, capsys, set_limit, nodes_per_row
):
    def train():
        return forecasting.train_models(
            build_feature_rows(inputs), inputs.models, inputs.month
        )

    set_limit(SHARD_NODES, nodes_per_row)
    inputs = load_inputs(spark, odd_dir, REFERENCE_DATE).excluding(
        ["holidays", "stat056"]
    )
    trained_df = train()
    trained_df.explain("formatted")
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    actual, expected = (
        table.to_pylist()
        for table in (trained_df.toArrow(), run_with_numpy(spark, train))
    )
    assert actual and sorted(map(repr, actual)) == sorted(map(repr, expected))
