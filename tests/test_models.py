"""Check per-series model jobs against each other and a brute-force reference on edge-case data."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from pricewright.models import fitting, forecasting
from pricewright.operators.features import build_feature_rows
from pricewright.operators.indicators import MODEL_INDICATORS
from pricewright.plans import model_features, stored
from pricewright.plans.inputs import REFERENCE_DATE, load_inputs
from pricewright.runtime import GROUP_ROWS
from pricewright.sources.files import read_parquet
from pricewright.sources.tables import InputTables
from pricewright.trees.growing import fit
from tests import brute_force
from tests.comparing import assert_same_rows

MODEL_KEY = ["grain_id", "horizon"]


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    """Return a function that runs a job on the edge-case tables and caches the pandas result."""
    return cache(lambda job: job(spark, odd_dir).toArrow().to_pandas())


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return load_inputs(spark, odd_dir, REFERENCE_DATE)


@pytest.fixture(scope="module")
def plan(inputs):
    return collect_by_model(inputs.models)


def collect_by_model(df) -> dict:
    return {(row["grain_id"], row["horizon"]): row for row in df.toArrow().to_pylist()}


def to_nullable_dict(names, values) -> dict:
    return {
        name: None if pd.isna(value) else value for name, value in zip(names, values)
    }


def mape(actual, predicted) -> float:
    return np.mean(np.abs(actual - predicted) / np.maximum(np.abs(actual), 2.0**-52))


def assert_well_formed(model: dict) -> None:
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}
    features = [entry["feature"] for entry in model["scaler"]]
    assert len(nodes) == len(model["nodes"]) and len(set(features)) == len(features)
    assert all(np.isfinite(s["center"]) and s["spread"] > 0 for s in model["scaler"])
    for (tree_no, _), node in nodes.items():
        non_null_fields = {name for name, value in node.items() if value is not None}
        if "leaf_value" in non_null_fields:
            assert (
                non_null_fields == {"tree_no", "node_no", "leaf_value", "cover"}
                and node["cover"] > 0
            )
            continue
        assert (
            len(non_null_fields) == 8
            and node["feature"] in features
            and np.isfinite(node["threshold"])
        )
        assert node["cover"] == sum(
            nodes[tree_no, node[n]]["cover"] for n in ("left_no", "right_no")
        )


def test_batched_refits_give_same_prediction_intervals(inputs, monkeypatch):
    single_batch_result = forecasting.holdout_intervals(inputs).toArrow()
    monkeypatch.setattr(fitting, "_STEPS_PER_BATCH", 40_000)
    assert_same_rows(
        forecasting.holdout_intervals(inputs), single_batch_result, tolerance=1e-12
    )


def test_attributions_of_stored_models_match_brute_force(spark, odd_dir, result, plan):
    models = collect_by_model(InputTables(spark, odd_dir).stored_models)
    attributions = result(stored.stored_model_attributions)
    scoring_groups = result(model_features.scoring_features).groupby(MODEL_KEY)
    shares = defaultdict(list)
    n_models = defaultdict(int)
    for key, rows in attributions.groupby(MODEL_KEY):
        values = scoring_groups.get_group(key)
        row = brute_force.scale(
            models[key], to_nullable_dict(values.feature, values.feature_value)
        )
        expected = brute_force.compute_shapley_values(models[key], row)
        assert to_nullable_dict(rows.feature, rows.attribution) == pytest.approx(
            expected, abs=1e-9
        )
        np.testing.assert_allclose(
            rows.expected_value, brute_force.compute_coalition_value(models[key], {})
        )
        if (total := sum(map(abs, expected.values()))) >= 1e-6:
            n_models[key[1]] += 1
            for name in expected.keys() & set(MODEL_INDICATORS):
                shares[key[1], name].append(abs(expected[name]) / total)

    ranked = result(stored.top_indicator_drivers).sort_values(["horizon", "place"])
    assert len(ranked) == len(shares) > 0
    for row in ranked.itertuples():
        indicator_shares = shares[row.horizon, row.indicator]
        assert (row.n_models, row.mean_share) == pytest.approx(
            (len(indicator_shares), sum(indicator_shares) / n_models[row.horizon])
        )
    assert ranked.groupby("horizon").mean_share.is_monotonic_decreasing.all()


@pytest.mark.parametrize("group_rows", [GROUP_ROWS.default, 20])
def test_importance_of_stored_models_matches_brute_force(
    spark, odd_dir, result, plan, set_limit, group_rows
):
    set_limit(GROUP_ROWS, group_rows)
    models = collect_by_model(InputTables(spark, odd_dir).stored_models)
    training_groups = result(model_features.training_features).groupby(MODEL_KEY)
    for key, rows in (
        stored.stored_model_importance(spark, odd_dir).toPandas().groupby(MODEL_KEY)
    ):
        values = (
            to_nullable_dict(plan[key]["feature_names"], row)
            for row in training_groups.get_group(key).features
        )
        shap_values = pd.DataFrame(
            brute_force.compute_shapley_values(
                models[key], brute_force.scale(models[key], v)
            )
            for v in values
        )
        assert to_nullable_dict(rows.feature, rows.mean_abs) == pytest.approx(
            shap_values.abs().mean().to_dict(), abs=1e-9
        )
        split_features = [node["feature"] for node in models[key]["nodes"]]
        assert list(rows.n_splits) == [
            split_features.count(name) for name in rows.feature
        ]
        assert (rows.n_rows == len(shap_values)).all()


def test_models_are_independent_of_holdout_labels_other_series_and_row_order(
    spark, odd_dir
):
    def train_and_collect_models(inputs):
        trained_df = forecasting.train_models(
            build_feature_rows(inputs), inputs.models, inputs.month
        )
        return collect_by_model(
            trained_df.where("grain_id = 'steady'").drop("scored", "mape")
        )

    inputs = load_inputs(spark, odd_dir, REFERENCE_DATE)
    series_df = inputs.prices.where("grain_id = 'steady'")
    perturbed_df = series_df.union(series_df).withColumn(
        "v_mean", expr("IF(dt >= '2024-10-01', 3, 1) * v_mean")
    )
    shuffled_inputs = replace(inputs, prices=perturbed_df.repartition(5, "v_low"))
    assert (
        train_and_collect_models(shuffled_inputs)
        == train_and_collect_models(inputs)
        != {}
    )


def test_design_matrix_writes_feature_names(spark, odd_dir, plan, tmp_path):
    excluded = ["holidays", "v_prev_2", "rainfall"]
    matrices_df = model_features.design_matrix(
        spark, odd_dir, REFERENCE_DATE, excluded, str(tmp_path)
    )
    written = collect_by_model(read_parquet(spark, str(tmp_path / "feature_names")))
    expected_names = {
        key: [n for n in plan[key]["feature_names"] if n not in excluded]
        for key in plan
    }
    assert {key: row["feature_names"] for key, row in written.items()} == expected_names
    assert all(
        row["n_features"] == len(expected_names[key])
        for key, row in collect_by_model(matrices_df).items()
    )


def test_reports_missing_and_mismatched_stored_models(spark, odd_dir, tmp_path):
    stored.forecast_from_stored_models(spark, odd_dir, output_dir=str(tmp_path))
    assert sorted(map(tuple, read_parquet(spark, str(tmp_path)).collect())) == [
        ("brief", 2, "missing"),
        ("steady", 7, "mismatch"),
        ("winter", 2, "missing"),
    ]
