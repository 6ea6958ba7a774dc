"""Check that models exceeding the per-group row limit match those trained in a single task."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from pricewright.functions.dates import month_range
from pricewright.models import forecasting
from pricewright.models.loss_curve import loss_curves
from pricewright.operators.features import build_feature_rows
from pricewright.plans import stored
from pricewright.plans.inputs import REFERENCE_DATE, load_inputs
from pricewright.runtime import GROUP_ROWS, SHARD_NODES
from pricewright.sources.tables import ForecastConfig, FileSource, InputTables
from pricewright.trees.sampling import RandomPurpose, uniform, uniform_sql
from tests.comparing import assert_same_rows
from tests.odd_tables import (
    bar,
    model,
    make_edge_case_tables,
    make_series_spec,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return load_inputs(spark, odd_dir, REFERENCE_DATE)


@pytest.mark.parametrize("purpose", RandomPurpose)
def test_spark_and_numpy_generate_same_random_numbers(spark, purpose):
    samples = (
        spark.range(-5, 50).selectExpr(uniform_sql(purpose, "360", "id")).collect()
    )
    assert [value for (value,) in samples] == list(
        uniform(purpose, [360], np.arange(-5, 50))[0]
    )


def test_distributed_fit_matches_single_task_above_20000_rows(
    spark, set_limit, tmp_path
):
    rng = random.Random(0)
    months = month_range("2019-01-01", "2024-11-01")
    tables = make_edge_case_tables() | {
        "price_history": [
            bar("flood", dt, rng.gauss(100 + dt.month, 3)) for dt in months * 300
        ],
        "series_spec": [make_series_spec("flood", "boosted")],
        "horizon_spec": [model("flood", 1, n_estimators=2, max_depth=2, subsample=0.7)],
    }
    input_tables = InputTables(spark, write_tables(tmp_path, tables))
    config = ForecastConfig.read(
        spark, input_tables.folder, indicator_names=["stat056", "rainfall"]
    )
    source = FileSource(input_tables.price_path, input_tables.indicator_paths, config)
    large_inputs = load_inputs(spark, source, REFERENCE_DATE)

    def train_and_collect_nodes():
        trained_df = forecasting.train_models(
            build_feature_rows(large_inputs), large_inputs.models, large_inputs.month
        )
        return trained_df.selectExpr("n_train", "base_value", "inline(nodes)").toArrow()

    single_task_nodes = train_and_collect_nodes()
    assert (
        single_task_nodes["n_train"][0].as_py() > 20_000
        and len(single_task_nodes) == 14
    )
    set_limit(GROUP_ROWS, 20_000)
    assert_same_rows(train_and_collect_nodes(), single_task_nodes)


@pytest.fixture(scope="module")
def few_files(spark, odd_dir):
    """Return a source with few features and refits: one boosted model, two forests (one unsplit)."""
    tables = InputTables(spark, odd_dir)
    series_filter = "grain_id IN ('noisy', 'winter', 'flat')"
    specs = tables.series_spec, tables.horizon_spec.where(series_filter).withColumn(
        "max_depth", lit(2)
    )
    config = ForecastConfig(
        *specs, tables.holidays, ["stat056"], horizons=[1], resamples=3
    )
    return FileSource(tables.price_path, tables.indicator_paths, config, odd_dir)


def test_oversized_models_are_assembled_and_scored_in_shards(
    spark, few_files, set_limit
):
    inputs = load_inputs(spark, few_files, REFERENCE_DATE)
    stump_plan_df = inputs.plan.withColumns(
        {"n_estimators": lit(2), "max_depth": lit(1)}
    )

    def run() -> list:
        fitted = forecasting.FittedModels.of(
            replace(inputs, plan=stump_plan_df), explained="is_scoring"
        )
        models_df = fitted.models()
        return [
            models_df.selectExpr("grain_id", "base_value", "inline(nodes)"),
            models_df.selectExpr("grain_id", "mape", "inline(scored)"),
            forecasting.to_intervals(fitted.predictions("true")),
            fitted.exported_attributions(),
            models_df.selectExpr("max(size(nodes))").first()[0],
        ]

    *unsharded_results, max_nodes = run()
    set_limit(SHARD_NODES, 3)
    set_limit(GROUP_ROWS, 20)
    *sharded_results, max_shard_nodes = run()
    assert (max_nodes, max_shard_nodes) == (6, 3)
    for actual, expected in zip(sharded_results, unsharded_results):
        assert_same_rows(actual, expected)


def test_store_refresh_lists_each_sharded_model_once(spark, few_files, set_limit):
    unsharded = stored.model_store_refresh(spark, few_files).toArrow()
    set_limit(SHARD_NODES, 12)
    assert_same_rows(stored.model_store_refresh(spark, few_files), unsharded)


def test_distributed_loss_curves_match_single_task(inputs, set_limit):
    subset = inputs.where("grain_id IN ('noisy', 'steady', 'brief') AND horizon < 4")
    models_df = subset.models.withColumns(
        {
            "n_estimators": expr("1 + horizon % 2"),
            "max_depth": expr("least(horizon + 1, 3)"),
        }
    )
    single_task_curves = loss_curves(build_feature_rows(subset), models_df).toArrow()
    set_limit(GROUP_ROWS, 20)
    assert_same_rows(
        loss_curves(build_feature_rows(subset), models_df), single_task_curves
    )
