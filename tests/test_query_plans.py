"""Tests for the physical plan properties that let jobs scale to much larger inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pricewright.plans import bar_features, intake, model_features, updates
from pricewright.runtime import SERIES_ROWS
from tests.odd_tables import model, make_edge_case_tables, write_tables


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job, data_dir: str = tiny_dir) -> str:
        result_df: DataFrame = job(spark, data_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job", [intake.clean_history, bar_features.shifted_rolling_stats]
)
def test_deduplication_and_windows_share_one_shuffle_and_sort(plan_of, job):
    plan = plan_of(job)
    assert [
        parse_operators(plan).count(name) for name in ("Exchange", "Sort", "Scan")
    ] == [1, 1, 1]
    assert re.search(r"PushedFilters: .*LessThan\(dt,2024-12-01\)", plan)


@pytest.mark.parametrize("job", [model_features.training_features])
def test_features_use_one_scan_without_python_udfs_or_cross_joins(plan_of, job):
    plan = plan_of(job)
    assert plan.count("price_history.parquet") == 1
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_remark_column_is_pruned(plan_of):
    assert "remark" not in plan_of(intake.approx_quote_quantiles)


def test_latest_bars_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 11, Partial", plan_of(updates.point_in_time_features)
    )


def test_large_window_does_not_widen_frames_of_other_models(plan_of, tmp_path):
    windows = {1: 4, 2: 5_000, 3: 1_000_000}
    specs = [
        model("noisy", horizon, window=window) for horizon, window in windows.items()
    ]
    data_dir = write_tables(tmp_path, make_edge_case_tables() | {"horizon_spec": specs})
    plan = plan_of(model_features.training_features, data_dir)
    frame_sizes = re.findall(r"RowFrame, -(\d+), -1\)\) AS earlier#", plan)
    assert sorted(map(int, frame_sizes)) == [4, 5_001]


def test_long_series_windows_are_partitioned_by_block(plan_of, set_limit):
    set_limit(SERIES_ROWS, 100)
    assert re.search(
        r"hashpartitioning\(grain_id#\d+, _block", plan_of(bar_features.target_lags)
    )
