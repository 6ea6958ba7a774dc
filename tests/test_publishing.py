"""Tests for the monthly run with the Korean market preset: model plan and published output."""

from __future__ import annotations

import csv
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricewright import cli, presets
from pricewright.functions.dates import month_range
from pricewright.operators.indicators import MODEL_INDICATORS
from pricewright.operators.specs import plan_models
from pricewright.sources import schemas
from pricewright.sources.tables import InputTables
from tests.odd_tables import bar, make_edge_case_tables, write_tables


def read_csv_records(output_dir: Path) -> list[list[str]]:
    """Read the data rows of all CSV files in an output directory without Spark."""
    records = []
    for path in output_dir.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(schemas.FORECASTS)
        records += rows
    return records


def test_preset_plans_35_models_with_62_to_78_features(spark, odd_dir):
    config = presets.korean_market(InputTables(spark, odd_dir).holidays)
    plan = plan_models(
        config.series_spec, config.horizon_spec, config.indicator_names
    ).collect()
    feature_counts = [len(row.feature_names) for row in plan]
    assert (len(feature_counts), min(feature_counts), max(feature_counts)) == (
        35,
        62,
        78,
    )


def test_preset_runs_on_files_with_korean_headers(spark, tmp_path):
    months = month_range("2023-06-01", "2024-11-01")
    prices = [
        bar("_21100:FD", month, 1000.5 + 10 * n) for n, month in enumerate(months)
    ]
    tables = InputTables(
        spark,
        write_tables(
            tmp_path / "in", make_edge_case_tables() | {"price_history": prices}
        ),
    )
    korean_headers = dict(zip(MODEL_INDICATORS, presets.KOREAN_INDICATORS))
    for path in tables.indicator_paths:
        table = pq.read_table(path)
        pq.write_table(
            table.rename_columns(
                [korean_headers.get(n, n) for n in table.column_names]
            ),
            path,
        )
    paths = [
        tables.path("price_history"),
        ",".join(tables.indicator_paths),
        str(tmp_path / "out"),
    ]
    cli.main(["2024-12-01", *paths, "--korea", tables.path("holiday_calendar")])
    assert read_csv_records(tmp_path / "out") == [
        ["2024-12-01", "_21100:FD", "1", *["1110.00"] * 3]
    ]
