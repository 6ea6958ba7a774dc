"""Tests for the outputs and parameters of the release check, calibrated bands and stress test."""

from __future__ import annotations

from datetime import date

import pytest
from pricewright.operators.scenarios import IndicatorChange, apply_scenarios
from pricewright.plans import release
from pricewright.sources import schemas
from tests.odd_tables import bar, model, make_series_spec, write_tables

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def test_forecasts_are_released_or_quarantined_with_status(spark, tmp_path):
    prices = [
        bar("a", MAY, 10.0),
        bar("a", MAY, 8.0),
        bar("a", JUNE, 99.0),
        bar("b", MAY, -1.0),
    ]
    tables = {
        "price_history": prices,
        "series_spec": [make_series_spec("a"), make_series_spec("b")],
        "horizon_spec": [
            *(model("a", horizon) for horizon in range(1, 7)),
            model("b", 1),
        ],
    }
    expected_statuses = {
        ("a", 0, 20.0, 0.0, 20.0): "ok",
        ("a", 1, 20.01, 1.0, 30.0): "implausible",
        ("a", 2, 4.99, 1.0, 30.0): "implausible",
        ("a", 3, 10.0, 11.0, 30.0): "bad_band",
        ("a", 4, 10.0, 1.0, 30.0): "conflicting",
        ("a", 4, 11.0, 1.0, 30.0): "conflicting",
        ("a", 6, 10.0, 1.0, 30.0): "unplanned",
        ("b", 0, 10.0, 1.0, 30.0): "stale",
    }
    duplicated_rows = [(JUNE, *row) for row in expected_statuses] * 2
    out = tmp_path / "out"
    forecasts_df = spark.createDataFrame(
        duplicated_rows, schemas.to_ddl(schemas.FORECASTS)
    )
    release.forecast_release_check(
        spark, write_tables(tmp_path, tables), forecasts_df, 2, str(out)
    )
    (file,) = (out / "released").glob("*.csv")
    assert file.read_text().splitlines()[1:] == ["2024-06-01,a,0,20.00,0.00,20.00"]
    quarantined = {
        row[1:-1]: row.status
        for row in spark.read.parquet(str(out / "quarantine")).collect()
    }
    assert quarantined == {
        row: status for row, status in expected_statuses.items() if status != "ok"
    }
    assert list(map(tuple, spark.read.parquet(str(out / "missing")).collect())) == [
        (JUNE, "a", 5)
    ]


@pytest.mark.parametrize(
    "job", [release.forecast_release_check, release.calibrated_forecast_bands]
)
def test_empty_archive_produces_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).count() == 0


def test_custom_scenarios_change_only_listed_indicators(spark):
    features_df = spark.sql("SELECT array(7D, 0D, 4D, NULL) AS features")
    indicator_names = ["x", "y", "z"]
    scenarios = {
        "up": dict.fromkeys(indicator_names, IndicatorChange(factor=2)),
        "mixed": {"x": IndicatorChange(1, 3)},
    }
    scenarios["mixed"]["y"] = IndicatorChange(blank=True)
    assert list(
        map(tuple, apply_scenarios(features_df, indicator_names, scenarios).collect())
    ) == [
        ([7, 0, 4, None], None, []),
        ([7, 0, 8, None], "up", ["y"]),
        ([7, 1, None, None], "mixed", ["x", "y"]),
    ]
    with pytest.raises(ValueError, match="'storm' lists unknown indicators: gusts"):
        apply_scenarios(
            features_df, indicator_names, {"storm": {"gusts": IndicatorChange(shift=9)}}
        )
