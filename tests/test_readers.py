"""Readers reject invalid inputs with descriptive error messages."""

from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright.functions.dates import parse_month_param
from pricewright.operators.history import ordered_bars
from pricewright.operators.indicators import IndicatorSpine
from pricewright.plans.indicators import ingest_indicator_files
from pricewright.sources.readers import read_indicator_files, read_prices
from tests.odd_tables import bar

MAY = date(2024, 5, 1)


@pytest.fixture
def file_of(tmp_path):
    def write_parquet(*rows: dict) -> str:
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows), path)
        return str(path)

    return write_parquet


@pytest.mark.parametrize("stored", [MAY, datetime(2024, 5, 1), "2024-05-01"])
def test_read_prices_accepts_date_timestamp_or_string_dates(spark, file_of, stored):
    prices_df = read_prices(spark, file_of(bar("a", stored, 1.0), bar("a", None, 1.0)))
    assert [row.dt for row in prices_df.collect()] == [MAY, None]


@pytest.mark.parametrize("text", ["2024-02-30", "2024-5-1", "May", "", 20240501])
def test_rejects_invalid_price_dates(spark, file_of, text):
    with pytest.raises(Exception, match="has a dt that is no date"):
        ordered_bars(read_prices(spark, file_of(bar("a", text, 1.0))), MAY)


def test_reads_files_written_by_pandas(spark, tmp_path):
    for name in "xy":
        pandas_df = pd.DataFrame(
            {"dt": pd.to_datetime(["2024-05-01"]).as_unit("ns"), name: 1.0}, [7]
        )
        pandas_df.to_parquet(tmp_path / name, index=True)
    tables = read_indicator_files(spark, [str(tmp_path / name) for name in "xy"])
    assert [tuple(table.first()) for table in tables] == [(MAY, 1.0)] * 2


def test_error_names_missing_price_column(spark, file_of):
    row = bar("a", MAY, 1.0)
    del row["v_high"]
    with pytest.raises(ValueError, match="v_high"):
        read_prices(spark, file_of(row))


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ([[{"month": MAY, "x": 1.0}]], "lacks the required columns: dt"),
        ([[{"dt": "2024-13-01", "x": 1.0}]], "no date"),
        ([[{"dt": date(1990, 1, 9), "x": 1.0}] * 2], "repeats the dt 1990-01-09"),
        ([[{"dt": MAY, "x": 1.0}], [{"dt": MAY, "x": 2.0}]], "column 'x' is in both"),
    ],
)
def test_rejects_invalid_indicator_files(spark, file_of, files, message):
    with pytest.raises(ValueError, match=message):
        read_indicator_files(spark, ",".join(file_of(*rows) for rows in files))


def test_error_names_missing_indicator(spark, file_of):
    tables = read_indicator_files(spark, [file_of({"dt": MAY, "x": 1.0})])
    with pytest.raises(ValueError, match="columns: y"):
        IndicatorSpine.build(spark, tables, MAY, names=["x", "y"])


def test_preserves_indicator_column_names(spark, file_of):
    paths = [
        file_of({"dt": "2024-05-01", "a.b `c`": 1.5, "it's": float("inf"), "Rain": 3}),
        file_of({"dt": datetime(2024, 5, 1), "rain": 4.0, "reading": 5.0}),
        file_of({"dt": MAY}),
    ]
    merged_df = ingest_indicator_files(
        spark, paths, "2024-05-20", first_month="2024-04-02"
    )
    expected = {"a.b `c`": 1.5, "it's": None, "Rain": 3.0, "rain": 4.0, "reading": 5.0}
    assert sorted(map(tuple, merged_df.collect())) == sorted(
        (MAY, *pair) for pair in expected.items()
    )
    assert ingest_indicator_files(spark, "").count() == 0


@pytest.mark.parametrize(
    "text", ["2024-12", "20241201", "2024-1-5", "2024-02-30", " 2024-12-01"]
)
def test_rejects_malformed_reference_date(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        parse_month_param(text)
