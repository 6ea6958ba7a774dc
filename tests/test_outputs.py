"""Outputs are replaced atomically at a stable path, without deleting any files."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit

from pricewright.sources import schemas
from pricewright.sources.files import (
    read_parquet,
    overwrite_partitions,
    save_table,
    save_tables_atomically,
)
from pricewright.sources.outputs import VersionedOutput
from pricewright.sources.storage import StoragePath
from tests.odd_tables import BROKEN, PADDED, QUOTED, UNCONFIGURED_GRAIN_IDS

FAILING_ID_EXPR = "IF(id < 2, id, raise_error('stopped')) AS id"


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path.relative_to(directory): path.read_bytes() for path in files}


def read_csv_records(path: Path) -> list[list[str]]:
    """Read the data rows of a CSV file, or of all CSV files in a directory, without Spark."""
    records = []
    for file in [path] if path.is_file() else sorted(path.rglob("*.csv")):
        with file.open(encoding="utf-8", newline="") as handle:
            header, *rows = csv.reader(handle)
        assert header == list(schemas.FORECASTS)
        records += rows
    return records


def forecasts(spark, n_rows: int, pred_expr: str = "id"):
    grain_id = lit([QUOTED, PADDED, BROKEN, *UNCONFIGURED_GRAIN_IDS, "￿", "😀"])[
        col("id") % 11
    ]
    price_exprs = (f"double({pred_expr}) AS {name}" for name in schemas.FORECAST_PRICES)
    df = spark.range(n_rows).withColumn("grain_id", grain_id)
    return df.selectExpr(
        "DATE '2024-12-01' AS snapshot_dt", "grain_id", "int(id) AS h", *price_exprs
    )


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def test_rerun_replaces_output_and_keeps_previous_version(spark, out):
    save_table(spark.range(5), str(out))
    original_contents = read_file_contents(out)
    assert save_table(spark.range(3), str(out)).count() == 3
    assert spark.read.parquet(str(out)).count() == pq.read_table(out).num_rows == 3
    (previous_path,) = VersionedOutput.at(spark, str(out)).earlier()
    assert (
        read_file_contents(Path(previous_path.removeprefix("file:")))
        == original_contents
    )
    assert read_parquet(spark, previous_path).count() == 5


def test_rollback_toggles_between_last_two_versions(spark, out):
    output = VersionedOutput.at(spark, str(out))
    save_table(spark.range(5), str(out))
    with pytest.raises(ValueError, match="no earlier output"):
        output.roll_back()
    save_table(spark.range(3), str(out))
    for n_rows in (5, 3):
        output.roll_back()
        assert pq.read_table(out).num_rows == n_rows


def test_save_table_can_overwrite_its_source_path(spark, tmp_path):
    saved_df = save_table(spark.range(5), str(tmp_path))
    assert save_table(saved_df.where("id > 0"), str(tmp_path)).count() == 4


def test_multiple_outputs_are_committed_atomically(spark, out):
    save_tables_atomically(
        spark, str(out), {"a": spark.range(5), "b": spark.range(6), "c": spark.range(1)}
    )
    original_contents = read_file_contents(out)
    failing_tables = {
        "a": spark.range(1),
        "b": spark.range(3).selectExpr(FAILING_ID_EXPR),
    }
    with pytest.raises(SparkRuntimeException, match="stopped"):
        save_tables_atomically(spark, str(out), failing_tables)
    assert read_file_contents(out) == original_contents

    save_tables_atomically(spark, str(out), {"a": spark.range(2), "b": spark.range(3)})
    manifest = VersionedOutput.at(spark, str(out)).manifest()
    assert {
        name: pq.read_table(out / name).num_rows for name in manifest["outputs"]
    } == {
        "a": 2,
        "b": 3,
    }
    assert manifest["run"] == 3 and not (out / "c").exists()
    visible_files = [
        path for path in (out / "a").iterdir() if not path.name.startswith(".")
    ]
    expected_stats = {
        "files": len(visible_files),
        "bytes": sum(path.stat().st_size for path in visible_files),
    }
    assert manifest["outputs"]["a"] == expected_stats


def test_run_with_missing_output_is_not_committed(spark, out):
    with pytest.raises(Exception, match="staged/b"):
        with VersionedOutput.at(spark, str(out)).staged(["a", "b"]) as staging_dir:
            spark.range(1).write.parquet(f"{staging_dir}/a")
    assert not out.exists()


@pytest.mark.parametrize("is_killed", [False, True])
def test_failure_between_renames_preserves_previous_version(
    spark, out, monkeypatch, is_killed
):
    save_table(spark.range(5), str(out))
    original_move_to = StoragePath.move_to

    def failing_move_to(source: StoragePath, target: StoragePath) -> None:
        if target.name == "out" and (is_killed or source.name == "staged"):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "move_to", failing_move_to)
        save_table(spark.range(3), str(out))
    assert out.exists() != is_killed and read_parquet(spark, str(out)).count() == 5
    with pytest.raises(SparkRuntimeException, match="stopped"):
        save_table(spark.range(3).selectExpr(FAILING_ID_EXPR), str(out))
    assert pq.read_table(out).num_rows == 5


def test_interrupted_write_can_be_retried(spark, out):
    staging_dir = out.with_name(".out.runs") / "000001" / "staged"
    staging_dir.mkdir(parents=True)
    # Deliberately corrupt, to simulate a task that was killed mid-write.
    (staging_dir / "part-00000.parquet").write_text("PAR1")
    assert save_table(spark.range(3), str(out)).count() == 3
    assert read_parquet(spark, str(out)).count() == 3


@pytest.mark.parametrize("name", ["part-00000.csv", "day=1", ".hidden"])
def test_preserves_committed_files_next_to_interrupted_external_write(
    spark, tmp_path, name
):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / name).write_text("keep me")
    with pytest.raises(ValueError, match="not an earlier output"):
        save_table(spark.range(3), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_output_with_externally_added_files_is_not_overwritten(spark, out):
    save_tables_atomically(spark, str(out), {"a": spark.range(5)})
    (out / "a" / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="files have been added"):
        save_table(spark.range(3), str(out))
    assert (out / "a" / "notes.txt").exists()


def test_reads_unversioned_parquet_by_directory_file_or_glob(spark, tmp_path):
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "plain"))
    (file,) = (tmp_path / "plain").glob("*.parquet")
    for location in (file.parent, file, file.with_name("*.parquet")):
        assert read_parquet(spark, str(location)).count() == 5


def test_overwrite_replaces_or_clears_only_listed_partitions(spark, out):
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    df = spark.range(2).withColumn("day", explode(lit(days)))
    overwrite_partitions(df, str(out), "day", days)
    overwritten_df = overwrite_partitions(
        df.where("id = 1 AND month(day) = 2"), str(out), "day", days[1:]
    )
    assert list(map(tuple, overwritten_df.collect())) == [(1, days[1])]
    current_rows = sorted(map(tuple, spark.read.parquet(str(out)).collect()))
    assert current_rows == [(0, days[0]), (1, days[0]), (1, days[1])]
    assert sum(pq.read_metadata(file).num_rows for file in out.rglob("*.parquet")) == 3
