"""Publish one or more tables as plain Parquet, replacing their previous versions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.functions.values import quote_identifier
from pricewright.runtime import run_concurrently, materialize
from pricewright.sources.outputs import VersionedOutput
from pricewright.sources.storage import StoragePath

# A DataFrame to write as Parquet, or a custom writer function that takes the output path.
Content = DataFrame | Callable[[str], object]


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names under ``path``, or an empty list if it does not exist."""
    return [child.name for child in StoragePath.of(spark, path).children()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that non-Hadoop code resolves it identically."""
    return StoragePath.of(spark, path).uri


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its previous version's path if the last run was killed mid-commit."""
    if StoragePath.of(spark, path).exists():
        return path
    return str(VersionedOutput.at(spark, path).current())


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned Parquet output or any other Parquet table."""
    return spark.read.parquet(resolve_readable_path(spark, path))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write ``rows`` as Parquet, failing if ``path`` already exists."""
    rows.write.save(path, "parquet", "errorifexists", list(partition_by), **options)


def write_outputs(
    spark: SparkSession, output_dir: str, outputs: Mapping[str, Content]
) -> None:
    """Write ``outputs`` concurrently, each under its own name in a new ``output_dir``."""

    def write_output(name: str, content: Content) -> None:
        writer = (
            partial(write_table, content) if isinstance(content, DataFrame) else content
        )
        writer(f"{output_dir}/{name}")

    run_concurrently(spark, *(partial(write_output, *item) for item in outputs.items()))


def read_written_table(rows: DataFrame, path: str) -> DataFrame:
    """Read back a table with the schema and column order of ``rows``, even if it is empty."""
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*map(quote_identifier, rows.columns))


def save_table(
    rows: DataFrame, output_dir: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Publish ``rows`` to ``output_dir`` and return the written table, valid until the next run."""
    with VersionedOutput.at(rows.sparkSession, output_dir).staged() as staging_path:
        write_table(rows, staging_path, partition_by, **options)
    return read_written_table(rows, output_dir)


def save_tables_atomically(
    spark: SparkSession, output_dir: str, outputs: Mapping[str, Content]
) -> dict[str, DataFrame]:
    """Publish all ``outputs`` to ``output_dir`` atomically and return the written tables."""
    with VersionedOutput.at(spark, output_dir).staged(outputs) as staging_path:
        write_outputs(spark, staging_path, outputs)
    tables = {name: df for name, df in outputs.items() if isinstance(df, DataFrame)}
    return {
        name: read_written_table(df, f"{output_dir}/{name}")
        for name, df in tables.items()
    }


def overwrite_partitions(
    rows: DataFrame, output_dir: str, partition_col: str, dates: Sequence[date]
) -> DataFrame:
    """Overwrite only the partitions for ``dates`` and return their rows.

    A date with no matching rows is overwritten with an empty partition.
    """
    spark = rows.sparkSession
    materialized_df = materialize(rows.hint("rebalance", partition_col))

    def write_partition(day: date) -> str:
        partition = VersionedOutput.at(spark, output_dir).part(f"{partition_col}={day}")
        with partition.staged() as staging_path:
            write_table(
                materialized_df.where(col(partition_col) == day).drop(partition_col),
                staging_path,
            )
        return str(partition.place)

    paths = run_concurrently(spark, *(partial(write_partition, day) for day in dates))
    written_df = (
        spark.read.schema(rows.schema).option("basePath", output_dir).parquet(*paths)
    )
    return written_df.select(*map(quote_identifier, rows.columns))
