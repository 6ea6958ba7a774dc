"""Parquet readers that validate inputs before they are used for training."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

from pricewright.functions.dates import text_to_date
from pricewright.functions.values import finite_or_null_sql
from pricewright.runtime import run_concurrently
from pricewright.sources import schemas
from pricewright.sources.files import read_parquet

# Nanosecond timestamps are read as longs. Values that are not whole seconds are treated as invalid.
_NANOSECONDS_AS_DATE = """
    IF(dt % 1000000000 = 0, date_from_unix_date(int(floor((dt div 1000000000) / 86400))), NULL)"""
_PANDAS_ROW_INDEX = "__index_level_0__"


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{source} lacks the required columns: {', '.join(missing_cols)}"
        )


def read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read and cast the columns of ``schema`` from a Parquet table, failing if any are missing."""
    df = read_parquet(spark, path)
    require_columns(df, schema, path)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly bars, parsing ``dt`` as a date and replacing NaN and infinities with null.

    ``dt`` may be stored as a date, a timestamp or a yyyy-MM-dd string. Other strings fail the job.
    """
    df = read_parquet(spark, path)
    require_columns(df, schemas.BARS, path)
    return select_bars(df.withColumn("dt", _parse_date_or_raise(df, path)))


def select_bars(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the bar columns, with NaN and infinities as null, followed by ``extra_cols``."""
    bar_exprs = (
        (
            finite_or_null_sql(name)
            if dtype == "double"
            else f"CAST({name} AS {dtype}) AS {name}"
        )
        for name, dtype in schemas.BARS.items()
    )
    return df.selectExpr(*bar_exprs, *extra_cols)


def read_indicator_files(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[DataFrame]:
    """Read one DataFrame per indicator file, with ``dt`` as a date and other columns unchanged.

    ``paths`` is a list or a comma-separated string. Raises on a missing ``dt`` column, an invalid
    ``dt``, a duplicate ``dt`` within a file, or an indicator column shared by two files. Joining
    such files would duplicate rows or make indicators ambiguous.
    """
    if isinstance(paths, str):
        paths = [path.strip() for path in paths.split(",") if path.strip()]
    dfs = run_concurrently(
        spark, *(partial(_read_indicator_file, spark, path) for path in paths)
    )
    _reject_duplicate_columns(paths, dfs)
    _reject_invalid_dates(paths, dfs)
    return [df.withColumn("dt", _parse_date_or_null(df)) for df in dfs]


def _read_indicator_file(spark: SparkSession, path: str) -> DataFrame:
    df = read_parquet(spark, path)
    require_columns(df, ["dt"], path)
    return df.drop(_PANDAS_ROW_INDEX)


def _reject_duplicate_columns(paths: Sequence[str], dfs: Sequence[DataFrame]) -> None:
    path_by_column: dict[str, str] = {}
    for path, df in zip(paths, dfs):
        for name in df.columns:
            if name != "dt" and name in path_by_column:
                raise ValueError(
                    f"column {name!r} is in both {path_by_column[name]} and {path}"
                )
            path_by_column[name] = path


def _reject_invalid_dates(paths: Sequence[str], dfs: Sequence[DataFrame]) -> None:
    if not dfs:
        return
    date_dfs = (
        df.select(
            lit(path).alias("path"),
            _parse_date_or_null(df).alias("day"),
            col("dt").isNull().alias("blank"),
        )
        for path, df in zip(paths, dfs)
    )
    counts_df = (
        reduce(DataFrame.union, date_dfs).groupBy("path", "day", "blank").count()
    )
    violation = counts_df.where("day IS NULL OR count > 1").first()
    if violation and violation.day:
        raise ValueError(f"{violation.path} repeats the dt {violation.day}")
    if violation:
        raise ValueError(
            f"{violation.path} has a dt that is {'null' if violation.blank else 'no date'}"
        )


def _parse_date_or_null(df: DataFrame) -> Column:
    dtype = df.schema["dt"].dataType.typeName()
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return col("dt").cast("date")
    if dtype == "long":
        return expr(_NANOSECONDS_AS_DATE)
    return text_to_date(col("dt").cast("string"))


def _parse_date_or_raise(df: DataFrame, path: str) -> Column:
    if df.schema["dt"].dataType.typeName() == "date":
        return col("dt")
    error_msg = concat(
        lit(f"{path} has a dt that is no date: "), col("dt").cast("string")
    )
    return when(
        col("dt").isNotNull(), coalesce(_parse_date_or_null(df), raise_error(error_msg))
    )
