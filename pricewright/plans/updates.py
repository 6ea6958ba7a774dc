"""Incremental updates and point-in-time queries of the price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.dates import month_range
from pricewright.operators.deliveries import prices_as_known
from pricewright.operators.history_store import DeliveredHistory, QuotedHistory
from pricewright.operators.lags import latest_features
from pricewright.runtime import new_temp_path
from pricewright.sources.tables import Source, InputTables


def history_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised and late bars into a stored price history, keeping the latest delivery."""
    tables = InputTables(spark, source)
    history = DeliveredHistory(
        spark, output_dir or new_temp_path(spark, "delivered-history")
    )
    history.start_from(tables.prices)
    history.merge(tables.deliveries)
    return history.read()


def quotes_into_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Extend a stored price history from raw quotes, correcting bars when late quotes arrive."""
    tables = InputTables(spark, source)
    history = QuotedHistory(spark, output_dir or new_temp_path(spark, "quoted-history"))
    history.start_from(tables.prices)
    history.catch_up(tables.quotes)
    return history.read()


def point_in_time_features(
    spark: SparkSession,
    source: Source,
    first_month: date | str = date(2025, 7, 1),
    last_month: date | str = date(2025, 11, 1),
) -> DataFrame:
    """Compute one-month-ahead features as of each month start, excluding later revisions."""
    tables = InputTables(spark, source)
    snapshots_df = prices_as_known(
        tables.prices, tables.deliveries, month_range(first_month, last_month)
    )
    return latest_features(snapshots_df, ["snapshot_dt", "grain_id"])
