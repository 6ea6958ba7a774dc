"""Replay stored quotes and deliveries through the streaming jobs in arrival order.

A replay backfills a new streaming table and reproduces the output of a live feed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor

from pricewright.operators.indicators import IndicatorSpine
from pricewright.plans.inputs import Day, load_inputs
from pricewright.runtime import run_concurrently, new_temp_path, task_count
from pricewright.sources.tables import Source, InputTables
from pricewright.streaming import deliveries
from pricewright.streaming.landing import StreamJob, run_available_now, setting
from pricewright.streaming.quotes import ClosedMonthBarsJob, RunningBarsJob

NUM_BATCHES = 3


def replay(
    df: DataFrame,
    arrival_col: str,
    make_job: Callable[[str], StreamJob],
    n_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Replay ``df`` through a streaming job and return the job's final result.

    Rows are written unchanged to a landing folder in ``n_batches`` equal date ranges of
    ``arrival_col``. ``make_job`` is called with a new folder. The job is restarted for each batch,
    as it would be by a scheduler, so it resumes from its checkpoint each time.
    """
    spark = df.sparkSession
    folder = new_temp_path(spark, "replay")
    day = expr(f"unix_date(date({arrival_col}))")
    stats = df.agg(F.min(day), F.max(day), count("*")).fillna(0)
    job, (min_day, max_day, n_rows) = run_concurrently(
        spark, lambda: make_job(folder), stats.first
    )
    batch_id_col = floor((day - min_day) * n_batches / (max_day - min_day + 1))
    with setting(spark, "spark.sql.shuffle.partitions", task_count(spark, n_rows)):
        for batch_id in range(n_batches):
            df.where(batch_id_col == batch_id).write.mode("append").parquet(
                f"{folder}/landing"
            )
            run_available_now(spark, job, f"{folder}/landing")
    return job.result()


def stream_monthly_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Replay quotes into running monthly bars, accepting arbitrarily late data."""
    return replay(
        InputTables(spark, source).quotes, "received_at", partial(RunningBarsJob, spark)
    )


def stream_closed_month_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Replay quotes, emitting each monthly bar once after a five-day grace period."""
    return replay(
        InputTables(spark, source).quotes,
        "received_at",
        partial(ClosedMonthBarsJob, spark),
    )


def stream_history_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Replay deliveries, upserting their bars into the price history."""
    tables = InputTables(spark, source)
    return _replay_deliveries(
        tables, partial(deliveries.HistoryUpsertJob, tables.prices)
    )


def stream_bar_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich deduplicated deliveries with product, calendar counts and prior-month indicators."""
    tables = InputTables(spark, source)

    def make_job(folder: str) -> StreamJob:
        spine = IndicatorSpine.of_all_months(
            spark, tables.indicators, tables.indicator_names
        )
        return deliveries.build_enrichment_job(
            tables.series_spec, tables.holidays, spine, folder
        )

    return _replay_deliveries(tables, make_job)


def stream_latest_features(spark: SparkSession, source: Source) -> DataFrame:
    """Replay deliveries, updating the latest lag and rolling features for each series."""
    tables = InputTables(spark, source)
    return _replay_deliveries(
        tables, partial(deliveries.build_features_job, tables.prices)
    )


def stream_stored_model_forecasts(
    spark: SparkSession, source: Source, reference_date: Day = date(2025, 10, 1)
) -> DataFrame:
    """Replay deliveries, rescoring a series with its stored models whenever it receives a bar."""
    tables = InputTables(spark, source)

    def make_job(folder: str) -> StreamJob:
        inputs = load_inputs(spark, source, reference_date)
        return deliveries.build_forecasts_job(inputs, tables.stored_models, folder)

    return _replay_deliveries(tables, make_job)


def stream_band_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Replay deliveries, alerting on prices outside a prediction band published for their month."""
    tables = InputTables(spark, source)
    return _replay_deliveries(
        tables, partial(deliveries.build_breach_alerts_job, tables.forecast_archive)
    )


def _replay_deliveries(
    tables: InputTables, make_job: Callable[[str], StreamJob]
) -> DataFrame:
    return replay(tables.deliveries, "delivered_at", make_job)
