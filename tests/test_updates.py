"""Table writes and streams tolerate any batching or ordering, replays, failures and restarts."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pricewright.plans import intake, intake_sql, track_record, track_record_sql
from pricewright.runtime import BUCKET_ROWS
from pricewright.sources.tables import InputTables
from pricewright.streaming import deliveries, replays_sql
from pricewright.streaming.landing import (
    TRACK_STATE_ROWS_KEY,
    ROCKSDB_PROVIDER,
    run_available_now,
    start,
)
from pricewright.streaming.quotes import ClosedMonthBarsJob, RunningBarsJob
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def tables(spark, odd_dir):
    return InputTables(spark, odd_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes each batch as a landing file and runs the job until caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def process_batches(job, *batches):
        for batch in batches:
            pq.write_table(
                batch.toArrow(),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
            run_available_now(spark, job, str(landing_dir))
        return job.result()

    return process_batches


def split_overlapping_newest_first(df, time_col: str):
    return df.where(f"{time_col} >= '2025-08-15'"), df.where(
        f"{time_col} < '2025-09-15'"
    )


def extract_buckets(paths) -> set[str]:
    return {re.search(r"_bucket=[^/]+", str(path))[0] for path in paths}


def make_incompressible_df(spark, start: int, end: int, key_expr: str = "id"):
    """Build a DataFrame of incompressible rows of about 100 bytes each."""
    return spark.range(start, end, 1, 1).selectExpr(
        f"{key_expr} AS k", "sha2(string(id), 384) AS v"
    )


def test_forecast_archive_upsert_is_idempotent(spark, odd_dir, tmp_path):
    track_record.forecast_archive_upsert(spark, odd_dir, ["2024-12-01"], str(tmp_path))
    rerun_df = track_record.forecast_archive_upsert(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        rerun_df, run_sql(track_record_sql.FORECAST_ARCHIVE_UPSERT, odd_dir)
    )


def test_rerun_overwrites_bars_and_sums_are_order_independent(
    spark, odd_dir, tables, tmp_path
):
    shuffled_tables = InputTables(spark, str(tmp_path / "shuffled"))
    tables.quotes.repartition(7, "price").write.parquet(
        shuffled_tables.path("price_quotes")
    )
    expected = (
        intake.monthly_bars(spark, odd_dir, str(tmp_path / "bars"))
        .drop("v_std")
        .toArrow()
    )
    rerun_df = intake.monthly_bars(
        spark, shuffled_tables.folder, str(tmp_path / "bars")
    )
    assert_same_rows(rerun_df.drop("v_std"), expected, tolerance=0)
    assert rerun_df.dtypes == tables.prices.dtypes


def test_running_bars_handle_late_and_duplicate_quotes(
    spark, odd_dir, tables, feed, tmp_path
):
    batches = split_overlapping_newest_first(tables.quotes, "received_at")
    result_df = feed(RunningBarsJob(spark, str(tmp_path)), *batches)
    assert_same_rows(result_df, run_sql(intake_sql.MONTHLY_BARS, odd_dir))


def test_monthly_bars_are_emitted_exactly_once_at_month_close(
    spark, odd_dir, tables, feed, tmp_path
):
    job = ClosedMonthBarsJob(spark, str(tmp_path))
    quotes_df = tables.quotes
    expected_df = spark.createDataFrame(
        run_sql(replays_sql.STREAM_CLOSED_MONTH_BARS, odd_dir)
    )
    earlier_df, last_day_df = (
        quotes_df.where(f"date(received_at) {op} '2025-11-05'") for op in "<="
    )
    batches = [last_day_df.where("quote_id % 2 = 0"), last_day_df.limit(0), last_day_df]
    assert_same_rows(
        feed(job, earlier_df, *batches), expected_df.where("dt < '2025-10-01'")
    )
    at_close_df = feed(job, quotes_df.where("received_at = '2025-11-06'"))
    assert_same_rows(at_close_df, expected_df.where("dt <= '2025-10-01'"))
    assert_same_rows(
        feed(job, quotes_df.where("received_at >= '2025-11-06'")), expected_df
    )

    late_df = spark.read.parquet(str(tmp_path / "late_quotes"))
    close_date_expr = "date_add(add_months(trunc(date(observed_at), 'month'), 1), 5)"
    assert_same_rows(
        late_df, quotes_df.where(f"date(received_at) >= {close_date_expr}").distinct()
    )
    assert [
        row.received_at for row in late_df.where("grain_id = 'edge'").collect()
    ] == [datetime(2025, 11, 6)]


def test_state_store_row_count_tracking_is_disabled(spark, tables, tmp_path):
    tables.quotes.write.parquet(landing_dir := str(tmp_path / "landing"))
    queries = start(
        spark, ClosedMonthBarsJob(spark, str(tmp_path)), landing_dir, availableNow=True
    )
    for query in queries:
        query.awaitTermination()
    state_operators = queries[0].recentProgress[0].stateOperators
    assert len(state_operators) == 2
    assert all(
        operator.numRowsUpdated > 0 >= operator.numRowsTotal
        for operator in state_operators
    )
    assert spark.conf.get(TRACK_STATE_ROWS_KEY, None) is None


def test_resent_deliveries_do_not_duplicate_alerts(odd_dir, tables, feed, tmp_path):
    job = deliveries.build_breach_alerts_job(tables.forecast_archive, str(tmp_path))
    result_df = feed(
        job, *split_overlapping_newest_first(tables.deliveries, "delivered_at")
    )
    assert_same_rows(result_df, run_sql(replays_sql.STREAM_BAND_BREACHES, odd_dir))
    assert (
        ROCKSDB_PROVIDER
        in (tmp_path / "checkpoints" / "alerts" / "offsets" / "0").read_text()
    )


def test_features_recover_after_failure_between_writes(
    odd_dir, tables, feed, set_limit, tmp_path
):
    set_limit(BUCKET_ROWS, 500)
    first_batch, second_batch = split_overlapping_newest_first(
        tables.deliveries, "delivered_at"
    )
    failing_job = deliveries.build_features_job(tables.prices, str(tmp_path))
    failing_job.derive = lambda *_: 1 / 0
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        feed(failing_job, first_batch)
    result_df = feed(
        deliveries.build_features_job(tables.prices, str(tmp_path)), second_batch
    )
    assert_same_rows(result_df, run_sql(replays_sql.STREAM_LATEST_FEATURES, odd_dir))
