"""Helpers for running streaming jobs on Parquet files arriving in a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewright.sources import schemas

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


class StreamJob(Protocol):
    """Streaming queries that share a source and store checkpoints and output in one folder."""

    source_schema: schemas.Schema

    def writers(self, stream: DataFrame) -> Sequence[DataStreamWriter]: ...

    def result(self) -> DataFrame: ...


def start(
    spark: SparkSession,
    job: StreamJob,
    landing_path: str,
    **trigger_options: str | bool,
) -> list[StreamingQuery]:
    """Start ``job`` on the files in ``landing_path``, resuming from its checkpoints.

    ``trigger_options`` are passed to ``DataStreamWriter.trigger``. Deduplication state is
    unbounded, so it is kept off-heap in the RocksDB state store unless the session configures
    another provider. RocksDB row count tracking costs a lookup on every write and delete, so it
    is disabled unless the session enables it.
    """
    stream = spark.readStream.schema(schemas.to_ddl(job.source_schema)).parquet(
        landing_path
    )
    with (
        setting(
            spark,
            STATE_STORE_PROVIDER_KEY,
            spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
        ),
        setting(
            spark, TRACK_STATE_ROWS_KEY, spark.conf.get(TRACK_STATE_ROWS_KEY, "false")
        ),
    ):
        return [
            writer.trigger(**trigger_options).start() for writer in job.writers(stream)
        ]


def run_available_now(spark: SparkSession, job: StreamJob, landing_path: str) -> None:
    """Run ``job`` until all currently available files are processed, then stop it."""
    queries = start(spark, job, landing_path, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value.

    Streams first started inside the block retain the override permanently.
    """
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def build_append_writer(df: DataFrame, folder: str, table: str) -> DataStreamWriter:
    """Build a writer that appends ``df`` to a Parquet table exactly once, even across restarts."""
    return df.writeStream.format("parquet").options(
        path=f"{folder}/{table}", checkpointLocation=f"{folder}/checkpoints/{table}"
    )


def build_foreach_batch_writer(
    df: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` on each micro-batch.

    Processing is at-least-once: the last batch may be replayed after a restart.
    """
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, _: batch_fn(batch))
        .option("checkpointLocation", f"{folder}/checkpoints/batches")
    )
