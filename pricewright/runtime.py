"""Cluster runtime utilities: shared storage, reliable checkpoints and size thresholds."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ROWS_PER_TASK = 1_000_000
_BALANCING_WAVES = 8
# Stages at or above this cost fit models, which requires grouping and sorting wide feature rows.
_FITTING_COST = 100
_ROWS_PER_FITTING_TASK = 200_000


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold above which a job switches strategy, overridable in the session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Max rows of one series sorted by a single task. Longer series are split into blocks.
SERIES_ROWS = SizeThreshold("spark.pricewright.seriesRows", 250_000)
# Max rows of a narrow lookup table to broadcast. Larger tables use a shuffle join.
BROADCAST_ROWS = SizeThreshold("spark.pricewright.broadcastRows", 100_000)
# Max feature rows (about 600 bytes each) of one model passed to Python as a single group.
GROUP_ROWS = SizeThreshold("spark.pricewright.groupRows", 100_000)
# Max tree nodes (about 100 bytes each) per row. Larger models are sharded on tree boundaries.
SHARD_NODES = SizeThreshold("spark.pricewright.shardNodes", 500_000)
# Binned rows (32 bytes each) per block in a pooled fit. Each pass reads 32 blocks per task.
BLOCK_ROWS = SizeThreshold("spark.pricewright.blockRows", 32_768)
# Max binned rows (about 100 bytes each, with work arrays) a task keeps in memory between trees.
RESIDENT_ROWS = SizeThreshold("spark.pricewright.residentRows", 4_000_000)
# Target rows, or tree nodes, per bucket in a new table.
BUCKET_ROWS = SizeThreshold("spark.pricewright.bucketRows", 4_000_000)
# Size on disk at which a bucket is split, since each upsert batch rewrites whole buckets.
BUCKET_BYTES = SizeThreshold("spark.pricewright.bucketBytes", 256 << 20)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pricewright-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit output path."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of :func:`materialize` in loops.

    A checkpoint retains its plan's size estimate, and every join multiplies these estimates. After
    ten iterations they have millions of digits, and planning takes longer than execution.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_join_hint(lookup_df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is known and within the limit, else a sort-merge join.

    Spark overestimates the size of joined or aggregated lookup tables, so without a hint it may
    broadcast the side that grows with the data.
    """
    if n_rows is not None and n_rows <= BROADCAST_ROWS.of(lookup_df.sparkSession):
        return broadcast(lookup_df)
    return lookup_df.hint("merge")


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize and count a lookup table of unknown size, then apply :func:`with_join_hint`."""
    materialized_df = materialize(lookup_df)
    return with_join_hint(materialized_df, materialized_df.count())


def task_count(spark: SparkSession, n_rows: int, cost: float = 1.0) -> int:
    """Return the number of tasks for a stage that processes ``n_rows``.

    ``cost`` is the per-row cost relative to a simple window function.

    Adaptive query execution sizes partitions by bytes and would coalesce small but expensive ones
    into too few tasks. Expensive stages get up to eight tasks per core to balance skewed model
    sizes. Model-fitting stages get more if needed for each task's rows to fit in memory.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = n_rows / _ROWS_PER_TASK / cores
    min_waves = (
        n_rows / _ROWS_PER_FITTING_TASK / cores if cost >= _FITTING_COST else waves
    )
    return cores * math.ceil(max(1, min_waves, min(waves * cost, _BALANCING_WAVES)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=min(max(len(actions), 1), 8)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
