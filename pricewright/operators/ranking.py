"""Distributed ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from pricewright.runtime import materialize_lookup, materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_cols``, with a 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so large groups do
    not cause task skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(col("place") <= limit)


def rank_by_range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``rank`` by ``order_cols`` and ``group_size`` without sorting each group in a single task.

    Rows are sorted across range partitions, whose boundaries Spark determines by sampling. A row
    hash breaks ties, so rows with equal ``order_cols`` can still be spread across partitions.
    """
    sort_order = [*group_cols, *order_cols, "_tie_break"]
    partitioned = (
        df.withColumn("_tie_break", xxhash64(*df.columns))
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .withColumns(
            {"_part": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    return _add_global_rank(partitioned.drop("_tie_break"), group_cols)


def rank_by_bucket(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Rank like :func:`rank_by_range_partition`, using an explicit bucket expression.

    ``bucket`` must split the sort order into contiguous ranges of bounded size.
    """
    local_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_part").orderBy(*order_cols)
    )
    return _add_global_rank(
        df.withColumn("_part", bucket).withColumn("_at", local_rank), group_cols
    )


def _add_global_rank(partitioned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``rank`` as the local rank plus the group's row count in preceding partitions.

    Rows are checkpointed so that counts and ranks use the same partitioning, even after a retry.
    """
    partitioned = materialize(partitioned)
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_part")
        .agg(count("*").alias("size"), F.max("_at").alias("last"))
        .select(
            *group_cols,
            "_part",
            (F.sum("size").over(group_window.orderBy("_part")) - col("last")).alias(
                "_shift"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return (
        partitioned.join(materialize_lookup(offsets), [*group_cols, "_part"])
        .withColumn("rank", col("_at") + col("_shift"))
        .drop("_part", "_at", "_shift")
    )
