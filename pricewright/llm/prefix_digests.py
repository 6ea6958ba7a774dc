"""Compute a 128-bit digest of every conversation prefix without shuffling any text.

A prefix's digest is the XOR of its turn hashes, each salted with its depth. Unlike a hash chain,
this is a cumulative aggregate, so it can be split when a conversation is too large for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from pricewright.llm.documents import text_or_empty, hash128_columns
from pricewright.operators.ranking import rank_by_range_partition
from pricewright.runtime import SizeThreshold, with_join_hint, materialize

# Maximum turns per conversation to sort in one task. Longer conversations are split into segments.
MAX_SEGMENT_TURNS = SizeThreshold("spark.pricewright.segmentTurns", 100_000)

_TURN_SORT_COLUMNS = ("turn", "hash_high", "hash_low")
_CUMULATIVE_AGGREGATES = {"high": bit_xor, "low": bit_xor, "n_bytes": F.sum}


def segment(depth_col: str, df: DataFrame) -> Column:
    """Return the zero-based conversation segment index for the depth in ``depth_col``."""
    return expr(f"{depth_col} div {MAX_SEGMENT_TURNS.of(df.sparkSession)}")


def compute_prefix_digests(turns: DataFrame) -> DataFrame:
    """Return one row per turn with a non-null ``conv_id``, describing the prefix ending there.

    Each row has ``conv_id``, a one-based ``depth``, the prefix digest ``node`` and the ``parent``
    digest, which is zero for the empty prefix. ``bytes_before`` is the text size of the preceding
    turns, and ``n_turns`` and ``all_bytes`` are totals for the whole conversation.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    hashed_turns = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        *hash128_columns(struct(role, text_or_empty())),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    is_long = col("count") > MAX_SEGMENT_TURNS.of(turns.sparkSession)
    long_conv_ids = materialize(
        hashed_turns.groupBy("conv_id").count().where(is_long).drop("count")
    )
    if not (n_long_convs := long_conv_ids.count()):
        return _prefixes_by_conversation(hashed_turns)
    short_convs, long_convs = (
        hashed_turns.join(with_join_hint(long_conv_ids, n_long_convs), "conv_id", how)
        for how in ("anti", "semi")
    )
    return _prefixes_by_conversation(short_convs).union(
        _prefixes_by_segment(long_convs)
    )


def _prefixes_by_conversation(hashed_turns: DataFrame) -> DataFrame:
    conv_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    running_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    conv_totals = {
        "n_turns": count("*").over(full_window),
        "all_bytes": F.sum("n_bytes").over(full_window),
    }
    numbered_turns = hashed_turns.withColumns(
        {"depth": count("*").over(running_window), **conv_totals}
    )
    running_totals = {
        f"total_{name}": agg(name).over(running_window)
        for name, agg in _CUMULATIVE_AGGREGATES.items()
    }
    return _select_prefix_columns(
        _salt_turn_hashes(numbered_turns).withColumns(running_totals)
    )


def _prefixes_by_segment(hashed_turns: DataFrame) -> DataFrame:
    """Compute prefix digests per segment, seeding each with a row aggregating earlier segments."""
    turns_with_ids = materialize(
        hashed_turns.withColumn("copy_no", monotonically_increasing_id())
    )
    ranked_turns = rank_by_range_partition(
        turns_with_ids, ["conv_id"], _TURN_SORT_COLUMNS
    )
    numbered_turns = ranked_turns.withColumnsRenamed(
        {"rank": "depth", "group_size": "n_turns"}
    )
    segmented_turns = _salt_turn_hashes(numbered_turns).withColumn(
        "segment", segment("depth", numbered_turns)
    )
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        segmented_turns.groupBy("conv_id", "segment")
        .agg(*(agg(name).alias(name) for name, agg in _CUMULATIVE_AGGREGATES.items()))
        .withColumn("all_bytes", F.sum("n_bytes").over(conv_window))
        .withColumns(
            {
                name: agg(name).over(preceding_window)
                for name, agg in _CUMULATIVE_AGGREGATES.items()
            }
        )
    )
    running_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_first("depth")
    )
    running_totals = {
        f"total_{name}": agg(name).over(running_window)
        for name, agg in _CUMULATIVE_AGGREGATES.items()
    }
    turns_with_totals = segmented_turns.unionByName(
        seed_rows, allowMissingColumns=True
    ).withColumns(
        {**running_totals, "all_bytes": first("all_bytes").over(running_window)}
    )
    return _select_prefix_columns(turns_with_totals.where("depth IS NOT NULL"))


def _salt_turn_hashes(numbered_turns: DataFrame) -> DataFrame:
    salted_hashes = {
        half: xxhash64("depth", f"hash_{half}") for half in ("high", "low")
    }
    return numbered_turns.withColumns(salted_hashes)


def _select_prefix_columns(turns_with_totals: DataFrame) -> DataFrame:
    return turns_with_totals.selectExpr(
        "conv_id",
        "depth",
        "named_struct('high', total_high, 'low', total_low) AS node",
        "named_struct('high', total_high ^ high, 'low', total_low ^ low) AS parent",
        "total_n_bytes - n_bytes AS bytes_before",
        "n_turns",
        "all_bytes",
    )
