"""Aggregate n-gram counts across the cluster and write them to a sharded hash table.

Tasks pre-aggregate before the shuffle, and n-grams are sharded by a hash of all their words, so
frequent words and contexts cause no skew. Counts are shuffled as compressed blocks, which take
about a fifth of the bytes of one Spark row per n-gram.

Each task splits its partial sums into at most ``fan_out`` blocks. If the table has more shards than
that, each block covers a range of shards, and relay tasks merge a range's blocks and split them into
smaller ranges. This keeps blocks large and the cost per batch independent of the shard count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.llm.hash_tables import (
    BatchIterator,
    ShardedHashTable,
    downcast_unsigned,
)
from pricewright.llm.hashing import hash_columns, argsort_hashes, is_run_start

# Each row holds either a block of counts for a shard or the statistics of a shard already written.
_COUNT_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "order": pa.int32(),
        "totals": pa.list_(pa.int64()),
    }
)
COUNT_SCHEMA = from_arrow_schema(_COUNT_ARROW_SCHEMA)


@dataclass(frozen=True)
class NgramTableStats:
    """Table size, number of n-grams with a nonzero count, total count, and counts of counts 1 to 4."""

    n_bytes: int
    n_grams: int
    total: int
    n_1: int
    n_2: int
    n_3: int
    n_4: int


@dataclass(frozen=True)
class NgramCounts:
    """Columnar n-grams: one unsigned column per word position, plus unsigned additive value columns."""

    words: list[np.ndarray]
    sums: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.words[0])

    def take(self, rows: np.ndarray | slice) -> NgramCounts:
        return NgramCounts(
            [word[rows] for word in self.words], [column[rows] for column in self.sums]
        )

    @staticmethod
    def summed(parts: list[NgramCounts]) -> NgramCounts:
        """Aggregate ``parts`` into one row per distinct n-gram, sorted by hash."""
        words = [
            np.concatenate(column) for column in zip(*(part.words for part in parts))
        ]
        keys = hash_columns(words)
        sort_idx = argsort_hashes(keys)
        starts = np.flatnonzero(is_run_start(keys[sort_idx]))
        first_rows = sort_idx[starts]
        run_ends = np.append(starts, len(sort_idx))[1:] - 1

        def sum_by_ngram(chunks: tuple[np.ndarray, ...]) -> np.ndarray:
            if not any(map(np.any, chunks)):
                return np.zeros(len(starts), np.uint8)
            prefix_sums = np.concatenate(chunks)[sort_idx].astype(np.int64).cumsum()
            return downcast_unsigned(np.diff(prefix_sums[run_ends], prepend=0))

        sums = map(sum_by_ngram, zip(*(part.sums for part in parts)))
        return NgramCounts([word[first_rows] for word in words], list(sums))


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing for one shuffle stage, in which each block covers ``span`` shards of ``table``."""

    table: ShardedHashTable
    n_rows: int
    fan_out: int
    span: int

    @classmethod
    def to(cls, table: ShardedHashTable, n_rows: int, fan_out: int) -> ShuffleRoute:
        """Create the first-stage route, for tasks that aggregate about ``n_rows`` rows at a time."""
        span = 1
        while span * fan_out < table.n_shards:
            span *= fan_out
        return cls(table, n_rows, fan_out, span)

    def onward(self) -> ShuffleRoute:
        return replace(self, span=self.span // self.fan_out)

    def send(self, parts: Iterable[NgramCounts]) -> BatchIterator:
        """Pre-aggregate ``parts`` and split the sums into one block per shard range."""
        buffer: list[NgramCounts] = []
        n_buffered = 0
        for part in parts:
            buffer.append(part)
            n_buffered += len(part)
            if n_buffered >= self.n_rows:
                yield self._blocks(NgramCounts.summed(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield self._blocks(NgramCounts.summed(buffer))

    def _blocks(self, counts: NgramCounts) -> pa.RecordBatch:
        """Compress ``counts`` into one block per shard range and assign each block a target task.

        A range has one relay task per shard, selected by the sender's partition ID. A retried task
        therefore sends each receiver the same sums, regardless of input order.
        """
        task_context = TaskContext.get()
        partition_id = task_context.partitionId() if task_context else 0
        rows = [
            {
                "shard": first_shard
                + partition_id % min(self.span, self.table.n_shards - first_shard),
                "block": _compress_counts(counts.take(row_slice)),
            }
            for first_shard, row_slice in self.table.shard_slices(
                hash_columns(counts.words), self.span
            )
        ]
        return pa.RecordBatch.from_pylist(rows, _COUNT_ARROW_SCHEMA)


def aggregate_and_write_shards(
    blocks: DataFrame,
    route: ShuffleRoute,
    order: int,
    n_sums: int,
    get_shard_values: Callable[
        [int, NgramCounts], list[np.ndarray]
    ] = lambda _, counts: counts.sums,
    passed_on: Callable[[NgramCounts], Iterable[pa.RecordBatch]] = lambda _: (),
) -> DataFrame:
    """Aggregate the ``blocks`` produced by ``route`` and write every shard of its table.

    Each block has ``order`` word columns and ``n_sums`` sum columns, the first of which is the
    count. Blocks are merged incrementally, so a task holds little more than its shard in memory.
    ``get_shard_values`` returns the values to store for a shard. The result contains the statistics
    of all shards written so far, plus any blocks that ``passed_on`` derives from the sums.
    """
    table = route.table

    def read_blocks(
        batches: BatchIterator, stats_rows: list[dict]
    ) -> Iterator[NgramCounts]:
        for batch in batches:
            stats_rows += batch.filter(batch["totals"].is_valid()).to_pylist()
            for block in batch["block"].drop_null():
                yield _decompress_counts(block.as_py(), order, n_sums)

    def relay_blocks(next_route: ShuffleRoute, batches: BatchIterator) -> BatchIterator:
        stats_rows: list[dict] = []
        yield from next_route.send(read_blocks(batches, stats_rows))
        yield pa.RecordBatch.from_pylist(stats_rows, _COUNT_ARROW_SCHEMA)

    def write_shard(batches: BatchIterator) -> BatchIterator:
        shard = TaskContext.get().partitionId()
        empty_column = np.empty(0, np.uint8)
        stats_rows = []
        empty_counts = NgramCounts([empty_column] * order, [empty_column] * n_sums)
        counts = _accumulate_counts(
            empty_counts, read_blocks(batches, stats_rows), route.n_rows
        )
        n_bytes = table.write_shard(
            shard, hash_columns(counts.words), get_shard_values(shard, counts)
        )
        count = counts.sums[0]
        totals = [n_bytes, np.count_nonzero(count), int(count.sum())]
        totals += [np.count_nonzero(count == k) for k in (1, 2, 3, 4)]
        stats_rows.append({"shard": shard, "order": order, "totals": totals})
        yield pa.RecordBatch.from_pylist(stats_rows, _COUNT_ARROW_SCHEMA)
        yield from passed_on(counts)

    stage_route = route
    while stage_route.span > 1:
        stage_route = stage_route.onward()
        repartitioned = blocks.repartitionById(table.n_shards, "shard")
        blocks = repartitioned.mapInArrow(
            partial(relay_blocks, stage_route), COUNT_SCHEMA
        )
    all_shards = blocks.sparkSession.range(table.n_shards).selectExpr(
        "int(id) AS shard"
    )
    return (
        blocks.unionByName(all_shards, allowMissingColumns=True)
        .repartitionById(table.n_shards, "shard")
        .mapInArrow(write_shard, COUNT_SCHEMA)
    )


def collect_table_stats(shard_stats: DataFrame) -> dict[int, NgramTableStats]:
    """Trigger the lazy writes behind ``shard_stats`` and return table statistics by n-gram order."""
    sums = [
        F.sum(col("totals")[k])
        for k in range(len(NgramTableStats.__dataclass_fields__))
    ]
    return {
        order: NgramTableStats(*totals)
        for order, *totals in shard_stats.groupBy("order").agg(*sums).collect()
    }


def _accumulate_counts(
    initial: NgramCounts, parts: Iterable[NgramCounts], n_rows: int
) -> NgramCounts:
    """Add ``parts`` to ``initial``, merging once buffered rows reach both ``n_rows`` and the result size."""
    buffer, n_buffered = [initial], 0
    for part in parts:
        if n_buffered >= max(n_rows, len(buffer[0])):
            buffer = [NgramCounts.summed(buffer)]
            n_buffered = 0
        buffer.append(part)
        n_buffered += len(part)
    return NgramCounts.summed(buffer)


def _compress_counts(counts: NgramCounts) -> bytes:
    """Sort counts by first word ID, delta-encode that column, and compress the result.

    Frequent words have small IDs, so each byte plane of each column is compressed separately.
    """
    unused_bits = 64 - 8 * counts.words[0].itemsize
    counts = counts.take(
        argsort_hashes(counts.words[0].astype(np.uint64) << unused_bits)
    )
    first_word, *other_words = counts.words
    deltas = np.diff(first_word, prepend=first_word.dtype.type(0))
    columns = [
        downcast_unsigned(column) for column in (deltas, *other_words, *counts.sums)
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes(column.itemsize for column in columns)]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            chunks.append(compressor.compress(plane.copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _decompress_counts(block: bytes, order: int, n_sums: int) -> NgramCounts:
    widths = list(block[: order + n_sums])
    decompressed = (
        zstandard.ZstdDecompressor().decompressobj().decompress(block[len(widths) :])
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(sum(widths), -1)
    deltas, *columns = (
        np.stack(column_planes, axis=1).view(f"u{len(column_planes)}").ravel()
        for column_planes in np.split(planes, np.cumsum(widths)[:-1])
    )
    first_word = downcast_unsigned(np.cumsum(deltas, dtype=np.uint64))
    return NgramCounts([first_word, *columns[: order - 1]], columns[order - 1 :])
