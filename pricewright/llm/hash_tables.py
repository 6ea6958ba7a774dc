"""Sharded tables from 64-bit hashes to counts, stored as sorted arrays in memory-mapped files."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from pricewright.llm.array_files import read_arrays, write_arrays
from pricewright.llm.hashing import (
    hash_columns,
    argsort_hashes,
    factorize_hashes,
    is_run_start,
)
from pricewright.llm.words import lengths_to_offsets
from pricewright.runtime import materialize

BatchIterator = Iterator[pa.RecordBatch]
ArrayBlock = dict[str, np.ndarray]

_MAX_KEYS_PER_BUCKET = 16


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Cast ``counts`` to the smallest unsigned dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)), copy=False)


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table partitioned into ``n_shards`` equal key ranges, with one Arrow file each.

    Each shard is sorted by key. The bucket index encodes a key's high bits, so only the next bits
    are stored, as a tag of ``tag_type``. With 32-bit tags, the false positive rate is about three
    in a billion. Value rows are dictionary-encoded.
    """

    folder: str
    n_shards: int
    tag_type: str
    is_fetched: bool = False

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard: the high 64 bits of its 128-bit product with ``n_shards``."""
        carry = (keys & 0xFFFFFFFF) * self.n_shards >> 32
        return ((keys >> 32) * self.n_shards + carry >> 32).view(np.int64)

    def shard_slices(
        self, sorted_keys: np.ndarray, span: int = 1
    ) -> list[tuple[int, slice]]:
        """Return the first shard and the key slice of each non-empty group of ``span`` shards."""
        return list(_iter_runs(self.shards_of(sorted_keys) // span * span))

    def mappable(self, spark: SparkSession) -> ShardedHashTable:
        """Return a table that tasks can memory-map. The folder name must be unique in the session.

        If the storage is not mounted, Spark downloads one copy per executor, including executors
        that replace lost ones.
        """
        if _is_mounted(self.folder):
            return self
        spark.sparkContext.addFile(self.folder, recursive=True)
        return replace(self, is_fetched=True)

    def write_shard(
        self, shard: int, keys: np.ndarray, values: list[np.ndarray]
    ) -> int:
        """Write sorted, distinct ``keys`` and their ``values`` columns; return the size in bytes.

        The write is atomic and idempotent, so task retries are safe.
        """
        n_buckets = 1 << (len(keys) // _MAX_KEYS_PER_BUCKET).bit_length()
        buckets, tags = _split_bucket_and_tag(
            self._stretched(shard, keys), n_buckets, self.tag_type
        )
        first_indices, codes = factorize_hashes(hash_columns(values))
        dictionary = [
            downcast_unsigned(np.insert(column[first_indices], 0, 0))
            for column in values
        ]
        bucket_starts = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets))
        arrays = [
            downcast_unsigned(bucket_starts),
            tags,
            downcast_unsigned(codes + 1),
            *dictionary,
        ]
        names = [
            "bucket_starts",
            "tags",
            "codes",
            *(f"values_{k}" for k in range(len(dictionary))),
        ]
        return write_arrays(self._file(shard), dict(zip(names, arrays)))

    def open_shard(self, shard: int) -> HashTableShard:
        """Memory-map a shard, or read it into memory if the storage does not support mmap."""
        starts, tags, codes, *values = map(
            np.asarray, read_arrays(self._file(shard)).values()
        )
        return HashTableShard(starts, tags, codes, values)

    def split(
        self, keys: np.ndarray
    ) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """Return deduplicated lookup requests per shard, and each key's index in the results."""
        first_indices, inverse = factorize_hashes(keys)
        unique_keys = keys[first_indices]
        slices = self.shard_slices(unique_keys)
        return [
            (shard, self._stretched(shard, unique_keys[key_slice]))
            for shard, key_slice in slices
        ], inverse

    def _stretched(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Rescale one shard's ``keys`` to the full 64-bit range, preserving their order."""
        min_key = -(-(shard << 64) // self.n_shards)
        return (keys - np.uint64(min_key)) * self.n_shards

    def _file(self, shard: int) -> str:
        folder = (
            SparkFiles.get(os.path.basename(self.folder))
            if self.is_fetched
            else self.folder
        )
        return f"{folder}/shard-{shard:06d}.arrow"


@dataclass(frozen=True)
class HashTableShard:
    """The arrays of one shard. Code 0 is reserved for missing keys, whose values are all 0."""

    bucket_starts: np.ndarray
    tags: np.ndarray
    codes: np.ndarray
    values: list[np.ndarray]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Binary-search the buckets for rescaled ``keys`` and return one row per value column."""
        codes = np.zeros(len(keys), np.int64)
        if len(self.tags):
            bucket, key_tags = _split_bucket_and_tag(
                keys, len(self.bucket_starts) - 1, self.tags.dtype
            )
            pos, end = (self.bucket_starts[bucket + k].astype(np.int64) for k in (0, 1))
            for step in reversed(range(int((end - pos).max() - 1).bit_length())):
                probe = pos + (1 << step)
                pos += (
                    (self.tags.take(probe, mode="clip") <= key_tags) & (probe < end)
                ) << step
            hits = np.flatnonzero(
                (self.tags.take(pos, mode="clip") == key_tags) & (pos < end)
            )
            codes[hits] = self.codes[pos[hits]]
        return np.stack([column[codes] for column in self.values])


@dataclass(frozen=True)
class BlockDataset:
    """Array blocks decoded from the partitions of ``rows`` by ``read``, with key lookup support."""

    rows: DataFrame
    read: Callable[[BatchIterator], Iterator[ArrayBlock]]

    def to_rows(
        self, convert: Callable[[Iterator[ArrayBlock]], BatchIterator], schema: str
    ) -> DataFrame:
        read = self.read
        return self.rows.mapInArrow(lambda batches: convert(read(batches)), schema)

    def look_up(
        self,
        table: ShardedHashTable,
        key_fn: Callable[[ArrayBlock], np.ndarray],
        update_fn: Callable[[ArrayBlock, np.ndarray], ArrayBlock],
        use_mmap: bool,
    ) -> BlockDataset:
        """Update each block with the values for its keys. Every block must have at least one key.

        With ``use_mmap``, every task memory-maps all shards, which avoids a shuffle. Otherwise each
        block's distinct keys are shuffled to their shards and the values are shuffled back, so a
        task holds only one shard at a time regardless of the shard count. The result is the same.
        """
        if not use_mmap:
            return self._look_up_by_shuffle(table, key_fn, update_fn)
        read, table = self.read, table.mappable(self.rows.sparkSession)

        def read_and_update(batches: BatchIterator) -> Iterator[ArrayBlock]:
            shards: dict[int, HashTableShard] = {}
            for block in read(batches):
                requests, inverse = table.split(key_fn(block))
                shards |= {
                    k: table.open_shard(k) for k, _ in requests if k not in shards
                }
                results = np.hstack([shards[k].look_up(keys) for k, keys in requests])
                yield update_fn(block, results.take(inverse, axis=1))

        return BlockDataset(self.rows, read_and_update)

    def _look_up_by_shuffle(
        self, table: ShardedHashTable, key_fn: Callable, update_fn: Callable
    ) -> BlockDataset:
        def serialize_blocks(blocks: Iterator[ArrayBlock]) -> BatchIterator:
            return (
                pa.record_batch({"content": [pickle.dumps(block)]}) for block in blocks
            )

        def build_requests(batches: BatchIterator) -> BatchIterator:
            for block_no, row in _iter_batch_runs(batches, "block_no"):
                keys = key_fn(pickle.loads(row["content"][0].as_buffer()))
                unique_keys = keys[factorize_hashes(keys)[0]]
                block_nos = np.full(len(unique_keys), block_no)
                shards = table.shards_of(unique_keys)
                yield pa.record_batch(
                    {
                        "block_no": block_nos,
                        "shard": shards,
                        "key": unique_keys.view(np.int64),
                    }
                )

        def look_up_values(batches: BatchIterator) -> BatchIterator:
            open_shard = lru_cache(1)(table.open_shard)
            for shard, rows in _iter_batch_runs(batches, "shard"):
                keys = table._stretched(shard, rows["key"].to_numpy().view(np.uint64))
                values = open_shard(shard).look_up(keys).astype(np.int64)
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * len(values)
                value_lists = pa.ListArray.from_arrays(offsets, values.T.ravel())
                yield rows.drop_columns("shard").append_column("values", value_lists)

        def read_and_update(batches: BatchIterator) -> Iterator[ArrayBlock]:
            for _, runs in groupby(
                _iter_batch_runs(batches, "block_no"), itemgetter(0)
            ):
                rows = pa.Table.from_batches(map(itemgetter(1), runs))
                block = pickle.loads(rows["content"][0].as_buffer())
                results = rows[1:]
                key_order = argsort_hashes(results["key"].to_numpy().view(np.uint64))
                values = downcast_unsigned(
                    results["values"].combine_chunks().flatten().to_numpy()
                )
                indices = key_order[factorize_hashes(key_fn(block))[1]]
                yield update_fn(
                    block, values.reshape(len(results), -1).T.take(indices, axis=1)
                )

        blocks_df = self.to_rows(serialize_blocks, "content binary")
        blocks_df = materialize(
            blocks_df.withColumn("block_no", monotonically_increasing_id())
        )
        results_df = (
            blocks_df.mapInArrow(build_requests, "block_no long, shard long, key long")
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(look_up_values, "block_no long, key long, values array<long>")
        )
        # A block's row has a null key, so it sorts before its lookup results.
        combined_df = blocks_df.unionByName(
            results_df, allowMissingColumns=True
        ).repartition("block_no")
        sorted_df = combined_df.sortWithinPartitions("block_no", col("key").isNotNull())
        return BlockDataset(sorted_df, read_and_update)


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")


def _split_bucket_and_tag(
    keys: np.ndarray, n_buckets: int, tag_type: str
) -> tuple[np.ndarray, ...]:
    """Return each key's bucket (high bits) and tag (next bits). ``n_buckets`` is a power of two."""
    bucket_bits = n_buckets.bit_length() - 1
    tag_bits = np.iinfo(tag_type).bits
    tags = (keys << bucket_bits >> (64 - tag_bits)).astype(tag_type)
    return (keys >> (64 - bucket_bits)).view(np.int64), tags


def _iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal values."""
    bounds = [*np.flatnonzero(is_run_start(sorted_values)).tolist(), len(sorted_values)]
    return (
        (int(sorted_values[start]), slice(start, end))
        for start, end in pairwise(bounds)
    )


def _iter_batch_runs(
    batches: BatchIterator, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for value, run_slice in _iter_runs(batch[column].to_numpy()):
            yield value, batch[run_slice]
