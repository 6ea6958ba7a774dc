"""Best-fit packing of documents into variable-length training sequences.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024, "Fewer
Truncations Improve Language Modeling"). Chunks are hashed into evenly sized groups, which mixes
sources and duplicates, and each task packs its groups sequentially.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from pricewright.llm.documents import select_keyed_texts
from pricewright.llm.tokens import Vocabulary
from pricewright.llm.words import lengths_to_offsets, slice_by_bytes
from pricewright.runtime import with_join_hint, materialize

_CHUNK_KEY_COLUMNS = ["doc_id", "text_hash", "copy_no", "doc_offset"]
_CHUNK_SCHEMA = (
    "doc_id long, text_hash long, copy_no long, doc_offset long, tokens binary"
)
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, doc_offsets array<long>, "
    "lengths array<int>, token_ids array<int>"
)
_SLICE_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256
_GROUPS_PER_TASK = 64
_MIN_TASK_WAVES = 8
# Account for per-row overhead, so that many tiny texts do not produce an oversized group.
_MIN_ROW_BYTES = 256


def transformer_costs(
    capacities: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the cost of one sequence of each capacity, in units of per-token dense-layer cost.

    ``overhead`` is a fixed cost per sequence. Attention cost is quadratic in the sequence length
    and equals the dense-layer cost at ``attention_parity`` tokens.
    """
    return {
        size: overhead + size + size * size / attention_parity for size in capacities
    }


def best_fit_decreasing(
    lengths: list[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items of the given ``lengths`` into bins and return ``(capacity, item indices)`` pairs.

    Items are placed longest first, each in the open bin where it leaves the least free space. If
    none fits, a new bin is opened with the capacity that has the lowest cost per token, counting
    only the tokens left to fill it. Finally, each bin is resized to the cheapest capacity that fits
    its contents. Ties go to the earlier item, the older bin and the smaller capacity.
    """
    capacities, remaining_tokens = sorted(costs), sum(lengths)
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []

    def get_fitting_capacities(n_tokens: int) -> list[int]:
        return capacities[bisect_left(capacities, n_tokens) :]

    for item_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item_idx]
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            unit_costs = {
                size: costs[size] / min(size, remaining_tokens)
                for size in get_fitting_capacities(length)
            }
            free_space = min(unit_costs, key=unit_costs.get)
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(item_idx)
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return [
        (
            min(get_fitting_capacities(sum(lengths[i] for i in items)), key=costs.get),
            items,
        )
        for items in bins
    ]


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary_path: str | None = None,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize ``docs`` and return one row per training sequence, with every token exactly once.

    ``costs`` maps each allowed capacity to its cost and defaults to :func:`transformer_costs`. Each
    row has ``sequence_id``, ``capacity``, ``n_tokens`` and the unpadded ``token_ids``, plus one
    entry per chunk in ``doc_ids``, ``doc_offsets`` (the chunk's token offset in its document) and
    ``lengths``. Each packing group holds about ``group_bytes`` of text. The result does not depend
    on input order or partitioning.

    Every document ends with the end token; null or empty text produces only that token. Every row
    is packed, including rows with null or duplicate ids. Other columns are ignored, and empty
    input produces no sequences.
    """
    costs = transformer_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one capacity, and only positive ones"
        )
    vocabulary = Vocabulary.read(vocabulary_path)
    texts = select_keyed_texts(docs)
    row_bytes = greatest(octet_length("text"), lit(_MIN_ROW_BYTES))
    size_aggs = count("*").alias("n_copies"), F.sum(row_bytes).alias("size")
    doc_sizes = materialize(texts.groupBy("doc_key").agg(*size_aggs))
    n_bytes, n_duplicate_keys = doc_sizes.agg(
        F.sum("size"), count_if(col("n_copies") > 1)
    ).first()
    n_groups = math.ceil((n_bytes or 1) / group_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_groups, max(_MIN_TASK_WAVES * parallelism, n_groups // _GROUPS_PER_TASK)
    )
    return (
        _with_copy_numbers(
            texts,
            doc_sizes.where("n_copies > 1"),
            n_duplicate_keys,
            group_bytes,
            n_partitions,
        )
        .select("doc_key.*", "copy_no", make_valid_utf8("text").alias("text"))
        .mapInArrow(
            partial(_tokenize_into_chunks, vocabulary, max(costs)), _CHUNK_SCHEMA
        )
        .withColumn("group", pmod(xxhash64(*_CHUNK_KEY_COLUMNS), n_groups).cast("int"))
        .repartitionById(n_partitions, "group")
        .sortWithinPartitions("group", *_CHUNK_KEY_COLUMNS)
        .mapInArrow(partial(_pack_groups, costs, vocabulary.id_type), _SEQUENCE_SCHEMA)
    )


def _with_copy_numbers(
    texts: DataFrame,
    duplicate_keys: DataFrame,
    n_duplicate_keys: int,
    run_bytes: int,
    n_partitions: int,
) -> DataFrame:
    """Add a ``copy_no`` that distinguishes duplicate rows, without shuffling them all to one task.

    Rows are deduplicated map-side, then the copies are regenerated in runs of about ``run_bytes``.
    """
    if not n_duplicate_keys:
        return texts.withColumn("copy_no", lit(0).cast("long"))
    lookup = with_join_hint(duplicate_keys, n_duplicate_keys)
    n_runs_sql = f"least(ceil(size / {run_bytes}), n_copies)"
    return (
        texts.distinct()
        .join(lookup, "doc_key", "left")
        .fillna(1, ["n_copies", "size"])
        .selectExpr("*", f"explode(sequence(0, {n_runs_sql} - 1)) AS run")
        .repartition(n_partitions, "doc_key", "run")
        .selectExpr(
            "doc_key",
            "text",
            f"explode(sequence(run, n_copies - 1, {n_runs_sql})) AS copy_no",
        )
    )


def _tokenize_into_chunks(
    vocabulary: Vocabulary, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            row_indices = []
            offsets = []
            chunks = []
            for row_idx, token_ids in enumerate(vocabulary.encode(docs["text"])):
                for offset in range(0, len(token_ids), longest):
                    row_indices.append(row_idx)
                    offsets.append(offset)
                    chunks.append(token_ids[offset : offset + longest].tobytes())
            doc_keys = docs.select(_CHUNK_KEY_COLUMNS[:-1]).take(
                pa.array(row_indices, pa.int64())
            )
            chunk_keys = doc_keys.append_column(
                "doc_offset", pa.array(offsets, pa.int64())
            )
            yield chunk_keys.append_column("tokens", pa.array(chunks, pa.binary()))


def _pack_groups(
    costs: Mapping[int, float], id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for group_id, group_rows in groupby(rows, itemgetter("group")):
        chunks = list(group_rows)
        bins = best_fit_decreasing(
            [len(chunk["tokens"]) // id_type.itemsize for chunk in chunks], costs
        )
        for start in range(0, len(bins), _SEQUENCES_PER_BATCH):
            batch_bins = bins[start : start + _SEQUENCES_PER_BATCH]
            yield _build_sequence_batch(
                (group_id << 32) + start, batch_bins, chunks, id_type
            )


def _build_sequence_batch(
    first_sequence_id: int,
    bins: list[tuple[int, list[int]]],
    chunks: list[dict],
    id_type: np.dtype,
) -> pa.RecordBatch:
    packed_chunks = [chunks[item_idx] for _, items in bins for item_idx in items]
    lengths = np.array(
        [len(chunk["tokens"]) // id_type.itemsize for chunk in packed_chunks], np.int32
    )
    chunk_offsets = lengths_to_offsets([len(items) for _, items in bins]).astype(
        np.int32
    )
    token_offsets = lengths_to_offsets(lengths)[chunk_offsets].astype(np.int32)
    tokens = np.frombuffer(
        b"".join(chunk["tokens"] for chunk in packed_chunks), id_type
    )

    def build_list_column(field: str) -> pa.ListArray:
        values = pa.array([chunk[field] for chunk in packed_chunks], pa.int64())
        return pa.ListArray.from_arrays(chunk_offsets, values)

    columns = {
        "sequence_id": first_sequence_id + np.arange(len(bins)),
        "capacity": pa.array([capacity for capacity, _ in bins], pa.int32()),
        "n_tokens": np.diff(token_offsets),
        "doc_ids": build_list_column("doc_id"),
        "doc_offsets": build_list_column("doc_offset"),
        "lengths": pa.ListArray.from_arrays(chunk_offsets, lengths),
        "token_ids": pa.ListArray.from_arrays(token_offsets, tokens.astype(np.int32)),
    }
    return pa.record_batch(columns)
