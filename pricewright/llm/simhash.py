"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002).

Similar fingerprints are found by multi-index hashing (Norouzi et al., 2012): two that differ in at
most ``d`` bits differ in at most ``d // m`` bits in one of their ``m`` segments. Probing each
segment's hash table within that small Hamming radius therefore finds every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from pricewright.llm.components import connected_components, salt, with_group_minimum
from pricewright.llm.documents import (
    WORD_PATTERN,
    ascii_lower,
    bind_once,
    doc_key,
    select_keyed_texts,
    unique_column_name,
)
from pricewright.runtime import materialize_lookup, materialize

_MAX_SHINGLES_PER_CHUNK = (1 << 16) - 1
_EDGES_PER_FOREST = 1 << 20


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_key`` and ``fingerprint`` (a signed 64-bit SimHash) for every row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if
    it is set in more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter
    than ``shingle_words`` forms a single shingle, and a text with no words gets fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - (shingle_words - 1), lit(1))
        )

        def hash_shingle(word: Column, start: Column) -> Column:
            next_words = (get(words, start + k) for k in range(1, shingle_words))
            return xxhash64(concat_ws(" ", word, *next_words))

        return transform(first_words, hash_shingle)

    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)
    hashed = select_keyed_texts(docs).select(
        "doc_key", bind_once(words, hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(
        _compute_fingerprints, hashed.schema[:1].add("fingerprint", "long")
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    tile_rows: int = 256,
) -> DataFrame:
    """Find the ``neighbours`` of each ``fingerprint`` in a table of distinct fingerprints.

    Every pair within Hamming distance ``max_distance`` appears in at least one direction. Skewed
    hash table slots are split into tiles of about ``tile_rows`` rows, and a slot's probes are
    replicated to each of its tiles.
    """
    if n_segments not in (2, 4, 8):
        raise ValueError(f"n_segments must be 2, 4 or 8, not {n_segments}")
    width = 64 // n_segments
    slots = [
        shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1)
        + (k << width)
        for k in range(n_segments)
    ]
    entries = fingerprints.select("fingerprint", explode(array(*slots)).alias("slot"))
    n_tiles = ceil(count("*") / tile_rows).alias("n_tiles")
    skewed_slots = materialize_lookup(
        entries.groupBy("slot").agg(n_tiles).where("n_tiles > 1")
    )

    def with_tile_count(df: DataFrame) -> DataFrame:
        return df.join(skewed_slots, "slot", "left").fillna({"n_tiles": 1})

    hash_table = (
        with_tile_count(entries)
        .groupBy("slot", pmod(xxhash64("fingerprint"), col("n_tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Hamming distance is symmetric, so only probe from the lower slot to the higher one.
    flip_masks = lit(_hamming_ball(width, max_distance // n_segments))
    queries = entries.withColumn("flip", explode(flip_masks)).where(
        "(slot ^ flip) >= slot"
    )
    probes = with_tile_count(
        queries.selectExpr("fingerprint", "slot ^ flip AS slot")
    ).selectExpr("fingerprint", "slot", "explode(sequence(0L, n_tiles - 1)) AS tile")

    def is_neighbour(member: Column) -> Column:
        return bit_count(member.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    return (
        probes.join(hash_table.hint("merge"), ["slot", "tile"])
        .select("fingerprint", F.filter("members", is_neighbour).alias("neighbours"))
        .where(size("neighbours") > 0)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Assign each row of ``docs`` to a group of near duplicates.

    Returns one row per input row, with ``doc_id``, ``fingerprint``, ``component_id``, ``doc_key``
    and ``is_representative``. Documents share an edge if their fingerprints differ in at most
    ``max_distance`` bits, and ``component_id`` is the smallest id in the connected component.
    Each group's representative is the document with the smallest id, with ties broken by the
    smallest text hash.

    Null and empty texts share fingerprint 0. Null ids sort last, and a group with only null ids has
    a null ``component_id``. Duplicate rows all get the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    fingerprints = fingerprints.withColumn("salt", salt(docs.sparkSession, "doc_key"))
    # Identical fingerprints share one graph node; a salted join maps results back to documents.
    min_keys = fingerprints.groupBy("fingerprint", "salt").agg(
        F.min("doc_key").alias("first")
    )
    neighbours = find_similar_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance, n_segments
    )
    roots = connected_components(
        neighbours.mapInArrow(_reduce_to_spanning_forests, "node long, other long")
    )
    with_roots = min_keys.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    groups = with_group_minimum(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "root", "first"
    )
    return fingerprints.join(groups, ["fingerprint", "salt"]).select(
        "doc_key.doc_id",
        "fingerprint",
        col("least.doc_id").alias("component_id"),
        "doc_key",
        (col("doc_key") == col("least")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row of ``docs`` per group from :func:`near_duplicate_groups`."""
    key_col = unique_column_name(docs, "doc_key")
    row_num_col = unique_column_name(docs, "copy_no")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = (
        groups.where("is_representative")
        .select(col("doc_key").alias(key_col))
        .distinct()
    )
    metadata = struct("*").dropFields("text")
    dedup_window = Window.partitionBy(key_col).orderBy(row_num_col)
    return (
        docs.select("*", doc_key().alias(key_col), to_json(metadata).alias(row_num_col))
        .withColumn(row_num_col, row_number().over(dedup_window))
        .where(col(row_num_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return every ``width``-bit mask with at most ``radius`` bits set."""
    bit_positions = (
        bits for n in range(radius + 1) for bits in combinations(range(width), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hash_bytes = hash_lists.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hash_lists.offsets.to_numpy()
    bit_counts = np.zeros((len(hash_lists), 64), np.int64)
    for row_counts, (start, end) in zip(bit_counts, pairwise(offsets.tolist())):
        for chunk_start in range(start, end, _MAX_SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hash_bytes[
                    chunk_start : min(chunk_start + _MAX_SHINGLES_PER_CHUNK, end)
                ]
            )
            row_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _reduce_to_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's edges to one edge per node, preserving connectivity.

    For a dense cluster of near duplicates, the task then emits a star graph instead of all pairs.
    """
    for batch in batches:
        dst = batch["neighbours"].flatten().to_numpy()
        src = np.repeat(
            batch["fingerprint"].to_numpy(), batch["neighbours"].value_lengths()
        )
        for start in range(0, len(dst), _EDGES_PER_FOREST):
            chunk = slice(start, start + _EDGES_PER_FOREST)
            nodes, endpoints = np.unique([src[chunk], dst[chunk]], return_inverse=True)
            roots = _find_local_roots(len(nodes), endpoints.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "other": nodes[roots]})


def _find_local_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Find the smallest node in each node's component, using hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
