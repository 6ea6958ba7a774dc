"""Build an inverted index of a corpus, stored as a table with one row per document shard.

The index is partitioned by document: each task indexes its own input, so texts and postings are
never shuffled and frequent terms cause no skew. Terms are stored verbatim rather than hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32

from pricewright.llm.documents import text_or_empty
from pricewright.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    slice_by_bytes,
)
from pricewright.runtime import new_temp_path
from pricewright.sources.files import save_table

_SHARD_SCHEMA = (
    "n_docs long, n_terms long, docs binary, vocabulary binary, postings binary"
)
# Readers load a whole row group into memory, so give each large shard its own row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
}


def build_index(
    docs: DataFrame, output_path: str | None = None, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Build a full-text index of ``docs``, write it to ``output_path``, and return it.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Each row covers about ``shard_bytes`` of text and contains ``n_docs``, ``n_terms`` (including
    repeats), ``lot`` (a value from 0 to 1 used to sample shards), and three Arrow tables: ``docs``
    (``doc_id``, ``n_terms``), ``vocabulary`` (``term``, ``n_docs``) and ``postings``, grouped by
    term (``doc``, a row index into ``docs``, and ``frequency``).

    Every row with at least one term counts as a document, including duplicates and rows with a null
    ID. Null and empty texts are skipped, other columns are ignored, and empty input yields no shards.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    shards = texts.mapInArrow(partial(_build_shards, shard_bytes), _SHARD_SCHEMA)
    index = shards.withColumn("lot", crc32("docs") / 2**32)
    output_path = output_path or new_temp_path(docs.sparkSession, "lexical-index")
    return save_table(index, output_path, **_SMALL_ROW_GROUP_OPTIONS)


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and term ID, text index and frequency arrays, sorted by term ID and text."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    separators = bytes(
        byte for byte, is_word_byte in enumerate(ALPHANUMERIC_TABLE) if not is_word_byte
    )
    term_bytes = words.data.tobytes().translate(None, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.ends - words.starts)),
        pa.py_buffer(term_bytes),
    ]
    terms = pa.Array.from_buffers(
        pa.large_binary(), len(words.starts), buffers
    ).dictionary_encode()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys |= np.arange(len(texts)).repeat(words.counts)
    term_doc_keys, frequency = np.unique(term_doc_keys, return_counts=True)
    return terms.dictionary, term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF, frequency


def deserialize_shard_table(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a shard's ``docs``, ``vocabulary`` or ``postings`` table from Arrow IPC."""
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def _serialize_shard_table(**columns: np.ndarray | pa.Array) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], shard_bytes)
    ):
        # Randomize document order. In a corpus sorted by length, the search would otherwise split
        # every interval at its boundary.
        docs = docs.take(np.random.default_rng(1).permutation(len(docs)))
        terms, term_ids, doc_idx, frequency = count_terms(docs["text"])
        if not len(terms):
            continue
        doc_lengths = np.bincount(doc_idx, frequency, len(docs)).astype(np.int64)
        shard = {
            "n_docs": np.count_nonzero(doc_lengths),
            "n_terms": doc_lengths.sum(),
            "docs": _serialize_shard_table(doc_id=docs["doc_id"], n_terms=doc_lengths),
            "vocabulary": _serialize_shard_table(
                term=terms, n_docs=np.bincount(term_ids).astype(np.int32)
            ),
            "postings": _serialize_shard_table(
                doc=doc_idx.astype(np.int32), frequency=frequency.astype(np.int32)
            ),
        }
        yield pa.RecordBatch.from_pylist([shard])
