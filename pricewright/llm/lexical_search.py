"""Exact top-k BM25 search for a table of queries over all documents in an index.

Queries are broadcast in blocks of bounded size. For each block, Spark first aggregates the document
frequencies of its terms. A pilot search over 1/16 of the shards then sets score thresholds that
prune most documents in the remaining shards. Only each shard's top hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, monotonically_increasing_id

from pricewright.llm.documents import text_or_empty
from pricewright.llm.hashing import is_run_start
from pricewright.llm.interval_search import (
    ImpactPostingLists,
    TopKScores,
    positions_within_runs,
)
from pricewright.llm.lexical_index import count_terms, deserialize_shard_table
from pricewright.llm.words import lengths_to_offsets, concat_ranges
from pricewright.operators.ranking import top_n_per_group
from pricewright.runtime import materialize

_HITS_SCHEMA = "query_id long, doc_id long, score long"
_PILOT_SHARE = 1 / 16
# Account for per-query overhead, so that many tiny queries cannot produce an oversized block.
_MIN_QUERY_BYTES = 64
# Queries are searched in batches whose posting lists total about this many postings.
_POSTINGS_PER_SEARCH = 2_000_000


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, which keeps scores and ties independent of summation order.

    ``saturation_tenths`` is 10 * k1 and ``length_percent`` is 100 * b.
    """

    saturation_tenths: int = 8
    length_percent: int = 90

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "saturation must not be negative, and length_percent is from 0 to 100"
            )

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weights for the given document frequencies, scaled by 1,000."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return document length norms, scaled by 100. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.length_percent * n_docs) // n_terms
        )
        return 100 - self.length_percent + relative_lengths.astype(np.int64)

    def saturated(self, frequency: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, scaled by 1,000,000."""
        frequency = frequency.astype(np.int64)
        return (
            10**9
            * frequency
            // (1000 * frequency + self.saturation_tenths * length_norm)
        )


class _QueryBlock(NamedTuple):
    """Queries sorted by ``ids``. The query at index ``query[k]`` contains ``terms[term_no[k]]``."""

    ids: np.ndarray
    query: np.ndarray
    term_no: np.ndarray
    terms: pa.Array
    weights: np.ndarray
    least_scores: np.ndarray


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each query's ``top`` hits as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``index`` comes from :func:`~pricewright.llm.lexical_index.build_index`, and ``queries`` has
    ``item_id`` and ``text``. Each term counts once per query, regardless of query length. Only
    positive scores are returned, so a null or empty query, or an empty index, yields no results.
    Ties are broken by ascending ``doc_id``, nulls last.

    Queries are deduplicated. Distinct queries with the same ID or a null ID are ranked separately.
    Other columns are ignored. Each broadcast holds at most ``block_bytes`` plus one query.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    distinct_queries = queries.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).distinct()
    keyed_queries = materialize(
        distinct_queries.withColumn("query_id", monotonically_increasing_id())
    )
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    searcher = _ShardSearcher(bm25, top, n_docs or 0, n_terms or 0)
    block_hits = [
        _search_query_block(index, texts, searcher)
        for texts in _blocks(keyed_queries, block_bytes)
    ]
    empty_hits = _top_k_hits(
        index.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0), top
    )
    ranked = reduce(DataFrame.union, block_hits, empty_hits).join(
        keyed_queries.drop("text"), "query_id"
    )
    return ranked.select("item_id", col("place").alias("rank"), "doc_id", "score")


def _blocks(keyed_queries: DataFrame, block_bytes: int) -> Iterator[dict[int, bytes]]:
    texts, n_bytes = {}, 0
    for query_id, text in keyed_queries.select("query_id", "text").toLocalIterator():
        texts[query_id], n_bytes = text, n_bytes + max(len(text), _MIN_QUERY_BYTES)
        if n_bytes >= block_bytes:
            yield texts
            texts, n_bytes = {}, 0
    if texts:
        yield texts


def _search_query_block(
    index: DataFrame, texts: dict[int, bytes], searcher: _ShardSearcher
) -> DataFrame:
    def search_shards(shards: DataFrame, block: _QueryBlock) -> DataFrame:
        broadcast_block = index.sparkSession.sparkContext.broadcast(tuple(block))
        hits = shards.mapInArrow(partial(searcher.hits, broadcast_block), _HITS_SCHEMA)
        top_hits = materialize(_top_k_hits(hits, searcher.top))
        broadcast_block.destroy()
        return top_hits

    ids = sorted(texts)
    terms, term_ids, query_idx, _ = count_terms(
        pa.array(map(texts.get, ids), pa.large_binary())
    )
    weights = searcher.bm25.weights(
        _document_frequencies(index, terms), searcher.n_docs
    )
    order = np.argsort(query_idx, kind="stable")
    min_scores = np.ones(len(ids), np.int64)
    block = _QueryBlock(
        np.array(ids), query_idx[order], term_ids[order], terms, weights, min_scores
    )
    is_pilot = col("lot") < _PILOT_SHARE
    pilot_hits = search_shards(index.where(is_pilot), block)
    kth_hits = pilot_hits.where(col("place") == searcher.top).toArrow()
    min_scores[np.searchsorted(block.ids, kth_hits["query_id"])] = kth_hits["score"]
    return _top_k_hits(
        pilot_hits.union(search_shards(index.where(~is_pilot), block)), searcher.top
    )


def _top_k_hits(hits: DataFrame, top: int) -> DataFrame:
    return top_n_per_group(
        hits, ["query_id"], [desc("score"), asc_nulls_last("doc_id")], top
    )


def _document_frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return the document frequency of each term without reading any postings."""
    broadcast_terms = index.sparkSession.sparkContext.broadcast(terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_terms.value), np.int64)
        for serialized in (value for batch in batches for value in batch["vocabulary"]):
            term_ids, _, lengths = _locate_posting_lists(
                broadcast_terms.value, deserialize_shard_table(serialized)
            )
            counts[term_ids] += lengths
        yield pa.record_batch(
            {"term_no": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = index.select("vocabulary").mapInArrow(
        count_partition, "term_no long, n long"
    )
    totals = partial_counts.groupBy("term_no").agg(F.sum("n").alias("n")).toArrow()
    broadcast_terms.destroy()
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[totals["term_no"].to_numpy()] = totals["n"]
    return frequencies


def _locate_posting_lists(
    terms: pa.Array, vocabulary: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return term IDs, offsets and lengths of a shard's posting lists for ``terms``, longest first."""
    term_ids = pc.index_in(vocabulary["term"], terms).fill_null(-1).to_numpy()
    lengths = vocabulary["n_docs"].to_numpy()
    matched_idx = np.flatnonzero(term_ids >= 0)
    matched_idx = matched_idx[np.argsort(-lengths[matched_idx], kind="stable")]
    return (
        term_ids[matched_idx],
        lengths_to_offsets(lengths)[matched_idx],
        lengths[matched_idx],
    )


@dataclass(frozen=True)
class _ShardSearcher:
    """Searches index shards using the corpus-wide totals ``n_docs`` and ``n_terms``."""

    bm25: Bm25
    top: int
    n_docs: int
    n_terms: int

    def hits(
        self, broadcast_block: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's top hits, pruning those outscored by earlier shards in the task."""
        block = _QueryBlock(*broadcast_block.value)
        top_scores = TopKScores(block.least_scores, self.top)
        for batch in batches:
            for shard in zip(batch["docs"], batch["vocabulary"], batch["postings"]):
                yield from self._shard_hits(
                    block, top_scores, *map(deserialize_shard_table, shard)
                )

    def _shard_hits(
        self,
        block: _QueryBlock,
        top_scores: TopKScores,
        docs: pa.RecordBatch,
        vocabulary: pa.RecordBatch,
        postings: pa.RecordBatch,
    ) -> Iterator[pa.RecordBatch]:
        term_ids, starts, lengths = _locate_posting_lists(block.terms, vocabulary)
        doc_idx, frequency = (
            column.to_numpy()
            for column in postings.take(concat_ranges(starts, lengths)).columns
        )
        norms = self.bm25.length_norms(
            docs["n_terms"].to_numpy(), self.n_docs, self.n_terms
        )
        saturated_tf = self.bm25.saturated(frequency, norms[doc_idx])
        impacts = block.weights[term_ids].repeat(lengths) * saturated_tf
        posting_lists = ImpactPostingLists(lengths, doc_idx, impacts, len(docs))

        list_idx_by_term = np.full(len(block.terms), -1)
        list_idx_by_term[term_ids] = np.arange(len(term_ids))
        list_idx = list_idx_by_term[block.term_no]
        query_idx = block.query[list_idx >= 0]
        list_idx = list_idx[list_idx >= 0]
        batch_ids = (
            np.bincount(query_idx, lengths[list_idx]).cumsum()[query_idx]
            // _POSTINGS_PER_SEARCH
        )
        boundaries = np.flatnonzero(is_run_start(batch_ids))[1:]
        id_rank = pc.rank(docs["doc_id"]).to_numpy()
        for query_batch in zip(
            np.split(query_idx, boundaries), np.split(list_idx, boundaries)
        ):
            hits = posting_lists.search(*query_batch, top_scores)
            order = np.lexsort([id_rank[hits.doc], -hits.score, hits.query])
            top_idx = order[positions_within_runs(hits.query[order]) < self.top]
            columns = block.ids[hits.query], docs["doc_id"].take(hits.doc), hits.score
            yield pa.record_batch(list(columns), ["query_id", "doc_id", "score"]).take(
                top_idx
            )
