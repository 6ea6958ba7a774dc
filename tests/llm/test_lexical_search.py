"""Tests comparing BM25 search with brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from pricewright.llm import lexical_search
from pricewright.llm.interval_search import (
    ImpactPostingLists,
    TopKScores,
    RangeMaxTable,
)
from pricewright.llm.lexical_index import build_index
from pricewright.llm.lexical_search import Bm25, search
from pricewright.sources.files import read_parquet
from tests.llm.corpus import (
    FOOTER,
    ascii_lower,
    make_docs_df,
    numbered,
    make_edge_case_docs,
    generate_text,
)

QUERIES = (
    *((n, generate_text(n + 10, 3 * n)) for n in range(1, 9)),
    *[(20, FOOTER)] * 2,
    (20, "WORD word, two_words"),
    (21, "İstanbul école 😀😀"),
    (22, None),
    (23, " ... "),
    (24, "unheard"),
    (25, generate_text(77, 5000)),
    (None, "la"),
)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(
    docs, queries, top_k: int = 10, k1: int = 8, b: int = 90
) -> Counter:
    doc_terms = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs = len(doc_terms)
    n_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    rows = Counter()

    def score(query: set[str], tf: Counter) -> int:
        norm = 100 - b + b * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
            for term in query & tf.keys()
        )

    for item_id, text in set(queries):
        query = set(terms(text))
        scored = sorted(
            (-score(query, tf), doc_id is None, doc_id) for doc_id, tf in doc_terms
        )
        ranked = enumerate(scored[:top_k], 1)
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in ranked
            if neg_score
        )
    return rows


def found(index, queries, **kwargs) -> Counter:
    queries_df = numbered(index.sparkSession, queries, "query_id", "score", "rank")
    hits = search(index, queries_df.withColumnRenamed("doc_id", "item_id"), **kwargs)
    assert hits.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    return Counter(map(tuple, hits.collect()))


def test_edge_case_documents_and_queries_match_reference(spark, tmp_path):
    build_index(numbered(spark, make_edge_case_docs(), "n_docs", "lot"), str(tmp_path))
    reloaded = read_parquet(spark, str(tmp_path))
    assert found(reloaded, QUERIES) == reference_search(make_edge_case_docs(), QUERIES)


def test_shards_blocks_and_pilot_sample_do_not_change_results(spark, monkeypatch):
    duplicates = [
        (doc_id, generate_text(12, 6)) for doc_id in (*range(900, 700, -1), None)
    ]
    docs = [*((n, generate_text(n, 5 + n % 40)) for n in range(400)), *duplicates]
    index = build_index(make_docs_df(spark, docs), shard_bytes=2_000)
    monkeypatch.setattr(lexical_search, "_PILOT_SHARE", 0.4)
    monkeypatch.setattr(lexical_search, "_POSTINGS_PER_SEARCH", 50)
    assert 0 < index.where("lot < 0.4").count() < index.count()
    hits = found(index, QUERIES, top=3, bm25=Bm25(12, 75), block_bytes=500)
    assert hits == reference_search(docs, QUERIES, 3, 12, 75)
    assert sorted(doc_id for item_id, _, doc_id, _ in hits if item_id == 2) == [
        701,
        702,
        703,
    ]


def test_term_in_every_document_of_large_corpus_returns_no_hits(spark):
    index = build_index(make_docs_df(spark, [(n, "the") for n in range(600)]))
    assert not found(index, [(1, "the")])


def test_invalid_utf8_bytes_are_part_of_term(spark):
    # Deliberately invalid UTF-8.
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "IF(id = 1, string(X'61FF'), 'a') AS text"
    )
    queries = docs.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    assert [hit.doc_id for hit in search(build_index(docs), queries).collect()] == [1]


@pytest.mark.parametrize(
    ("docs", "queries"), [([], QUERIES), ([(1, "")], QUERIES), (QUERIES, [])]
)
def test_empty_input_returns_no_hits(spark, docs, queries):
    assert not found(build_index(make_docs_df(spark, docs)), queries)


def test_range_max_table_matches_brute_force():
    lengths = np.array([33, 16, 16, 5, 2, 1])
    values = np.random.default_rng(0).integers(1000, size=lengths.sum())
    spans = [
        (start, end)
        for list_end, length in zip(lengths.cumsum(), lengths)
        for start in range(list_end - length, list_end)
        for end in range(start + 1, list_end + 1)
    ]
    actual = RangeMaxTable(values, lengths).of(*np.array(spans).T)
    assert list(actual) == [values[start:end].max() for start, end in spans]


@pytest.mark.parametrize(("is_tied", "most_scored"), [(False, 100), (True, 20_000)])
def test_score_bounds_prune_documents_and_ties_need_few_iterations(
    monkeypatch, is_tied, most_scored
):
    n_docs = 20_000
    split_sizes = []
    original_split = ImpactPostingLists._split

    def spy_split(postings, intervals):
        split_sizes.append(len(intervals.query))
        return original_split(postings, intervals)

    monkeypatch.setattr(ImpactPostingLists, "_split", spy_split)
    impacts = (
        np.full(n_docs, 7) if is_tied else np.random.default_rng(3).permutation(n_docs)
    )
    postings = ImpactPostingLists(
        np.array([n_docs]), np.arange(n_docs), impacts, n_docs
    )
    hits = postings.search(np.array([0]), np.array([0]), TopKScores(np.array([1]), 5))
    assert sorted(hits.score)[-5:] == sorted(impacts)[-5:]
    assert sum(split_sizes) <= most_scored and len(split_sizes) < 100
