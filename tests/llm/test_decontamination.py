"""Test the FM-index and contamination detection against a brute-force search."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import decontamination
from pricewright.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from pricewright.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpus import (
    ascii_lower,
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
    spans_to_tuples,
    generate_text,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUESTION = generate_text(500, 25).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:18])),
    (10, "Two, words"),
    (11, "la " * 12),
    (12, "ka"),
    (None, "WORD"),
    (13, "?!"),
    (14, None),
    (15, "word two"),
]
DOCS = [
    *make_edge_case_docs(),
    (50, f"😀 é {', '.join(QUESTION[:10])}! x {' '.join(QUESTION[3:])}"),
    (51, " ".join(QUESTION[:9])),
    (52, " ".join(QUESTION[9:18])),
]


def benchmark(spark, items):
    return make_docs_df(spark, items).toDF("item_id", "text")


def reference_contamination(text: str | None) -> tuple:
    matches = list(WORD.finditer(ascii_lower(text)))
    words = [match[0] for match in matches]
    ids_by_phrase = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = WORD.findall(ascii_lower(item_text))
        for k in range(max(len(item_words) - 9, bool(item_words))):
            ids_by_phrase.setdefault(tuple(item_words[k : k + 10]), set()).add(item_id)
    hits, matched_ids, spans = set(), set(), []
    for start in range(len(words)):
        for end in (
            start + length for length in (1, 2, 10) if start + length <= len(words)
        ):
            if item_ids := ids_by_phrase.get(tuple(words[start:end])):
                hits.update(range(start, end))
                matched_ids |= item_ids
                span = matches[start].start(), matches[end - 1].end()
                if spans and span[0] < spans[-1][1]:
                    span = spans[-1][0], max(spans.pop()[1], span[1])
                spans.append(span)
    return (
        len(words),
        len(hits),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hits),
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (1, 1), (64, 1), (700, 3), (900, 300)]
)
def test_fm_index_finds_all_occurrences(size, alphabet):
    rng = np.random.default_rng(size)
    text = np.tile(rng.integers(1, alphabet + 1, size), 2).tolist()
    expected_suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert build_suffix_array(np.array([*text, 0])).tolist() == expected_suffix_array
    index = FmIndex(np.array(text, int), sample_gap=5)
    for length in (1, 2, 3, 9):
        for phrase in (text[-length:] or [0], rng.choice([0, *text], length).tolist()):
            n = np.array([len(phrase)])
            (low,), (high,) = index.search(np.array(phrase), n, n)
            expected = [
                k for k in range(len(text)) if text[k : k + len(phrase)] == phrase
            ]
            assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 130}])
def test_contamination_matches_reference_across_shard_and_block_sizes(spark, sizes):
    result_df = find_contamination(
        numbered(spark, DOCS, "spans"), benchmark(spark, BENCHMARK_ITEMS), **sizes
    )
    assert [
        (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            spans_to_tuples(row["spans"]),
            row["contaminated"],
        )
        for row in collect_in_input_order(result_df)
    ] == [reference_contamination(text) for _, text in DOCS]


def test_multi_block_benchmark_uses_single_pass_and_builds_index_once(
    spark, monkeypatch
):
    result_df = find_contamination(
        make_docs_df(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS), block_bytes=10
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

    blocks = list(
        decontamination._make_phrase_block_loader(
            benchmark(spark, BENCHMARK_ITEMS), 10, 10
        )()
    )
    calls = []
    monkeypatch.setattr(
        decontamination, "FmIndex", lambda text: calls.append(1) or FmIndex(text)
    )
    texts = [text or "" for _, text in DOCS]
    item_ids = decontamination._search_shard(pa.array(texts), blocks).field("item_ids")
    assert len(blocks) > 5 and len(calls) == 1
    assert item_ids.to_pylist() == [reference_contamination(text)[2] for text in texts]


def test_removes_contaminated_spans_and_drops_contaminated_docs(spark):
    docs_df = make_docs_df(
        spark, [(1, "é: Two; words! The rest"), (2, "two clean words"), (3, None)]
    )
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    cleaned_rows = remove_contaminated_spans(docs_df, benchmark_df).collect()
    assert [row.text for row in cleaned_rows] == [
        "é: \n! The rest",
        "two clean words",
        None,
    ]
    assert drop_contaminated(docs_df, benchmark_df).collect() == docs_df.collect()[1:]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_docs_df(spark, [(1, "ka"), (2, "")]), benchmark(spark, [])
        ).count()
        == 2
    )
