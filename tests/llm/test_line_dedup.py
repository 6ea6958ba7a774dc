"""Tests comparing line deduplication with a reference implementation, including a hot key."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pricewright.llm.line_dedup import drop_duplicate_lines, compute_keep_bitmaps
from tests.llm.corpus import (
    FOOTER,
    ascii_lower,
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
)


def key(line: str) -> str:
    return ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def reference_line_dedup(docs) -> list[tuple]:
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_key[key(line)].add(-math.inf if doc_id is None else doc_id)
    canonical_ids = {
        k: max(ids)
        for k, ids in doc_ids_by_key.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if canonical_ids.get(key(line), doc_id) == doc_id
        ]
        results.append(
            (text and "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def make_boundary_docs() -> list:
    """Build boundary cases for line length and document frequency, plus a line in 900 documents."""
    short_line = "é" * 39
    in_four_docs = "x" * 40
    in_five_docs = "é" * 40
    return [
        *((100 + n, f"{short_line}\n{in_five_docs}\n{in_five_docs}") for n in range(5)),
        *(
            (200 + n, f"{in_four_docs}\n{in_four_docs}\n{in_five_docs.upper()}")
            for n in range(4)
        ),
        *((1000 + n, f"{FOOTER}\nown {n}\n{FOOTER}") for n in range(900)),
        (300, "\n".join([FOOTER] * 130)),
    ]


def test_line_dedup_matches_reference(spark):
    docs = [*make_edge_case_docs(), *make_boundary_docs()]
    rows = collect_in_input_order(
        drop_duplicate_lines(numbered(spark, docs, "n_lines"))
    )
    assert [
        (row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    ] == reference_line_dedup(docs)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [FOOTER if n in (0, 63, 640) else "kept" for n in range(5000)]
    docs = make_docs_df(spark, [(1, "\n".join(lines)), (2, FOOTER), (3, "clean")])
    (bitmap,) = compute_keep_bitmaps(docs, min_docs=2).collect()
    assert bitmap.doc_key.doc_id == 1
    assert [tuple(word) for word in bitmap.keep] == [(0, 2**63 - 2), (10, -2)]


def test_empty_input_and_plan_has_no_python_udfs(spark, capsys: pytest.CaptureFixture):
    assert drop_duplicate_lines(make_docs_df(spark, [])).count() == 0
    drop_duplicate_lines(make_docs_df(spark, [(1, FOOTER)])).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(hash_high" in plan
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
