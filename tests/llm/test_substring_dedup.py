"""Passage deduplication: comparison with a reference implementation, and mid-line duplicates."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from pricewright.llm import substring_dedup
from pricewright.llm.documents import select_keyed_texts
from pricewright.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from pricewright.streaming.landing import setting
from tests.llm.corpus import (
    FOOTER,
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
    spans_to_tuples,
    generate_text,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def reference_spans(texts: list[str | None]) -> list[list[tuple[int, int]]]:
    seen, results = set(), []
    for text in texts:
        spans, prev_is_duplicate = [], False
        for line in re.finditer(r"[^\n]*\n?", text or ""):
            if words := tuple(WORD.findall(line[0].lower())):
                if words in seen:
                    spans.append(
                        (
                            spans.pop()[0] if prev_is_duplicate else line.start(),
                            line.end(),
                        )
                    )
                prev_is_duplicate = words in seen
                seen.add(words)
        results.append(spans)
    return results


def test_removes_duplicate_lines_in_rank_order(spark):
    config = PassageDedupConfig(min_words=1, window_step=None)
    docs = make_edge_case_docs()
    docs_df = numbered(spark, docs, "removed_chars")
    rows = collect_in_input_order(
        remove_repeated_passages(docs_df, config, rank=-col("place"))
    )
    expected = reference_spans([text for _, text in reversed(docs)])[::-1]
    assert [spans_to_tuples(row["removed_spans"]) for row in rows] == expected
    for (_, text), row, spans in zip(docs, rows, expected):
        assert row["text"] == without(text, spans)
        assert row["removed_chars"] == len(text or "") - len(row["text"] or "")


def test_detects_50_word_duplicates_at_any_offset_and_ignores_those_under_40(spark):
    def embed_passage(seed: int, passage: str) -> str:
        return f"{generate_text(seed, seed % 30)} x{seed} {passage} y{seed} {generate_text(-seed - 0.5, seed % 7)}"

    long_passages, short_passages = (
        [generate_text(2000 + n + size, size) for n in range(0, 900, 30)]
        for size in (50, 39)
    )
    docs = [
        (n, embed_passage(n, passage))
        for n, passage in enumerate((long_passages + short_passages) * 3, 100)
    ]
    result_df = remove_repeated_passages(
        numbered(spark, [*docs, *make_edge_case_docs()])
    )
    rows = collect_in_input_order(result_df)
    for index, ((_, text), row) in enumerate(zip(docs, rows)):
        removed = [
            text[start:end] for start, end in spans_to_tuples(row["removed_spans"])
        ]
        if index >= 60 and index % 60 < 30:
            assert len(removed) == 1 and removed[0] in long_passages[index % 60]
            assert len(removed[0].split()) >= 40
        else:
            assert not removed and row["text"] == text

    changed = {
        row["doc_id"]: row["text"] for row in rows[len(docs) :] if row["removed_chars"]
    }
    assert changed.keys() == {7, 11, 2**62}
    assert changed[11] == changed[2**62] == "" and changed[7].startswith("la " * 40)


@pytest.mark.parametrize(
    "rules", [PassageDedupConfig(), PassageDedupConfig(min_words=1, window_step=None)]
)
@pytest.mark.parametrize("rank", [None, "IF(doc_id % 3 = 0, double('NaN'), -doc_id)"])
def test_result_is_independent_of_arrow_batch_size(spark, rules, rank):
    docs_df = numbered(spark, make_edge_case_docs() * 4)

    def run_dedup() -> list[dict]:
        return collect_in_input_order(
            remove_repeated_passages(docs_df, rules, rank and expr(rank))
        )

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        small_batch_result = run_dedup()
    assert small_batch_result == run_dedup()


def test_line_in_every_document_emits_only_two_unresolved_units_per_task(spark):
    docs = select_keyed_texts(
        make_docs_df(spark, [(n, FOOTER) for n in range(60, 0, -1)] * 2)
    ).toArrow()
    units = substring_dedup._extract_units(
        iter(docs.to_batches(1)), PassageDedupConfig()
    )
    emitted = pa.Table.from_batches(
        substring_dedup._mark_duplicates_across_slices(units)
    ).to_pylist()
    assert [
        unit["doc_key"]["doc_id"] for unit in emitted if not unit["is_settled"]
    ] == [60, 1]
    assert [unit["doc_key"]["doc_id"] for unit in emitted if unit["is_settled"]] == [
        *range(2, 61)
    ]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    texts = [
        "one two\nthree\n\nfour\n",
        "five\r\n \r\nOne, two three!\n\none two",
        "four",
    ]
    config = PassageDedupConfig("paragraph", min_words=2, window_step=None)
    rows = remove_repeated_passages(
        make_docs_df(spark, enumerate(texts)), config
    ).collect()
    assert [row.text for row in sorted(rows)] == [
        texts[0],
        "five\r\n \r\n\none two",
        "four",
    ]


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="chapter"):
        PassageDedupConfig("chapter")
