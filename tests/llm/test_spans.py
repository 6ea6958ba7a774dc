"""Tests for every span removal operator on text with many spans or invalid UTF-8."""

from __future__ import annotations

import zlib

import pytest

from pricewright.llm.decontamination import remove_contaminated_spans
from pricewright.llm.secret_scan import redact_secrets
from pricewright.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tests.llm.corpus import make_docs_df

# Dummy password for testing only.
PASSAGE = "password=not-a-real-one"


def apply_secret_redaction(docs):
    return redact_secrets(docs, marker="")


def apply_decontamination(docs):
    return remove_contaminated_spans(
        docs, make_docs_df(docs.sparkSession, [(1, PASSAGE)]).toDF("item_id", "text")
    )


def apply_passage_dedup(docs):
    combined_df = docs.union(make_docs_df(docs.sparkSession, [(0, PASSAGE)]))
    return remove_repeated_passages(
        combined_df, PassageDedupConfig(min_words=5, window_step=None)
    )


SPAN_REMOVERS = [
    (apply_secret_redaction, "\n"),
    (apply_decontamination, "\n\n"),
    (apply_passage_dedup, ""),
]


@pytest.mark.parametrize(("cut", "left_over"), SPAN_REMOVERS)
def test_removes_100k_spans_from_10mb_document(spark, cut, left_over):
    lines = [f"{'é' * 35}{n}\n" for n in range(100_001)]
    docs = make_docs_df(spark, [(1, f"{PASSAGE}\n".join(lines))])
    ((digest,),) = cut(docs).where("doc_id = 1").selectExpr("crc32(text)").collect()
    assert digest == zlib.crc32(left_over.join(lines).encode())


@pytest.mark.parametrize(("cut", "left_over"), SPAN_REMOVERS)
def test_invalid_utf8_bytes_are_replaced(spark, cut, left_over):
    # Deliberately invalid UTF-8.
    docs = spark.sql(
        f"SELECT 1L AS doc_id, string(X'8061FF0A') || '{PASSAGE}\\nend' AS text"
    )
    assert cut(docs).where("doc_id = 1").first().text == f"�a�\n{left_over}end"
