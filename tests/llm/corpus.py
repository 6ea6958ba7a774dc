"""Small test corpora and reference helpers. All texts and IDs are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ter", "sun", "é", "ö", "ra", "vin", "po", "da", "ul")
FOOTER = "All about this site can be read on its first page, Éa."
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "result",
    "keep",
    "passes",
    "copy_no",
    "salt",
    "row",
    "group",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


@cache
def make_edge_case_docs() -> tuple[Doc, ...]:
    """Build documents that cover edge cases.

    Includes null, empty, short, very long and duplicate texts, null and duplicate IDs, and
    duplicate rows.
    """
    base_docs = [
        (n, f"{generate_text(n, 30)}.\n{generate_text(n + 50, 45)}\n{FOOTER}")
        for n in range(10, 24)
    ]
    long_text = "\n".join(
        FOOTER if n % 70 == 3 else generate_text(n + 999, 100) for n in range(400)
    )
    return (
        *base_docs,
        base_docs[0],
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "Word"),
        (5, "two WORDS"),
        (6, "İstanbul ÉCOLE école joined 😀😀 \x00 end\r\n"),
        (7, "la " * 200),
        (-8, base_docs[1][1]),
        (2**62, base_docs[2][1].upper()),
        (30, long_text),
        (31, generate_text(31, 60)),
        (31, f"{generate_text(32, 60)}\n  {FOOTER.replace('All', 'ALL')}\t"),
        (None, f"{FOOTER}\n{generate_text(33, 60)}"),
        (None, None),
    )


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], **extra_cols: Sequence
) -> DataFrame:
    """Create a DataFrame from ``docs`` and ``extra_cols``, coalesced to two partitions."""
    rows = list(docs)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_cols})
    ).coalesce(2)


def numbered(
    spark: SparkSession, docs: Sequence[Doc], *replaced_cols: str
) -> DataFrame:
    """Create a DataFrame of ``docs`` with the row index in ``place`` and all conflicting columns."""
    return make_docs_df(
        spark,
        docs,
        **dict.fromkeys(
            ("place", *CONFLICTING_COLUMNS, *replaced_cols), range(len(docs))
        ),
    )


def collect_in_input_order(result_df: DataFrame) -> list[dict]:
    """Collect a result derived from :func:`numbered` documents, in input order.

    Asserts that column names are unique and the conflicting columns are unchanged.
    """
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().sort_by("place").to_pylist()
    assert all(
        row[name] == row["place"] for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def spans_to_tuples(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]
