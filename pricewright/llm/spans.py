"""Helpers for arrays of half-open ``(start, end)`` spans, as zero-based code point offsets."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from pricewright.llm.documents import bind_once

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans into sorted, disjoint spans. Adjacent spans are not merged.

    Starts and ends are sorted separately, and a new span begins wherever a start is at or after
    the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def starts_new_span(k: Column) -> Column:
            return coalesce(get(starts, k) >= get(ends, k - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, k: starts_new_span(k)),
            F.filter(ends, lambda _, k: starts_new_span(k + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return bind_once(sorted_bounds, merge_sorted_bounds)


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must be disjoint."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the sorted, disjoint ``spans`` in ``text`` with ``replacement``.

    Spark's ``substring`` rescans the text from the start for every span, so texts with spans are
    processed in a single pass in a Python UDF. In those texts, invalid UTF-8 bytes become U+FFFD.
    """

    def replace_in_text(raw: bytes | None, row_spans: pa.ListScalar) -> str | None:
        if raw is None:
            return None
        starts, ends = (
            row_spans.values.field(name).to_pylist() for name in ("start", "end")
        )
        decoded = raw.decode(errors="replace")
        return replacement.join(
            decoded[start:end] for start, end in zip([0, *ends], [*starts, None])
        )

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), span_lists), pa.string()
        )

    has_spans = size(spans) > 0
    replaced = arrow_udf(replace_in_batch, "string")(
        when(has_spans, text.cast("binary")), spans
    )
    return when(has_spans, replaced).otherwise(text)
