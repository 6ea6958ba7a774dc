"""Passage-level deduplication based on line or paragraph hashes.

Line hashes miss passages embedded in the middle of a line, so word windows are hashed as additional
units. Window selection is content-defined, so all copies of a passage yield the same windows (Groot
Koerkamp and Pibiri, 2024, "The mod-minimizer: a simple and efficient sampling algorithm for long
k-mers").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    first,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricewright.llm.documents import doc_key, join_result_column, text_or_empty
from pricewright.llm.hashing import factorize_hashes, is_run_start
from pricewright.llm.spans import SPANS_TYPE, replace_spans, total_span_length
from pricewright.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, slice_by_bytes

# Two odd multipliers, one for each half of a 128-bit digest.
_DIGEST_BASES = {"digest_high": 0x9E3779B97F4A7C15, "digest_low": 0xC2B2AE3D27D4EB4F}
_POSITION_COLUMNS = ("first_word", "end_word", "start", "end")
_SLICE_BYTES = 2 << 20
_MIN_PHRASE_WORDS = 4
# Per-task limits: the size of the Bloom filter of seen digests, and of the candidate buffer.
_SEEN_FILTER_BITS = 1 << 27
_MAX_BUFFERED_UNITS = 250_000


@dataclass(frozen=True)
class PassageDedupConfig:
    """Comparison unit and minimum match length for passage deduplication.

    ``unit`` is ``line`` or ``paragraph``. Duplicates shorter than ``min_words`` consecutive words
    are kept, which preserves headings and common phrases. Windows are also ``min_words`` long, and
    one starts at least every ``window_step`` words. If that is None, only whole units are compared.

    A duplicate of ``min_words + window_step - 1`` words (50 by default) is therefore detected at
    any position. Where it starts or ends inside a unit, fewer than ``window_step`` of its words
    remain.
    """

    unit: str = "line"
    min_words: int = 40
    window_step: int | None = 11

    def __post_init__(self) -> None:
        if self.unit not in ("line", "paragraph"):
            raise ValueError(f"unit must be line or paragraph, not {self.unit!r}")


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from ``docs`` and add ``removed_spans`` and ``removed_chars``.

    Units are compared by their lowercased words, ignoring ASCII punctuation and whitespace. The
    first occurrence is kept, ordered by ``rank`` (if given), then id, then position in the text,
    all ascending with nulls last. Span offsets refer to the original text.

    No rows are dropped, and null or empty texts are returned unchanged. Duplicate rows count as one
    document and are not deduplicated against each other. Other columns pass through unless an
    output column has the same name, and empty input produces empty output. Invalid UTF-8 bytes are
    first replaced with U+FFFD.
    """
    docs, key = docs.withColumn("text", make_valid_utf8("text")), doc_key()
    if rank is not None:
        fields = (key[name].alias(name) for name in ("lacks_id", "doc_id", "text_hash"))
        key = struct(rank.isNull().alias("lacks_rank"), rank.alias("rank"), *fields)
    texts = docs.select(key.alias("doc_key"), text_or_empty().alias("text"))
    passages = _merge_into_passages(
        _find_duplicate_units(texts, config), config.min_words
    )
    joined, spans_col = join_result_column(docs, passages, "spans", key)
    spans = coalesce(col(spans_col), array().cast(SPANS_TYPE))
    output_columns = {
        "text": replace_spans(col("text"), spans),
        "removed_spans": spans,
        "removed_chars": total_span_length(spans),
    }
    return joined.withColumns(output_columns).drop(spans_col)


def _find_duplicate_units(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return all units except the first occurrence of each digest.

    Each task flags its local duplicates as ``is_settled``, and these are salted by document to
    avoid skew. As in a partial aggregation, a unit that occurs in every document then sends only
    about two rows per task to the same window partition.
    """
    schema = texts.schema[:1].add("is_settled", "boolean")
    for name in (*_DIGEST_BASES, *_POSITION_COLUMNS):
        schema.add(name, "long")
    units = texts.mapInArrow(
        lambda batches: _mark_duplicates_across_slices(_extract_units(batches, config)),
        schema,
    )
    units = units.withColumn("salt", when(col("is_settled"), xxhash64("doc_key")))
    position = struct("doc_key", "first_word")
    digest_window = Window.partitionBy(*_DIGEST_BASES, "salt").orderBy(
        "doc_key", "first_word"
    )
    first_position = first(position).over(
        digest_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = col("is_settled") | (position != first_position)
    return units.select(
        "doc_key", *_POSITION_COLUMNS, is_duplicate.alias("is_later")
    ).where("is_later")


def _merge_into_passages(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's contiguous duplicates into ``spans`` of at least ``min_words``."""
    doc_window = Window.partitionBy("doc_key").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("follows_gap", col("first_word") > prev_max_end)
        .withColumn("passage_no", count_if("follows_gap").over(doc_window))
        .groupBy("doc_key", "passage_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("end_word") - F.min("first_word")).alias("n_words"),
        )
        .where(col("n_words") >= min_words)
        .groupBy("doc_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _extract_units(
    batches: Iterator[pa.RecordBatch], config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            docs = _sort_by_rank(batch[row_slice])
            docs = docs.filter(_is_group_start(docs["doc_key"].flatten()))
            words = TokenizedTexts.of(pc.utf8_lower(docs["text"]), ALPHANUMERIC_TABLE)
            columns = _hash_units(words, config)
            yield pa.record_batch(
                {"doc_key": docs["doc_key"].take(columns.pop("text")), **columns}
            )


def _mark_duplicates_across_slices(
    unit_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer unflagged units probably seen in an earlier slice, and flag duplicates among them.

    A Bloom filter false positive only delays a unit.
    """
    seen = np.zeros(_SEEN_FILTER_BITS // 8, np.uint8)
    buffered = []
    for units in unit_batches:
        byte_idx, bit_idx = np.divmod(
            units["digest_high"].to_numpy() % _SEEN_FILTER_BITS, 8
        )
        mask = (1 << bit_idx).astype(np.uint8)
        is_candidate = (seen[byte_idx] & mask > 0) & ~units["is_settled"].to_numpy(
            zero_copy_only=False
        )
        np.bitwise_or.at(seen, byte_idx, mask)
        yield units.filter(~is_candidate)
        buffered.append(units.filter(is_candidate))
        if sum(map(len, buffered)) >= _MAX_BUFFERED_UNITS:
            yield _mark_local_duplicates(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _mark_local_duplicates(pa.concat_batches(buffered))


def _mark_local_duplicates(units: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one unit per digest and document, and flag all but the first of each digest."""
    units = _sort_by_rank(units)
    doc_idx = np.cumsum(_is_group_start(units["doc_key"].flatten()))
    order = np.lexsort([units[name].to_numpy() for name in _DIGEST_BASES])
    units, doc_idx = units.take(order), doc_idx[order]
    is_first = _is_group_start([units[name] for name in _DIGEST_BASES])
    marked = units.set_column(
        units.column_names.index("is_settled"), "is_settled", ~is_first
    )
    return marked.filter(is_first | is_run_start(doc_idx))


def _sort_by_rank(batch: pa.RecordBatch) -> pa.RecordBatch:
    sort_keys = [(field.name, "ascending") for field in batch["doc_key"].type]
    return batch.take(pc.sort_indices(batch["doc_key"], sort_keys))


def _is_group_start(columns: list[pa.Array]) -> np.ndarray:
    """Return whether each row differs from the previous row. Nulls compare equal, as do NaNs."""
    codes = (
        pc.dictionary_encode(column, null_encoding="encode").indices
        for column in columns
    )
    return np.any(
        [is_run_start(column_codes.to_numpy()) for column_codes in codes], axis=0
    )


def _hash_units(
    words: TokenizedTexts, config: PassageDedupConfig
) -> dict[str, np.ndarray]:
    """Compute each unit's digest, position and duplicate flag. Texts must be sorted by rank."""
    units = np.hstack(
        [_unit_boundaries(words, config.unit), _select_windows(words, config)]
    )
    start, end, *byte_bounds = units[:, np.argsort(units[0], kind="stable")]
    digests = {
        name: _polynomial_hashes(words, base, start, end)
        for name, base in _DIGEST_BASES.items()
    }
    high, low = digests.values()
    first_idx = np.take(*factorize_hashes(high.view(np.uint64)))
    is_duplicate = (low == low[first_idx]) & (start > start[first_idx])
    # In periodic text a window may overlap its own first occurrence, which must remain intact.
    keep_mask = ~is_duplicate | (start >= end[first_idx])
    text_idx = words.text_of(start)
    word_offset = words.bounds[text_idx]
    positions = (
        start - word_offset,
        end - word_offset,
        *words.offsets_in_texts(text_idx, byte_bounds),
    )
    columns = {
        "text": text_idx,
        "is_settled": is_duplicate,
        **digests,
        **dict(zip(_POSITION_COLUMNS, positions)),
    }
    return {name: column[keep_mask] for name, column in columns.items()}


def _unit_boundaries(words: TokenizedTexts, unit: str) -> np.ndarray:
    """Return each unit's start and end word and byte offsets, including its trailing newline."""
    byte_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    word_bounds = np.searchsorted(words.starts, byte_bounds)
    first_line = last_line = np.flatnonzero(np.diff(word_bounds))
    if unit == "paragraph":
        # A paragraph ends at a line with no words or at the end of a text.
        position = first_line + words.text_of(word_bounds[first_line])
        is_break = np.diff(position, prepend=-2, append=-2) != 1
        first_line = first_line[is_break[:-1]]
        last_line = last_line[is_break[1:]]
    first_word = word_bounds[first_line]
    end_byte = np.minimum(
        byte_bounds[last_line + 1], words.text_starts[words.text_of(first_word) + 1] - 1
    )
    return np.stack(
        [first_word, word_bounds[last_line + 1], byte_bounds[first_line], end_byte]
    )


def _select_windows(words: TokenizedTexts, config: PassageDedupConfig) -> np.ndarray:
    """Sample one window from every run of ``window_step`` windows using a mod-minimizer.

    The window is selected by the position of the run's lowest-hash n-gram, modulo the step.
    Consecutive runs usually select the same window, so the density is only slightly above one
    window per step. The output has the same format as :func:`_unit_boundaries`.
    """
    length = config.min_words
    step = config.window_step
    if step is None or len(words.starts) < length + step - 1:
        return np.empty((4, 0), np.int64)
    ngram_size = min(_MIN_PHRASE_WORDS + (length - _MIN_PHRASE_WORDS) % step, length)
    positions = np.arange(len(words.starts) - ngram_size + 1)
    digests = _polynomial_hashes(
        words, _DIGEST_BASES["digest_high"], positions, positions + ngram_size
    )
    minimizer_offsets = sliding_window_view(digests, length + step - ngram_size).argmin(
        axis=1
    )
    run_starts = positions[: len(minimizer_offsets)]
    text_ends = np.repeat(words.bounds[1:], words.counts)[run_starts]
    selected = (run_starts + minimizer_offsets % step)[
        run_starts + step - 1 + length <= text_ends
    ]
    start = selected[is_run_start(selected)]
    return np.stack(
        [start, start + length, words.starts[start], words.ends[start + length - 1]]
    )


def _polynomial_hashes(
    words: TokenizedTexts, base: int, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each word range as the difference of two prefix sums."""
    powers, inverse_powers = (
        np.full(len(words.starts), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes * powers))
    return ((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]).view(
        np.int64
    )
