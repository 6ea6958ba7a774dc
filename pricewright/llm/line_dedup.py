"""Deduplicate lines shared by many documents, such as menus and footers, without Python UDFs.

Duplicates are identified from hashes alone and recorded in a compact bitmap per document, so the
text itself is never sorted or grouped by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    expr,
    first,
    flatten,
    floor,
    get,
    getbit,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricewright.llm.documents import (
    WHITESPACE,
    ascii_lower,
    bind_once,
    join_result_column,
    select_keyed_texts,
    text_or_empty,
    hash128_columns,
)
from pricewright.runtime import materialize

_HASH_COLUMNS = ("hash_high", "hash_low")
_WORD_BITS = 64
_HASH_RANGE_BITS = 16
_MIN_ROWS_PER_SALT = 256


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc_key`` and a ``keep`` bitmap for each document that has lines to drop.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_chars`` code points and occurs under ``min_docs`` or more document IDs,
    only the largest ID keeps it, with all of its occurrences. Documents with a null ID count as a
    single ID that sorts lowest.

    ``keep`` is a sparse bitmap that omits words with no dropped lines: a sorted array of ``(word,
    bits)``, where bit ``k`` is set if line ``64 * word + k`` is kept.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    is_duplicate = ~col("doc_key.doc_id").eqNullSafe(col("first_id"))
    dropped_lines = _with_first_doc_and_count(lines).where(
        is_duplicate & (col("n_docs") >= min_docs)
    )
    return (
        dropped_lines.groupBy(
            "doc_key", expr(f"int(line_no div {_WORD_BITS})").alias("word")
        )
        .agg(expr(f"~bit_or(shiftleft(1L, line_no % {_WORD_BITS}))").alias("bits"))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to the lines kept by ``bitmaps``, and add ``n_lines`` and ``n_dropped``.

    Every row is preserved, even if all its lines are dropped. A null or empty text counts as one
    line and is returned unchanged.
    """
    joined, keep_col = join_result_column(docs, bitmaps, "keep")
    lines = split(text_or_empty(), "\n")
    bitmap = col(keep_col)
    kept_lines = bind_once(
        lines, lambda all_lines: _filter_lines_by_bitmap(all_lines, bitmap)
    )
    n_dropped = aggregate(
        bitmap, lit(0), lambda acc, word: acc + bit_count(bitwise_not(word.bits))
    )
    output_columns = {
        "text": when(bitmap.isNull(), col("text")).otherwise(
            array_join(kept_lines, "\n")
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(n_dropped, lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(keep_col)


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Deduplicate lines by running :func:`compute_keep_bitmaps` and then :func:`apply_bitmaps`.

    Duplicate rows count as one document, and each gets the same result. Other columns are preserved
    unless an output column has the same name. Empty input yields empty output.
    """
    return apply_bitmaps(docs, compute_keep_bitmaps(docs, min_chars, min_docs))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        "doc_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return (
        lines.withColumn("line", btrim("line", lit(WHITESPACE)))
        .where(length("line") >= min_chars)
        .select(*hash128_columns(ascii_lower(col("line"))), "doc_key", "line_no")
    )


def _with_first_doc_and_count(lines: DataFrame) -> DataFrame:
    """Add each line key's largest document ID (``first_id``) and distinct ID count (``n_docs``).

    Unsalted keys need one pass over the sorted range partitions. Salted keys need a second
    aggregation, which shuffles one row per key and salt.
    """
    salted_key = [*_HASH_COLUMNS, "slice"]
    sort_columns = [col("doc_key.doc_id").desc(), col("line_no")]
    ordered_window = Window.partitionBy(*salted_key).orderBy(sort_columns[0])
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines_with_stats = (
        _salt_skewed_ranges(lines)
        .repartitionByRange(*salted_key)
        .sortWithinPartitions(*salted_key, *sort_columns)
        .withColumn("id_rank", dense_rank().over(ordered_window))
        .withColumn("first_id", first("doc_key.doc_id").over(unbounded_window))
        .withColumn("n_docs", F.max("id_rank").over(unbounded_window))
    )
    salted_lines = lines_with_stats.where(col("slice").isNotNull())
    key_window = Window.partitionBy(*_HASH_COLUMNS)
    key_stats = (
        salted_lines.select(*salted_key, "first_id", "n_docs")
        .distinct()
        .withColumn("first_id", F.max("first_id").over(key_window))
        .withColumn("n_docs", F.sum("n_docs").over(key_window))
    )
    salted_with_stats = salted_lines.drop("first_id", "n_docs").join(
        key_stats, salted_key
    )
    return lines_with_stats.where(col("slice").isNull()).unionByName(salted_with_stats)


def _salt_skewed_ranges(lines: DataFrame) -> DataFrame:
    """Add a salt column, ``slice``, that splits skewed hash ranges by document into normal-sized groups.

    The salt is null for other ranges. The broadcast table has at most 65,536 rows, one per range.
    """
    rows_per_salt = max(lines.count() >> _HASH_RANGE_BITS, _MIN_ROWS_PER_SALT)
    lines_with_range = lines.withColumn(
        "range", shiftright("hash_high", 64 - _HASH_RANGE_BITS)
    )
    skewed_ranges = (
        lines_with_range.groupBy("range")
        .agg(floor(count("*") / rows_per_salt).alias("n_slices"))
        .where(col("n_slices") > 1)
    )
    return lines_with_range.join(broadcast(skewed_ranges), "range", "left").select(
        *lines.columns, pmod(xxhash64("doc_key.doc_id"), col("n_slices")).alias("slice")
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    def get_end_offset(entry_idx: Column) -> Column:
        return coalesce((get(bitmap, entry_idx).word + 1) * _WORD_BITS, lit(0))

    def filter_segment(entry: Column, entry_idx: Column) -> Column:
        gap_start = get_end_offset(entry_idx - 1)
        word_start = entry.word * _WORD_BITS
        entry_lines = F.slice(lines, word_start + 1, _WORD_BITS)
        kept_lines = F.filter(entry_lines, lambda _, k: getbit(entry.bits, k) == 1)
        return concat(F.slice(lines, gap_start + 1, word_start - gap_start), kept_lines)

    trailing_lines = F.slice(lines, get_end_offset(size(bitmap) - 1) + 1, size(lines))
    return concat(flatten(transform(bitmap, filter_segment)), trailing_lines)
