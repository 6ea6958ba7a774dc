"""Helpers for keying documents and adding result columns while preserving the other columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_key() -> Column:
    """Return a non-null composite key for a document. Keys sort by id, with null ids last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_key``, ``text`` and ``extra_cols``, to avoid column name collisions."""
    return docs.select(
        doc_key().alias("doc_key"), text_or_empty().alias("text"), *extra_cols
    )


def hash128_columns(value: Column) -> list[Column]:
    """Return a 128-bit hash as ``hash_high`` and ``hash_low``; 64 bits collide at 10^10 values."""
    return [
        xxhash64(value).alias("hash_high"),
        xxhash64(lit(1), value).alias("hash_low"),
    ]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per array element."""
    return transform(array(value), func)[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` to ``docs`` as a top-level column.

    The struct is passed through ``explode`` so that a downstream filter does not re-evaluate it.
    """
    temp_col = unique_column_name(docs, "result")
    df = docs.withColumn(temp_col, explode(array(result)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_result_column(
    docs: DataFrame, results: DataFrame, column: str, join_key: Column | None = None
) -> tuple[DataFrame, str]:
    """Left-join ``column`` from ``results`` onto ``docs`` by ``doc_key``.

    Returns the joined DataFrame and the name of the new column, which is null for unmatched
    documents. ``join_key`` overrides :func:`doc_key` as the key for ``docs``.
    """
    key_col = unique_column_name(docs, "doc_key")
    result_col = unique_column_name(docs, column)
    keyed_df = docs.withColumn(key_col, doc_key() if join_key is None else join_key)
    renamed_df = results.select("doc_key", column).toDF(key_col, result_col)
    return keyed_df.join(renamed_df, key_col, "left").drop(key_col), result_col
