"""Detect benchmark contamination in training text using an FM-index over each corpus shard.

Each task indexes the shards it reads and loads the benchmark, so the corpus is never shuffled and
frequent phrases do not cause skew. Each index is built once, and the benchmark is streamed through
it in blocks, so the benchmark can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from pricewright.llm.array_files import read_arrays, write_arrays
from pricewright.llm.documents import expand_struct, unique_column_name, text_or_empty
from pricewright.llm.fm_index import FmIndex
from pricewright.llm.hashing import factorize_hashes
from pricewright.llm.spans import (
    SPANS_TYPE,
    replace_spans,
    merge_spans,
    total_span_length,
)
from pricewright.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    group_values_by_text,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from pricewright.runtime import new_temp_path
from pricewright.sources.files import qualify_path

PhraseBlock = dict[str, np.ndarray | pa.Array]

_MATCH_RESULT_SCHEMA = f"n_words bigint, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
_BETWEEN_TEXTS, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to ``docs``.

    ``benchmark`` has the columns ``item_id`` and ``text``. The search phrases are its n-grams of
    ``window`` words, plus any shorter items in full. A word is a run of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. ``n_hit`` counts the words covered by any match,
    ``spans`` holds the merged matches as code point offsets, and ``item_ids`` holds the distinct
    matching ids, sorted as strings.

    Null and empty texts in either input have no words and never match. Items with a null id still
    match but are omitted from ``item_ids``. Each row is searched independently and in full, so ids
    may be null or duplicated. Other columns are passed through unless a result column has the same
    name. Either input may be empty.

    Each index covers about ``shard_bytes`` of whole texts, and a task holds about ``block_bytes``
    of the benchmark at a time. Neither affects the result, and the corpus is always scanned once.
    """
    load_blocks = _make_phrase_block_loader(benchmark, window, block_bytes)
    matches = map_texts(
        lambda shard: _search_shard(shard, load_blocks()),
        _MATCH_RESULT_SCHEMA,
        shard_bytes,
    )
    matches_col = unique_column_name(docs, "found")
    matches_df = docs.withColumn(matches_col, explode(array(matches)))
    return expand_struct(matches_df, _merge_match_spans(col(matches_col))).drop(
        matches_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag, unchanged."""
    df = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_contamination(df, benchmark, window)
        .where("NOT contaminated")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run :func:`find_contamination` and replace each matched span of ``text`` with a newline.

    Invalid UTF-8 bytes are first replaced with U+FFFD.
    """
    sanitized_df = docs.withColumn("text", make_valid_utf8("text"))
    matches_df = find_contamination(sanitized_df, benchmark, window)
    return matches_df.withColumn("text", replace_spans(col("text"), col("spans"), "\n"))


def _merge_match_spans(matches: Column) -> Column:
    return struct(
        matches.n_words.alias("n_words"),
        total_span_length(merge_spans(matches.word_spans)).alias("n_hit"),
        matches.item_ids.alias("item_ids"),
        merge_spans(matches.spans).alias("spans"),
        (size(matches.spans) > 0).alias("contaminated"),
    )


def _make_phrase_block_loader(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Callable[[], Iterable[PhraseBlock]]:
    """Return a function that tasks call to iterate over the benchmark's phrase blocks.

    A single block is broadcast. Multiple blocks are built by tasks and written to shared storage.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    if n_blocks == 1:
        block_bc = spark.sparkContext.broadcast(
            _build_phrase_block(items.toArrow(), window)
        )
        return lambda: [block_bc.value]

    blocks_dir = qualify_path(spark, new_temp_path(spark, "benchmark-phrases"))

    def write_block(block_items: pa.Table) -> pa.Table:
        uri = f"{blocks_dir}/block-{block_items['block_no'][0].as_py():06d}.arrow"
        write_arrays(uri, _build_phrase_block(block_items, window))
        return pa.table({"uri": [uri]})

    bucketed_df = items.withColumn(
        "block_no", pmod(xxhash64("item_id", "text"), n_blocks)
    )
    uris_df = bucketed_df.groupBy("block_no").applyInArrow(write_block, "uri string")
    uris = [row.uri for row in uris_df.collect()]
    return lambda: map(read_arrays, uris)


def _build_phrase_block(items: pa.Table, window: int) -> PhraseBlock:
    """Encode ``items`` as word ids, and record each phrase's end offset, length and item index."""
    words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    unique_indices, word_ids = factorize_hashes(words.hashes)
    lengths = np.minimum(words.counts, window)
    n_phrases = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return {
        "vocabulary": words.hashes[unique_indices],
        "word_nos": word_ids,
        "ends": concat_ranges(words.bounds[:-1] + lengths, n_phrases),
        "lengths": np.repeat(lengths, n_phrases),
        "item_nos": np.repeat(np.arange(len(items)), n_phrases),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(texts: pa.Array, blocks: Iterable[PhraseBlock]) -> pa.StructArray:
    """Index ``texts`` and search all blocks, keeping the longest match starting at each word."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    unique_indices, word_ids = factorize_hashes(words.hashes)
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _BETWEEN_TEXTS))
    vocabulary = words.hashes[unique_indices]
    text_starts = words.bounds + np.arange(len(texts) + 1)
    max_lengths = np.zeros(len(word_ids), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in blocks:
        (first_row, n_rows, length), items_by_match = _find_phrase_matches(
            index, vocabulary, block
        )
        positions = index.locate(concat_ranges(first_row, n_rows))
        match_indices = np.repeat(np.arange(len(n_rows)), n_rows)
        text_indices = np.searchsorted(text_starts, positions, "right") - 1
        np.maximum.at(max_lengths, positions - text_indices, length[match_indices])
        for pair_key in np.unique(match_indices * len(texts) + text_indices).tolist():
            match_idx, text_idx = divmod(pair_key, len(texts))
            item_ids[text_idx] |= items_by_match[match_idx]

    match_starts = np.flatnonzero(max_lengths)
    match_ends, text_indices = match_starts + max_lengths[match_starts], words.text_of(
        match_starts
    )
    text_offsets = words.bounds[text_indices]

    def group_spans(starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        return group_values_by_text(
            text_indices, make_struct_array(start=starts, end=ends), len(texts)
        )

    return make_struct_array(
        n_words=words.counts,
        word_spans=group_spans(match_starts - text_offsets, match_ends - text_offsets),
        spans=group_spans(*words.spans(match_starts, match_ends)),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    )


def _find_phrase_matches(
    index: FmIndex, vocabulary: np.ndarray, block: PhraseBlock
) -> tuple[np.ndarray, list[set]]:
    """Return each distinct matching phrase's first index row, row count, length and item ids.

    Matches are deduplicated, so a phrase shared by several items is located only once. Phrases
    containing a word that is not in the shard's ``vocabulary`` are skipped.
    """
    hashes, word_ids, ends, lengths, item_indices = (
        np.asarray(block[name])
        for name in ("vocabulary", "word_nos", "ends", "lengths", "item_nos")
    )
    left, right = (vocabulary.searchsorted(hashes, side) for side in ("left", "right"))
    symbols = np.where(right > left, left + _FIRST_WORD, 0)[word_ids]
    unknown_cumsum = lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(unknown_cumsum[ends] == unknown_cumsum[ends - lengths])
    low, high = index.search(symbols, ends[candidates], lengths[candidates])

    all_matches = np.stack([low, high - low, lengths[candidates]])[:, low < high]
    matches, match_indices = np.unique(all_matches, axis=1, return_inverse=True)
    matched_item_ids = block["item_ids"].take(item_indices[candidates[low < high]])
    items_by_match = [set() for _ in range(matches.shape[1])]
    for match_idx, item_id in zip(
        match_indices.ravel().tolist(), matched_item_ids.to_pylist()
    ):
        items_by_match[match_idx].add(item_id)
    return matches, items_by_match
