"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-sequence (EOS) token
appended. Beginning-of-sequence (BOS) markers pad the context of a text's first tokens.

The model is a vocabulary and one hash table per order. An n-gram's entry holds its count (below the
highest order, the continuation count: the number of distinct preceding words) and its context
statistics: the sum of its extensions' counts, and how many have a count of 1, 2 and 3+. All are
additive, so each order needs one aggregation and no join. Interpolation happens at scoring time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit

from pricewright.llm.array_files import resolve_filesystem
from pricewright.llm.documents import text_or_empty
from pricewright.llm.hash_tables import (
    BatchIterator,
    ArrayBlock,
    BlockDataset,
    ShardedHashTable,
    downcast_unsigned,
)
from pricewright.llm.hashing import hash_columns
from pricewright.llm.ngram_counts import (
    COUNT_SCHEMA,
    NgramCounts,
    ShuffleRoute,
    NgramTableStats,
    collect_table_stats,
    aggregate_and_write_shards,
)
from pricewright.llm.words import (
    NON_WHITESPACE_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
)
from pricewright.runtime import SizeThreshold, new_temp_path
from pricewright.sources.files import list_folder, qualify_path

# Maximum model bytes that a task may memory-map. Above this, keys are shuffled to their shards.
MAX_MMAP_BYTES = SizeThreshold("spark.pricewright.mappedModelBytes", 16 << 30)
# A memory-mapped lookup visits every shard for each block, so the shard count is capped too.
_MAX_MMAP_SHARDS = 2048
# Vocabulary shards are sized from the distinct words in a 1-in-N sample of the hash space.
_WORD_SAMPLING_FACTOR = 256

# Word ids. Id 0 is reserved for out-of-vocabulary words.
_START, _FIRST_WORD = 1, 2
_EOS_HASH = 0
_BLOCK_BYTES = 4 << 20
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a stored model. In each list, index 0 is the vocabulary and index n is order n.

    ``suffix`` is appended to the table names to make them unique across models.
    """

    folder: str
    n_shards: list[int]
    totals: list[NgramTableStats]
    suffix: str

    @property
    def order(self) -> int:
        return len(self.n_shards) - 1

    def discounts(self, order: int) -> np.ndarray:
        """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+ at the given order."""
        stats = self.totals[order]
        n = np.array([stats.n_1, stats.n_2, stats.n_3, stats.n_4], float)
        if n[:3].all():
            count = np.arange(1, 4)
            estimates = count - (count + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            if (estimates > 0).all():
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    shard_rows: int = 1_500_000,
    fan_out: int = 256,
) -> LanguageModel:
    """Count all n-grams in ``docs`` and write the model to a new or empty ``folder``.

    Only ``text`` is read. A null or empty text contributes just an EOS token, and rows are not
    deduplicated. Empty input produces a model with only the unknown word. Each task holds about
    ``shard_rows`` n-grams at a time and shuffles them to at most ``fan_out`` other tasks.
    Neither setting affects scores.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, not {fan_out}")
    spark = docs.sparkSession
    folder = folder or new_temp_path(spark, "language-model")
    if list_folder(spark, folder):
        raise ValueError(f"{folder} is not empty")
    folder, suffix = qualify_path(spark, folder), f"-{uuid.uuid4().hex}"
    tokens = _build_token_blocks(docs.select(lit(None).alias("doc_id"), "text"), order)

    def build_route(n: int, n_rows: int, min_shards: int = 1) -> ShuffleRoute:
        n_shards = max(math.ceil(n_rows / shard_rows), min_shards)
        return ShuffleRoute.to(_table(folder, suffix, n, n_shards), shard_rows, fan_out)

    min_shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), fan_out)
    vocab_route = build_route(0, _estimate_vocabulary_size(tokens), min_shards)
    vocabulary = vocab_route.table
    vocab_stats = _write_vocabulary(tokens, vocab_route)
    encoded_tokens = _with_word_ids(
        tokens, vocabulary, _can_mmap(spark, vocabulary, vocab_stats.n_bytes)
    )
    routes = {n: build_route(n, vocab_stats.total) for n in range(1, order + 1)}
    ngram_stats = _count_ngrams(encoded_tokens, routes)

    n_shards = [
        vocabulary.n_shards,
        *(route.table.n_shards for route in routes.values()),
    ]
    model = LanguageModel(
        folder, n_shards, [vocab_stats, *(ngram_stats[n] for n in routes)], suffix
    )
    file_system, path = resolve_filesystem(folder)
    with file_system.open_output_stream(f"{path}/model.json") as sink:
        sink.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that a completed :func:`train_language_model` run wrote to ``folder``."""
    folder = qualify_path(spark, folder)
    file_system, path = resolve_filesystem(folder)
    with file_system.open_input_stream(f"{path}/model.json") as source:
        metadata = json.loads(source.read())
    table_stats = [NgramTableStats(**stats) for stats in metadata["totals"]]
    return LanguageModel(
        folder, metadata["n_shards"], table_stats, metadata.get("suffix", "")
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as ``score``.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (the score under a unigram model with add-0.5 smoothing), ``score`` and ``perplexity``.
    A null or empty text is scored as a single EOS token. Ids may be null or duplicated, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    tables = [
        _table(model.folder, model.suffix, *entry)
        for entry in enumerate(model.n_shards)
    ]
    cumulative_bytes = accumulate(stats.n_bytes for stats in model.totals)
    use_mmap = [
        _can_mmap(docs.sparkSession, *table_and_size)
        for table_and_size in zip(tables, cumulative_bytes)
    ]
    blocks = _with_word_ids(
        _build_token_blocks(docs, model.order), tables[0], use_mmap[0]
    )
    for order in range(1, model.order + 1):
        key_fn = partial(_ngram_keys, order)
        update_fn = partial(_interpolate, model, order)
        blocks = blocks.look_up(tables[order], key_fn, update_fn, use_mmap[order])
    scores_df = blocks.to_rows(
        lambda partition: (
            _compute_document_scores(model.totals[0], block) for block in partition
        ),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _table(folder: str, suffix: str, order: int, n_shards: int) -> ShardedHashTable:
    if order == 0:
        return ShardedHashTable(f"{folder}/vocabulary{suffix}", n_shards, "uint64")
    return ShardedHashTable(f"{folder}/{order}-grams{suffix}", n_shards, "uint32")


def _can_mmap(spark: SparkSession, table: ShardedHashTable, n_bytes: int) -> bool:
    return table.n_shards <= _MAX_MMAP_SHARDS and n_bytes <= MAX_MMAP_BYTES.of(spark)


def _build_token_blocks(docs: DataFrame, order: int) -> BlockDataset:
    """Tokenize into blocks of whole texts, each as ``order - 1`` BOS markers, its words and EOS."""

    def tokenize_batches(batches: BatchIterator) -> Iterator[ArrayBlock]:
        for batch in filter(len, batches):
            for row_slice in slice_by_bytes(batch["text"], _BLOCK_BYTES):
                words = TokenizedTexts.of(
                    batch["text"][row_slice], NON_WHITESPACE_TABLE
                )
                offsets = lengths_to_offsets(words.counts + order)
                first_token = offsets[:-1] + order - 1
                hashes = np.full(offsets[-1], _EOS_HASH, np.uint64)
                hashes[concat_ranges(first_token, words.counts)] = words.hashes
                is_token = np.ones(offsets[-1], bool)
                is_token[offsets[:-1, None] + np.arange(order - 1)] = False
                yield {
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "n_tokens": words.counts + 1,
                    "is_token": is_token,
                    "words": hashes,
                }

    return BlockDataset(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        tokenize_batches,
    )


def _estimate_vocabulary_size(tokens: BlockDataset) -> int:
    """Estimate the number of distinct words in the corpus from a sample of their hashes."""

    def sample_hashes(blocks: Iterator[ArrayBlock]) -> BatchIterator:
        for block in blocks:
            hashes = block["words"][block["words"] % _WORD_SAMPLING_FACTOR == 1]
            yield pa.record_batch({"word": np.unique(hashes).view(np.int64)})

    estimate_df = tokens.to_rows(sample_hashes, "word long").agg(
        approx_count_distinct("word")
    )
    return estimate_df.first()[0] * _WORD_SAMPLING_FACTOR


def _write_vocabulary(tokens: BlockDataset, route: ShuffleRoute) -> NgramTableStats:
    """Write each word's id and count. Within a shard, more frequent words get lower ids."""

    def assign_word_ids(shard: int, unigrams: NgramCounts) -> list[np.ndarray]:
        rank = np.argsort(np.argsort(unigrams.sums[0], kind="stable")[::-1])
        return [
            downcast_unsigned(rank * route.table.n_shards + shard + _FIRST_WORD),
            unigrams.sums[0],
        ]

    def emit_word_counts(blocks: Iterator[ArrayBlock]) -> BatchIterator:
        return route.send(
            NgramCounts.summed([_ngram_occurrences(1, block)]) for block in blocks
        )

    counts_df = aggregate_and_write_shards(
        tokens.to_rows(emit_word_counts, COUNT_SCHEMA), route, 1, 1, assign_word_ids
    )
    return collect_table_stats(counts_df)[1]


def _with_word_ids(
    tokens: BlockDataset, vocabulary: ShardedHashTable, use_mmap: bool
) -> BlockDataset:
    def encode_block(block: ArrayBlock, entries: np.ndarray) -> ArrayBlock:
        word_ids, counts = entries
        words = downcast_unsigned(np.where(block["is_token"], word_ids, _START))
        return block | {
            "words": words,
            "word_counts": downcast_unsigned(counts[block["is_token"]]),
        }

    return tokens.look_up(vocabulary, partial(_ngram_keys, 1), encode_block, use_mmap)


def _count_ngrams(
    tokens: BlockDataset, routes: dict[int, ShuffleRoute]
) -> dict[int, NgramTableStats]:
    """Count n-grams in one job with a stage per order, each feeding the next lower order."""
    max_order = max(routes)

    def emit_ngrams(blocks: Iterator[ArrayBlock]) -> BatchIterator:
        return routes[max_order].send(
            _ngram_occurrences(max_order, block) for block in blocks
        )

    def emit_lower_order(ngrams: NgramCounts) -> BatchIterator:
        if lower_order_route := routes.get(len(ngrams.words) - 1):
            for partial_counts in _derive_lower_order_counts(ngrams):
                yield from lower_order_route.send([partial_counts])

    counts_df = tokens.to_rows(emit_ngrams, COUNT_SCHEMA)
    for order in range(max_order, 0, -1):
        n_sums = 1 if order == max_order else 5
        counts_df = aggregate_and_write_shards(
            counts_df, routes[order], order, n_sums, passed_on=emit_lower_order
        )
    return collect_table_stats(counts_df)


def _derive_lower_order_counts(ngrams: NgramCounts) -> list[NgramCounts]:
    """Derive suffix continuation counts and context statistics from distinct n-grams."""
    observed = ngrams.take(np.flatnonzero(ngrams.sums[0]))
    count = observed.sums[0]
    zero = np.zeros(len(observed), np.uint8)
    count_indicators = [(np.minimum(count, 3) == k).view(np.uint8) for k in (1, 2, 3)]
    return [
        NgramCounts(observed.words[1:], [zero + 1, zero, zero, zero, zero]),
        NgramCounts(observed.words[:-1], [zero, count, *count_indicators]),
    ]


def _extract_ngrams(order: int, block: ArrayBlock) -> list[np.ndarray]:
    """Return the n-gram ending at each position. Those crossing a text boundary are never used."""
    return [np.roll(block["words"], lag) for lag in range(order - 1, -1, -1)]


def _ngram_keys(order: int, block: ArrayBlock) -> np.ndarray:
    return hash_columns(_extract_ngrams(order, block))


def _ngram_occurrences(order: int, block: ArrayBlock) -> NgramCounts:
    words = [column[block["is_token"]] for column in _extract_ngrams(order, block)]
    return NgramCounts(words, [np.ones(len(words[0]), np.uint8)])


def _interpolate(
    model: LanguageModel, order: int, block: ArrayBlock, entries: np.ndarray
) -> ArrayBlock:
    """Interpolate each token's discounted estimate at this order with its lower-order probability."""
    if order == 1:
        stats = model.totals[1]
        lower_order_probs = 1 / (model.totals[0].n_grams + 1)
        total, *counts_of_counts = (
            stats.total,
            stats.n_1,
            stats.n_2,
            stats.n_grams - stats.n_1 - stats.n_2,
        )
    else:
        lower_order_probs = block["probabilities"]
        total, *counts_of_counts = block["contexts"]
    positions = np.flatnonzero(block["is_token"])
    discounts = model.discounts(order)
    count = entries[0, positions]
    backoff_mass = sum(
        discount * n for discount, n in zip(discounts[1:], counts_of_counts)
    )
    interpolated = (
        count - discounts[np.minimum(count, 3)] + backoff_mass * lower_order_probs
    ) / np.maximum(total, 1)
    probabilities = np.where(np.asarray(total) > 0, interpolated, lower_order_probs)
    contexts = entries[1:].take(positions - 1, axis=1)
    return block | {"probabilities": probabilities, "contexts": contexts}


def _compute_document_scores(
    vocab_stats: NgramTableStats, block: ArrayBlock
) -> pa.RecordBatch:
    doc_starts = lengths_to_offsets(block["n_tokens"])[:-1]
    counts = block["word_counts"]
    unigram_log_probs = np.log10(
        (counts + 0.5) / (vocab_stats.total + 0.5 * (vocab_stats.n_grams + 1))
    )
    columns = {
        "doc_id": pa.array(block["doc_ids"], pa.int64()),
        "n_tokens": block["n_tokens"],
        "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
        "base_score": np.add.reduceat(unigram_log_probs, doc_starts),
        "score": np.add.reduceat(np.log10(block["probabilities"]), doc_starts),
    }
    return pa.record_batch(columns)
