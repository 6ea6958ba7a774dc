"""Tests comparing Kneser-Ney scores with a reference model across all lookup paths."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from pricewright.llm import hash_tables
from pricewright.llm.hash_tables import ShardedHashTable
from pricewright.llm.hashing import argsort_hashes
from pricewright.llm.language_model import (
    MAX_MMAP_BYTES,
    load_language_model,
    score_documents,
    train_language_model,
)
from pricewright.llm.ngram_counts import NgramCounts, ShuffleRoute
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    make_docs_df,
    make_edge_case_docs,
    split_on_whitespace,
)

START, END = ("start",), ("end",)
TRAINING_DOCS = [doc for i, doc in enumerate(make_edge_case_docs()) if i % 5 != 1]


def tokens(text: str | None) -> list:
    return [*split_on_whitespace(ascii_lower(text)), END]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [START] * (order - 1) + tokens(text)
    return [tuple(padded[k : k + order]) for k in range(len(padded) - order + 1)]


class ReferenceLanguageModel:
    """Dictionary-based implementation of modified Kneser-Ney smoothing (Chen and Goodman)."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.discounts = {}
        self.after = defaultdict(Counter)
        counts = Counter(gram for text in texts for gram in ngrams(text, order))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            self.discounts[n] = [
                0,
                *(
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ),
            ]
            if min(self.discounts[n][1:]) <= 0:
                self.discounts[n] = [0, 0.5, 1, 1.5]
            for gram, count in counts.items():
                self.after[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)
        self.totals = {
            context: successors.total() for context, successors in self.after.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(c, 3)] for c in successors.values()
            )
            for context, successors in self.after.items()
        }

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.after[()]) + 1)
        context = gram[:-1]
        backoff_prob = self.probability(gram[1:])
        if context not in self.after:
            return backoff_prob
        count = self.after[context][gram[-1]]
        discounted_count = count - self.discounts[len(gram)][min(count, 3)]
        return (discounted_count + self.freed[context] * backoff_prob) / self.totals[
            context
        ]

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(gram)) for gram in ngrams(text, self.order)
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_docs_df(spark, TRAINING_DOCS), shard_rows=15_000)


@pytest.fixture(scope="module")
def literal():
    return ReferenceLanguageModel([text for _, text in TRAINING_DOCS], order=3)


@pytest.fixture(scope="module")
def scores(spark, model):
    docs = make_docs_df(
        spark, make_edge_case_docs(), score=["clashes"] * len(make_edge_case_docs())
    )
    return score_documents(docs, model).toArrow()


def test_reference_model_probabilities_sum_to_one(literal):
    for context in [(START, START), ("la", "la"), ("unseen", "ka"), ("ka", "unseen")]:
        words = [*literal.after[()], "unseen"]
        assert sum(
            literal.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_scores_match_reference_model(model, literal, scores):
    counts = Counter(token for _, text in TRAINING_DOCS for token in tokens(text))
    assert (model.totals[0].total, model.totals[0].n_grams) == (
        counts.total(),
        len(counts),
    )
    assert min(model.n_shards) > 1
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, text), row in zip(
        make_edge_case_docs(), scores.to_pylist(), strict=True
    ):
        freqs, score = [counts[token] for token in tokens(text)], literal.score(text)
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in freqs
        )
        expected = [doc_id, len(freqs), np.count_nonzero(freqs), unigram_score, score]
        assert list(row.values()) == pytest.approx(
            [*expected, 10 ** (-score / len(freqs))]
        )


def test_model_over_mmap_limit_gives_same_scores(spark, model, scores, set_limit):
    set_limit(MAX_MMAP_BYTES, 0)
    assert_same_rows(
        score_documents(make_docs_df(spark, make_edge_case_docs()), model),
        scores,
        tolerance=0,
    )


def test_memory_mapping_only_lower_orders_gives_same_scores(
    spark, model, scores, set_limit
):
    set_limit(MAX_MMAP_BYTES, sum(totals.n_bytes for totals in model.totals[:-1]))
    assert_same_rows(
        score_documents(make_docs_df(spark, make_edge_case_docs()), model),
        scores,
        tolerance=0,
    )


def test_multi_stage_shuffle_gives_same_scores(spark, scores):
    multi_stage_model = train_language_model(
        make_docs_df(spark, TRAINING_DOCS), shard_rows=3500, fan_out=3
    )
    assert multi_stage_model.n_shards[-1] > 3 * 3
    assert_same_rows(
        score_documents(make_docs_df(spark, make_edge_case_docs()), multi_stage_model),
        scores,
        tolerance=0,
    )


def test_shard_count_scales_with_vocabulary_size(spark):
    docs = make_docs_df(spark, [(1, " ".join(f"w{n}" for n in range(60_000)))])
    unigram_model = train_language_model(docs, order=1, shard_rows=5000)
    assert (
        10 <= unigram_model.n_shards[0] <= 15
        and unigram_model.totals[0].n_grams == 60_001
    )


@pytest.mark.parametrize("n_shards", [50, 50_000, 15_000_000])
def test_blocks_per_batch_are_bounded_for_any_shard_count(n_shards):
    table = ShardedHashTable("unused", n_shards, "uint32")
    words = np.arange(100_000, dtype=np.uint32)
    counts = NgramCounts([words], [np.ones(len(words), np.uint8)])
    (blocks,) = ShuffleRoute.to(table, len(words), fan_out=256).send([counts])
    assert 50 <= len(blocks) <= 256
    keys = [
        0,
        2**64 - 1,
        2**63,
        *(-(-(7 << 64) // n_shards) - offset for offset in (0, 1)),
    ]
    assert table.shards_of(np.uint64(keys)).tolist() == [
        key * n_shards >> 64 for key in keys
    ]


def test_executors_memory_map_local_copy_of_remote_model(
    spark, model, scores, monkeypatch
):
    monkeypatch.setattr(hash_tables, "_is_mounted", lambda _: False)
    result_df = score_documents(make_docs_df(spark, make_edge_case_docs()), model)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(result_df, scores, tolerance=0)
    local_dir = Path(SparkFiles.get(f"3-grams{model.suffix}"))
    assert len(list(local_dir.glob("*.arrow"))) == model.n_shards[3]


def test_saved_model_reloads_and_cannot_be_overwritten(spark, model):
    assert load_language_model(spark, model.folder) == model
    with pytest.raises(ValueError, match="not empty"):
        train_language_model(make_docs_df(spark, []), model.folder)


def test_empty_input(spark, model):
    assert score_documents(make_docs_df(spark, []), model).count() == 0
    empty_model = train_language_model(make_docs_df(spark, []), order=2)
    (row,) = score_documents(
        make_docs_df(spark, [(1, "two words")]), empty_model
    ).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)


@pytest.mark.parametrize(
    ("n_shards", "tag_type"), [(1, "uint64"), (7, "uint32"), (900, "uint32")]
)
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, n_shards, tag_type
):
    present, absent = np.random.default_rng(0).integers(
        2**64, size=(2, 2000), dtype=np.uint64
    )
    present = np.sort(np.append(present, np.array([0, 2**64 - 1], np.uint64)))
    table = ShardedHashTable(tmp_path.as_uri(), n_shards, tag_type)
    slices = dict(table.shard_slices(present))
    for shard in range(n_shards):
        keys = present[slices.get(shard, slice(0))]
        table.write_shard(shard, keys, [keys % 1000 + 1])
    lookups, indices = table.split(np.concatenate([absent, present[::-1], present]))
    (actual,) = np.hstack(
        [table.open_shard(shard).look_up(keys) for shard, keys in lookups]
    )
    values = (present % 1000 + 1).tolist()
    assert actual[indices].tolist() == [0] * len(absent) + values[::-1] + values


def test_sorts_hashes_differing_only_in_low_bits():
    hashes = np.array([7, 2**63 + 1, 2, 2**63, 7, 0], np.uint64)
    assert argsort_hashes(hashes).tolist() == [5, 2, 0, 4, 3, 1]
