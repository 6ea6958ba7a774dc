"""Tests for language identification using a reference naive Bayes and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pricewright.llm import language_id, queries
from pricewright.llm.language_id import (
    NgramHasher,
    identify_languages,
    train_language_id,
)
from tests.llm.corpus import (
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
)

# Short synthetic sentences.
LABELLED_TEXTS = {
    "en": [
        "The weather is rather nice this morning.",
        "Which of these things do they want?",
    ],
    "de": [
        "Das Wetter ist heute ziemlich schön.",
        "Welche dieser Sachen möchten sie nicht?",
    ],
    "ko": ["오늘 아침은 날씨가 좋습니다.", "이 중에서 무엇을 원합니까?"],
}


def reference_bucket_counts(text: str | None, max_n: int, bits: int) -> Counter:
    def hash_to_bucket(ngram: str) -> int:
        state = 0
        for character in ngram:
            state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
        return state >> (32 - bits)

    def is_separator(character: str) -> bool:
        is_candidate = character.isascii() or character.isspace() or character.isdigit()
        return is_candidate and not character.isalpha()

    cleaned = "".join(
        " " if is_separator(c) else c for c in f" {(text or '').lower()} "
    )
    text = re.sub(" +", " ", cleaned)
    sizes = range(1, max_n + 1)
    ngrams = Counter(text[i : i + n] for n in sizes for i in range(len(text) - n + 1))
    buckets = Counter()
    for ngram, count in ngrams.items():
        buckets[hash_to_bucket(ngram)] += count
    return buckets


def make_labelled_df(spark, labelled: dict[str, list[str]]):
    texts = [text for samples in labelled.values() for text in samples]
    return make_docs_df(
        spark,
        enumerate(texts),
        lang=[k for k, samples in labelled.items() for _ in samples],
    )


def predictions(spark, classifier, texts) -> list[tuple[str, float]]:
    docs = numbered(spark, [(1, text) for text in texts], "score", "lang_pred")
    rows = collect_in_input_order(identify_languages(docs, classifier))
    return [(row["lang_pred"], row["score"]) for row in rows]


@pytest.mark.parametrize("window", [1, 7, 1 << 16])
def test_windows_count_every_ngram_once(monkeypatch, window):
    monkeypatch.setattr(language_id, "_WINDOW", window)
    texts = [
        *LABELLED_TEXTS["de"],
        "",
        "a",
        "12 ...",
        *LABELLED_TEXTS["ko"],
        "İ😀 x²",
        *["b c"] * 300,
    ]
    hasher = NgramHasher(4, 24)
    actual = [Counter() for _ in texts]
    for batch in hasher.counts(*hasher.normalised(pa.array(texts))[:2]):
        for text_idx, bucket, count in zip(*batch):
            actual[text_idx][bucket] += count
    assert actual == [reference_bucket_counts(text, 4, 24) for text in texts]


def test_edge_case_scores_match_reference_naive_bayes(spark):
    docs = [*make_edge_case_docs(), (40, "12 + 3 = 15 😀"), (41, "é")]
    langs = [("x", "y", "y", None, "z")[i % 5] for i in range(len(docs))]
    classifier = train_language_id(
        make_docs_df(spark, docs, lang=langs), 3, bucket_bits=10, smoothing=0.5
    )
    buckets = [reference_bucket_counts(text, 3, 10) for _, text in docs]
    counts = defaultdict(Counter)
    for lang, features in zip(langs, buckets):
        counts[lang] += features

    def log_joint(lang: str, features: Counter) -> float:
        total = counts[lang].total() + 0.5 * 2**10
        terms = (
            n * math.log((counts[lang][bucket] + 0.5) / total)
            for bucket, n in features.items()
        )
        return math.log(langs.count(lang)) + sum(terms)

    texts = [text for _, text in docs]
    for text, features, actual in zip(
        texts, buckets, predictions(spark, classifier, texts), strict=True
    ):
        scores = {lang: log_joint(lang, features) for lang in "xyz"}
        best = max(scores, key=scores.get)
        posterior = 1 / sum(math.exp(score - scores[best]) for score in scores.values())
        has_letter = any(map(str.isalpha, text or ""))
        assert actual == (
            (best, pytest.approx(posterior, abs=1e-3)) if has_letter else ("und", 0)
        )


def test_classifies_unseen_sentences_and_invalid_utf8(spark):
    classifier = train_language_id(make_labelled_df(spark, LABELLED_TEXTS))
    texts = ["they want the other thing", "diese Sache ist nicht schön", "날씨"]
    assert [lang for lang, _ in predictions(spark, classifier, texts)] == [
        "en",
        "de",
        "ko",
    ]
    # Deliberately invalid UTF-8.
    corrupt_df = spark.sql(
        "SELECT explode(array(string(X'FF'), 'the thing' || string(X'C3')))"
    )
    result_df = identify_languages(corrupt_df.toDF("text"), classifier)
    assert [row.lang_pred for row in result_df.collect()] == ["und", "en"]


def test_ties_are_broken_alphabetically(spark):
    classifier = train_language_id(
        make_labelled_df(spark, {"b": ["same"], "a": ["same"]})
    )
    assert predictions(spark, classifier, ["same"]) == [("a", 0.5)]


def test_probability_matrix_respects_max_cells(spark):
    docs = make_labelled_df(spark, LABELLED_TEXTS)
    assert train_language_id(docs, max_cells=1000).log_probabilities.shape == (3, 256)
    with pytest.raises(ValueError, match="3 languages"):
        train_language_id(docs, max_cells=5)


def test_empty_input(spark):
    empty_df = make_docs_df(spark, [], lang=pa.array([], pa.string()))
    classifier = train_language_id(empty_df)
    assert predictions(spark, classifier, ["some words", None]) == [("und", 0)] * 2
    assert identify_languages(empty_df, classifier).collect() == []


def test_held_out_accuracy_exceeds_threshold(spark, small_dir):
    labels_df = queries.read_corpus_table(spark, small_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_predictions(spark, small_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in rows.doc_id
    ]
    assert len(rows) == labels_df.count() and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.97
