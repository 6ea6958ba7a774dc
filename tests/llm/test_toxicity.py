"""Toxicity classifier: gradients, holdout accuracy, sampling and per-language thresholds."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import text_cnn, toxicity
from pricewright.llm.text_cnn import (
    CnnConfig,
    TextCnn,
    train_cnn,
    hash_words_to_buckets,
)
from tests.llm.corpus import (
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
    generate_text,
)

SMALL_SETTINGS = CnnConfig(n_buckets=1 << 16)
# Made-up words used as placeholders for insults.
INSULTS = ("zorgle", "zorglish", "blarf")


def make_text_with_phrases(seed: int, *phrases: str) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 40).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


DOCS = [
    (n, make_text_with_phrases(n, *[INSULTS[n % 3]] * (n % 4 == 0)))
    for n in range(100, 500)
]


def make_labels_df(spark, rows):
    ids, labels = ([row[k] for row in rows] for k in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(labels, pa.int32())}
    )
    return spark.createDataFrame(table).coalesce(2)


def fitted(
    texts: list[str], labels: list[int], config: CnnConfig = SMALL_SETTINGS
) -> TextCnn:
    return train_cnn(
        hash_words_to_buckets(pa.array(texts), config.n_buckets),
        np.array(labels),
        config,
    )


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in DOCS[:300]]
    return make_labels_df(
        spark, [*valid_labels, (100, 0), (101, None), (None, 1), (9999, 1)]
    )


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return toxicity.train_classifier(
        make_docs_df(spark, [*DOCS, *make_edge_case_docs()]),
        labels,
        settings=SMALL_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCnn(
        *(0.3 * rng.normal(size=shape) for shape in [(50, 2), (4, 6), 4, 4, 1])
    )
    text = pa.array(["one two three four"])
    dense_grads, rows, vector_grads = model.gradients(
        hash_words_to_buckets(text, 50)[0], 1
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, rows, np.stack([vector_grads] * len(rows)))
    for weights, gradient in zip(
        [*model.dense, model.embeddings], [*dense_grads, embedding_grads]
    ):
        assert gradient.any()
        for index in np.ndindex(weights.shape):
            base_loss = -np.log(model.probabilities(text)[0])
            weights[index] += 1e-7
            numerical_grad = (-np.log(model.probabilities(text)[0]) - base_loss) / 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


def reference_probability(model: TextCnn, text: str) -> float:
    (buckets,) = hash_words_to_buckets(pa.array([text]), len(model.embeddings))
    vectors = [
        sum(model.embeddings[row].astype(float) for row in rows) for rows in buckets.T
    ]
    logit = float(model.output_bias[0])
    for weights, bias, output_weight in zip(
        model.filters, model.filter_bias, model.output
    ):
        max_activation = 0.0
        for start in range(len(vectors)):
            window = [
                value
                for vector in vectors[start : start + model.width]
                for value in vector
            ]
            max_activation = max(
                max_activation,
                bias + sum(weight * value for weight, value in zip(weights, window)),
            )
        logit += max_activation * output_weight
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_implementation(classifier):
    texts = ["", "?!", "ka", "ka zorgle", *(text for _, text in DOCS[300:312])]
    expected = [reference_probability(classifier, text) for text in texts]
    assert classifier.probabilities(pa.array(texts)) == pytest.approx(
        expected, abs=1e-5
    )


def test_thresholds_are_calibrated_on_out_of_fold_scores(spark, monkeypatch):
    """Random labels can be memorized in training but cannot be predicted on held-out texts."""
    random_labels = [
        (doc_id, random.Random(-doc_id - 0.5).randrange(2)) for doc_id, _ in DOCS[:150]
    ]
    calibrate = toxicity.calibrate_thresholds
    calibration_inputs = []

    def spy_calibrate(scored_df, labels):
        calibration_inputs.append(scored_df)
        return calibrate(scored_df, labels)

    def compute_accuracy(scored_df) -> float:
        return np.mean(
            [
                (row.score > 0.5) == dict(random_labels)[row.doc_id]
                for row in scored_df.collect()
            ]
        )

    monkeypatch.setattr(toxicity, "calibrate_thresholds", spy_calibrate)
    overfit_config = CnnConfig(n_buckets=1 << 16, embedding_rate=1)
    docs_df = make_docs_df(spark, DOCS[:150])
    classified_df = toxicity.classify_toxicity(
        docs_df, make_labels_df(spark, random_labels), settings=overfit_config
    )
    assert (
        compute_accuracy(classified_df) > 0.9
        and compute_accuracy(calibration_inputs[0]) < 0.65
    )


def test_classifies_holdout_texts_and_scores_edge_cases(spark, classifier):
    trailing_insult_doc = (1, f"{generate_text(1, 40_000)} {INSULTS[0]}")
    docs = [*DOCS[300:], trailing_insult_doc, *make_edge_case_docs()]
    rows = collect_in_input_order(
        toxicity.score_toxicity(numbered(spark, docs, "score"), classifier)
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    expected = [any(insult in (text or "") for insult in INSULTS) for _, text in docs]
    assert [row["score"] >= 0.7 for row in rows] == expected
    assert len({row["score"] for row in rows if not (row["text"] or "").strip()}) == 1


def test_chunked_pooling_preserves_scores(classifier, monkeypatch):
    texts = pa.array([text for _, text in DOCS[:40]])
    expected = classifier.probabilities(texts)
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    np.testing.assert_allclose(classifier.probabilities(texts), expected, atol=1e-5)


def test_training_sample_is_bounded_and_independent_of_row_order(
    spark, labels, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "train_cnn", lambda texts, *_: [text.tolist() for text in texts]
    )
    count_limited = toxicity.train_classifier(
        make_docs_df(spark, DOCS), labels, max_examples=40
    )
    byte_limited = toxicity.train_classifier(
        make_docs_df(spark, DOCS[::-1] * 2), labels, 40, 3000
    )
    assert 35 < len(count_limited) <= 40 and 5 < len(byte_limited) < 15
    assert byte_limited == count_limited[: len(byte_limited)]


def test_single_class_training_gives_constant_scores():
    scores = fitted(["a b", "c", ""], [0, 0, 0]).probabilities(
        pa.array(["a b", "zorgle", ""])
    )
    assert scores == pytest.approx([0.2] * 3)


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "shy": (0.1, 0.405),
        "harsh": (0.855, 0.99),
        None: (0.2, 0.555),
        "even": (0.1, 0.9),
    }
    cases = [
        (lang, class_scores[toxic], toxic)
        for lang, class_scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 10
    langs, scores, toxic_flags = zip(*cases, ("rare", 0.6, 1), ("rare", 0.1, 0))
    scored_df = make_docs_df(
        spark, [(n, "") for n in range(len(langs))], lang=langs, score=scores
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, make_labels_df(spark, [*enumerate(toxic_flags)])
    )
    rows = sorted(toxicity.apply_thresholds(scored_df, thresholds_df).collect())
    expected = {"shy": 0.4, "harsh": 0.86, None: 0.55, "even": 0.7, "rare": 0.7}
    assert {row.lang: row.threshold for row in rows} == expected
    assert [row.rejected for row in rows] == [*toxic_flags[:-2], False, False]


def test_single_outlier_label_does_not_shift_threshold(spark):
    cases = [(0.9, 1)] * 40 + [(0.01, 0)] * 200 + [(0.01, 1)] * 5 + [(0.2, 1)]
    scores, toxic_flags = zip(*cases)
    scored_df = make_docs_df(
        spark, [(n, "") for n in range(246)], lang=["en"] * 246, score=scores
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, make_labels_df(spark, [*enumerate(toxic_flags)])
    )
    assert thresholds_df.collect() == [("en", 0.7)]


def test_drop_toxic_without_language_column(spark, labels):
    non_toxic_rows = toxicity.drop_toxic(make_docs_df(spark, DOCS), labels).collect()
    assert sorted(map(tuple, non_toxic_rows)) == [doc for doc in DOCS if doc[0] % 4]


def test_empty_tables(spark):
    empty_df = make_docs_df(spark, [], lang=pa.array([], pa.string()))
    assert toxicity.drop_toxic(empty_df, make_labels_df(spark, [])).count() == 0
