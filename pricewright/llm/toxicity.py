"""Document toxicity scoring with a convolutional classifier and per-language thresholds.

A fixed-size classifier is trained on a bounded sample of labelled texts and then scores every
document. Thresholds are calibrated on all labels, using out-of-sample scores from classifiers that
were not trained on the scored text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from pricewright.llm.documents import (
    expand_struct,
    doc_key,
    unique_column_name,
    text_or_empty,
)
from pricewright.llm.text_cnn import (
    CnnConfig,
    TextCnn,
    train_cnn,
    hash_words_to_buckets,
)
from pricewright.llm.words import map_texts
from pricewright.runtime import materialize_lookup, materialize

DEFAULT_THRESHOLD = 0.7
MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 40 << 20
_THRESHOLD_STEPS = 100
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class _TrainingSample:
    """Training examples collected to the driver: word buckets, labels and text hashes."""

    texts: list[np.ndarray]
    marks: np.ndarray
    text_hashes: np.ndarray
    settings: CnnConfig

    @classmethod
    def of(cls, sample: DataFrame, settings: CnnConfig) -> _TrainingSample:
        texts, labels, hashes = [], [], []
        for row in sample.toLocalIterator():
            texts += hash_words_to_buckets(pa.array([row.text]), settings.n_buckets)
            labels.append(row.toxic)
            hashes.append(row.turn)
        return cls(
            texts, np.array(labels, np.int64), np.array(hashes, np.int64), settings
        )

    def fit(self) -> TextCnn:
        return train_cnn(self.texts, self.marks, self.settings)

    def out_of_fold_scores(self) -> pa.Table:
        """Return ``text_hash`` and ``unseen_score``, from a model trained on the other folds."""
        scores = np.empty(len(self.texts))
        folds = self.text_hashes % _CALIBRATION_FOLDS
        for fold in np.unique(folds):
            is_holdout = folds == fold
            classifier = train_cnn(
                [*compress(self.texts, ~is_holdout)],
                self.marks[~is_holdout],
                self.settings,
            )
            scores[is_holdout] = classifier.probabilities_of(
                [*compress(self.texts, is_holdout)]
            )
            del classifier
        return pa.table({"text_hash": self.text_hashes, "unseen_score": scores})


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    settings: CnnConfig = CnnConfig(),
) -> TextCnn:
    """Train a classifier on ``docs`` joined by ``doc_id`` to ``labels``, with ``toxic`` 0 or 1.

    Examples are sampled by id hash, up to ``max_examples`` ids (half per class) and a total of
    ``max_example_bytes`` of text. Texts are deduplicated and never truncated. Labels with a null in
    either column are ignored, and conflicting labels resolve to 1. If either class has no examples,
    the classifier gives all texts the same score.
    """
    sample = _sample_examples(
        docs, _clean_labels(labels), max_examples, max_example_bytes
    )
    return _TrainingSample.of(sample, settings).fit()


def score_toxicity(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to ``docs``, based only on each row's full text.

    Null and empty texts are scored as texts with no words. Ids may be null or duplicated. Other
    columns pass through unless named ``score``, and empty input produces empty output.
    """
    weights = docs.sparkSession.sparkContext.broadcast(vars(classifier))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(TextCnn(**weights.value).probabilities(texts))

    return expand_struct(docs, struct(map_texts(score_batch, "double").alias("score")))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_labels: int = 10
) -> DataFrame:
    """Select a ``threshold`` for each ``lang`` in ``scored`` by F1 score, in steps of 0.01.

    All labelled rows are used. With few labels the optimum is noisy, so among thresholds within one
    standard error of the best F1, the one closest to the default is selected, with ties going to
    the higher one. Null is treated as a separate language. Languages with fewer than ``min_labels``
    rows in either class are omitted.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).cast("int")
    histogram = (
        scored.select("doc_id", "lang", score_bin.alias("step"))
        .join(_clean_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n"))
    )
    candidates = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            expr("least(sum(n_toxic), sum(n - n_toxic)) AS n_rarer"),
            expr("sum(n_toxic) AS n_toxic"),
            expr("sum(IF(step >= cut, n_toxic, 0)) AS n_caught"),
            expr("sum(IF(step >= cut, n, 0)) AS n_flagged"),
        )
        .where(col("n_rarer") >= max(min_labels, 1))
    )
    near_optimal = (
        candidates.withColumn("f1", expr("2 * n_caught / (n_flagged + n_toxic)"))
        .withColumn("best_f1", F.max("f1").over(Window.partitionBy("lang")))
        .where("f1 >= best_f1 - sqrt(best_f1 * (1 - best_f1) / n_toxic)")
    )
    proximity_to_default = -F.abs(
        col("cut") - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    )
    best_cutoff = max_by("cut", struct(proximity_to_default, "cut"))
    return near_optimal.groupBy("lang").agg(
        (best_cutoff / _THRESHOLD_STEPS).alias("threshold")
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (or the default) and a ``rejected`` flag to ``scored``."""
    lang_col = unique_column_name(scored, "calibrated_lang")
    threshold_col = unique_column_name(scored, "calibrated")
    lookup = materialize_lookup(
        thresholds.select("lang", "threshold").toDF(lang_col, threshold_col)
    )
    return (
        scored.join(lookup, col("lang").eqNullSafe(col(lang_col)), "left")
        .withColumn("threshold", coalesce(threshold_col, lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", col("score") >= col("threshold"))
        .drop(lang_col, threshold_col)
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    settings: CnnConfig = CnnConfig(),
) -> DataFrame:
    """Train a classifier as in :func:`train_classifier`, score ``docs`` and calibrate thresholds.

    A classifier is overconfident on its training data. For calibration only, the training examples
    and their duplicates therefore use out-of-fold scores from 3-fold cross-validation.

    Returns one row per row of ``docs``: ``doc_id``, ``lang``, ``score``, ``doc_key``, ``threshold``
    and ``rejected``. If ``docs`` has no ``lang`` column, all languages are null.
    """
    sample = _sample_examples(
        docs, _clean_labels(labels), max_examples, max_example_bytes
    )
    examples = _TrainingSample.of(sample, settings)
    oof_scores = examples.out_of_fold_scores()
    classifier = examples.fit()
    del examples
    scored = score_toxicity(docs, classifier)
    scores = materialize(
        scored.select("doc_id", _lang_column(docs), "score", doc_key().alias("doc_key"))
    )
    calibration_scores = (
        scores.withColumn("text_hash", col("doc_key.text_hash"))
        .join(
            broadcast(docs.sparkSession.createDataFrame(oof_scores)),
            "text_hash",
            "left",
        )
        .withColumn("score", coalesce("unseen_score", "score"))
    )
    return apply_thresholds(scores, calibrate_thresholds(calibration_scores, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by :func:`classify_toxicity`; the rest are unchanged."""
    key_col = unique_column_name(docs, "verdict_key")
    rejected = classify_toxicity(docs, labels).where("rejected")
    rejected_keys = rejected.select(struct("doc_key", "lang").alias(key_col)).distinct()
    keyed_docs = docs.withColumn(
        key_col, struct(doc_key().alias("doc_key"), _lang_column(docs))
    )
    return keyed_docs.join(
        materialize_lookup(rejected_keys), key_col, "left_anti"
    ).drop(key_col)


def _lang_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None).cast("string")).alias(
        "lang"
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    int_labels = labels.select("doc_id", col("toxic").cast("int"))
    valid_labels = int_labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample training examples (``text`` and ``toxic``), ordered deterministically by text hash."""
    class_samples = (
        labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(reduce(DataFrame.union, class_samples)), "doc_id")
        .where(octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("turn", xxhash64("text"))
    )
    within_budget = (
        examples.select("turn", octet_length("text").alias("n_bytes"))
        .orderBy("turn")
        .limit(max_examples)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy("turn")))
        .where(col("bytes_so_far") <= max_bytes)
    )
    cutoff_hash = within_budget.agg(F.max("turn")).first()[0]
    return examples.where(col("turn") <= lit(cutoff_hash)).orderBy("turn")
