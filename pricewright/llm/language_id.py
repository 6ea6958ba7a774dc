"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams by language, Spark aggregates the counts, and the log probability matrix is
broadcast. Its size has a configurable limit, independent of the corpus. No text is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from pricewright.llm.documents import expand_struct, text_or_empty
from pricewright.llm.hashing import is_run_start
from pricewright.llm.words import (
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
    make_struct_array,
)
from pricewright.runtime import materialize

UNDETERMINED = "und"

# Texts are hashed in windows of this many characters to bound the size of temporary arrays.
_WINDOW = 1 << 16
# An odd number near 2^32 divided by the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_BUCKET_BITS = 24
_MAX_SCORES_PER_BATCH = 1 << 22
_SPACE = ord(" ")


class LanguageClassifier(NamedTuple):
    """Sorted ``languages`` with their log priors, and log probabilities by language and bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int


@dataclass(frozen=True)
class NgramHasher:
    """Counts the n-grams of 1 to ``longest`` characters in ``2 ** bucket_bits`` buckets.

    Texts are lowercased and padded with a space at each end. Each run of whitespace, digits and
    ASCII symbols collapses to one space. Invalid UTF-8 decodes to the replacement character.
    """

    longest: int
    bucket_bits: int

    def normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalised code points, text offsets and a mask of texts that contain a letter."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        char_map, is_letter = self._alphabet
        code_points = char_map[
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ]
        keep_mask = (code_points != _SPACE) | is_run_start(code_points)
        keep_mask[starts] = True
        offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int32))
        return (
            code_points[keep_mask],
            offsets,
            np.logical_or.reduceat(is_letter[code_points], starts),
        )

    def counts(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sparse partial counts per window, as ascending text indices, buckets and counts."""
        for start in range(0, len(code_points), _WINDOW):
            window = code_points[start : start + _WINDOW + self.longest - 1]
            lengths = np.diff(offsets.clip(start, start + len(window)))
            text_indices = np.flatnonzero(lengths)
            key_type = np.min_scalar_type(
                len(text_indices) << self.bucket_bits | 1 << 31
            )
            row = (
                np.arange(len(text_indices), dtype=key_type) << self.bucket_bits
            ).repeat(lengths[text_indices])
            hashes, keys = np.zeros(_WINDOW, np.uint32), []
            for char_offset in range(self.longest):
                last_chars = window[char_offset : char_offset + _WINDOW]
                hashes = hashes[: len(last_chars)]
                start_row = row[: len(last_chars)]
                hashes = ((hashes ^ hashes >> 15) + last_chars) * _HASH_MULTIPLIER
                within_text = start_row == row[char_offset : char_offset + _WINDOW]
                keys.append(
                    (start_row | hashes >> (32 - self.bucket_bits))[within_text]
                )
            cells, counts = np.unique(np.concatenate(keys), return_counts=True)
            row_indices, bucket = np.divmod(
                cells.astype(np.intp), 1 << self.bucket_bits
            )
            yield text_indices[row_indices], bucket, counts

    @cached_property
    def _alphabet(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for each code point's normalised value and whether it is a letter."""
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.view("<U1")
        is_letter = np.strings.isalpha(characters)
        is_ascii_space_or_digit = (
            (code_points < 128)
            | np.strings.isspace(characters)
            | np.strings.isdigit(characters)
        )
        return (
            np.where(
                is_ascii_space_or_digit & ~is_letter, np.uint32(_SPACE), code_points
            ),
            is_letter,
        )


def train_language_id(
    docs: DataFrame,
    longest_ngram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
    max_cells: int = 1 << 24,
) -> LanguageClassifier:
    """Train a classifier on the full text of every row with a ``lang``, in one unsampled pass.

    Languages times buckets never exceeds ``max_cells``, so a very large language set gets fewer
    than ``2 ** bucket_bits`` buckets. ``smoothing`` is added to every count. Rows are not
    deduplicated, and a null or empty text still contributes to its language's prior. Other columns
    are ignored. Without labelled rows, the classifier has no languages.
    """
    if longest_ngram < 1 or smoothing <= 0 or not 1 <= bucket_bits <= _MAX_BUCKET_BITS:
        raise ValueError(
            "longest_ngram and smoothing must be positive, and bucket_bits 1 to 24"
        )
    labelled_df = docs.select(
        make_valid_utf8(col("lang").cast("string")), text_or_empty()
    )
    labelled_df = labelled_df.toDF("lang", "text").where("lang IS NOT NULL")
    doc_counts_df = materialize(labelled_df.groupBy("lang").count())
    n_languages = doc_counts_df.count()
    if 2 * n_languages > max_cells:
        raise ValueError(f"{n_languages} languages do not fit in {max_cells} cells")
    bucket_bits = min(bucket_bits, (max_cells // max(n_languages, 1)).bit_length() - 1)
    languages, n_docs = doc_counts_df.toArrow().sort_by("lang").columns
    counts = _count_ngrams(
        labelled_df, languages, NgramHasher(longest_ngram, bucket_bits)
    )
    counts += smoothing
    counts /= counts.sum(axis=1, keepdims=True)
    log_priors = np.log(n_docs.to_numpy() / n_docs.to_numpy().sum())
    log_probabilities = np.log(counts, out=counts).astype(np.float32)
    return LanguageClassifier(
        languages.to_pylist(), log_priors, log_probabilities, longest_ngram
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to ``docs``, using only each row's full text.

    Null texts and texts with no letter in any script get ``und`` with score 0, as do all texts if
    the classifier has no languages. Ties go to the language that sorts first. Ids may be null or
    duplicated. Existing ``lang_pred`` and ``score`` columns are replaced and all others are
    preserved. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(classifier))
    n_languages, n_buckets = classifier.log_probabilities.shape
    hasher = NgramHasher(classifier.longest_ngram, n_buckets.bit_length() - 1)
    batch_size = max(_MAX_SCORES_PER_BATCH // max(n_languages, 1), 1)

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageClassifier(*broadcast_model.value)
        starts = range(0, len(texts), batch_size)
        return pa.concat_arrays(
            [
                _predict_languages(model, hasher, texts[i : i + batch_size])
                for i in starts
            ]
        )

    return expand_struct(
        docs, map_texts(predict, "struct<lang_pred: string, score: double>")
    )


def _count_ngrams(
    labelled_df: DataFrame, languages: pa.Array, hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket, pre-aggregating per task to avoid hot-key skew."""
    shape = len(languages), 1 << hasher.bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(np.prod(shape), np.int64)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            lang_offsets = (
                pc.index_in(rows["lang"], languages).to_numpy().astype(np.intp)
                * shape[1]
            )
            code_points, offsets, _ = hasher.normalised(rows["text"])
            for text_indices, bucket, n in hasher.counts(code_points, offsets):
                np.add.at(totals, lang_offsets[text_indices] + bucket, n)
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell long, n long")
    cells = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.put(cells["cell"].to_numpy(), cells["n"].to_numpy())
    return counts


def _predict_languages(
    model: LanguageClassifier, hasher: NgramHasher, texts: pa.Array
) -> pa.StructArray:
    if not model.languages:
        return make_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    code_points, offsets, has_letter = hasher.normalised(texts)
    scores = model.log_priors[:, None].repeat(len(texts), axis=1)
    for text_indices, bucket, n in hasher.counts(code_points, offsets):
        run_starts = np.flatnonzero(is_run_start(text_indices))
        for lang_scores, log_probabilities in zip(scores, model.log_probabilities):
            lang_scores[text_indices[run_starts]] += np.add.reduceat(
                n * log_probabilities.take(bucket), run_starts
            )
    predictions = pa.array(model.languages).take(
        pa.array(scores.argmax(axis=0), mask=~has_letter)
    )
    posterior = has_letter / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    return make_struct_array(
        lang_pred=predictions.fill_null(UNDETERMINED), score=posterior
    )
