"""A convolutional text classifier over hashed word embeddings (Kim, 2014), in NumPy.

Each word vector is the sum of four embedding rows: two hashes of the word, so that a single
collision does not conflate two words, and two of its stem, so that inflected forms share weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricewright.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, slice_by_bytes

_STEM_BYTES = 4
_WINDOWS_AT_ONCE = 1 << 15
_BATCH_SIZE = 32
_MIN_TRAINING_STEPS = 300


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and training hyperparameters."""

    n_buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class TextCnn:
    """Model weights. Each row of ``filters`` is zero-padded to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict P(label = 1) for each full text. Texts with no words use only the output bias."""
        return self.probabilities_of(hash_words_to_buckets(texts, len(self.embeddings)))

    def probabilities_of(self, texts: list[np.ndarray]) -> np.ndarray:
        """Compute :meth:`probabilities` for texts encoded by :func:`hash_words_to_buckets`."""
        logits = np.full(len(texts), self.output_bias[0], np.float64)
        for row, buckets in enumerate(texts):
            if buckets.size:
                logits[row] += self.pool(buckets)[0] @ self.output
        return _sigmoid(logits)

    def windows(self, buckets: np.ndarray) -> np.ndarray:
        """Return the sliding window of word vectors at each word, zero-padded past the last."""
        vectors = self.embeddings.take(buckets, axis=0).sum(axis=0)
        n_words, dimensions = vectors.shape
        padded = np.zeros((n_words + self.width, dimensions), vectors.dtype)
        padded[:n_words] = vectors
        shape = n_words, self.filters.shape[1]
        return np.ndarray(shape, padded.dtype, padded, strides=padded.strides).copy()

    def pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start index of its window."""
        maxima, positions = [], []
        for start in range(0, buckets.shape[1], _WINDOWS_AT_ONCE):
            chunk = buckets[:, start : start + _WINDOWS_AT_ONCE + self.width]
            feature_maps = self.filters @ self.windows(chunk)[:_WINDOWS_AT_ONCE].T
            maxima.append(feature_maps.max(axis=1))
            positions.append(feature_maps.argmax(axis=1) + start)
        max_idx = np.argmax(maxima, axis=0), np.arange(len(self.filters))
        return (
            np.maximum(np.array(maxima)[max_idx] + self.filter_bias, 0),
            np.array(positions)[max_idx],
        )

    def gradients(
        self, buckets: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute one text's log loss gradients for :attr:`dense` and the active embedding rows."""
        pooled, positions = self.pool(buckets)
        error = _sigmoid(pooled @ self.output + self.output_bias) - label
        pool_grad = error * self.output * (pooled > 0)
        word_idx = positions[:, None] + np.arange(self.width)
        is_word = (word_idx < buckets.shape[1])[..., None]
        rows = buckets.take(word_idx, axis=1, mode="clip")
        windows = self.embeddings.take(rows, axis=0).sum(axis=0) * is_word
        embedding_grad = (pool_grad[:, None] * self.filters).reshape(
            windows.shape
        ) * is_word
        filter_grad = pool_grad[:, None] * windows.reshape(self.filters.shape)
        return [filter_grad, pool_grad, error * pooled, error], rows, embedding_grad

    @property
    def dense(self) -> list[np.ndarray]:
        """All weights except the embeddings."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]


def hash_words_to_buckets(texts: pa.Array, n_buckets: int) -> list[np.ndarray]:
    """Hash each word to four embedding row indices, returning one array per text."""
    buckets = []
    for row_slice in slice_by_bytes(texts):
        words = TokenizedTexts.of(texts[row_slice], ALPHANUMERIC_TABLE)
        hashes = np.stack([words.hashes, words.stem_hashes(_STEM_BYTES)], axis=1)
        rows = np.ascontiguousarray(hashes.view(np.uint32).T) % np.uint32(n_buckets)
        buckets += np.split(rows, words.bounds[1:], axis=1)[:-1]
    return buckets


def train_cnn(
    texts: list[np.ndarray], labels: np.ndarray, settings: CnnConfig
) -> TextCnn:
    """Train a model on texts encoded by :func:`hash_words_to_buckets`, with labels of 0 and 1.

    Batches are class-balanced. Embeddings use plain SGD, so that a word's updates scale with how
    often it contributes; all other weights use Adam. If either class has no text with words, the
    model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(settings.seed)
    has_words = np.array([text.size > 0 for text in texts], bool)
    class_indices = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    model, filter_mask = _initialize_model(texts, labels, settings, rng)
    if not all(map(len, class_indices)):
        model.output[:] = 0
        model.output_bias[:] = np.log(
            (np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)
        )
        return model

    first_moments = [np.zeros_like(weights) for weights in model.dense]
    second_moments = [np.zeros_like(weights) for weights in model.dense]
    n_steps = max(settings.epochs * len(texts) // _BATCH_SIZE, _MIN_TRAINING_STEPS)
    for step in range(1, n_steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        dense_grads, rows, embedding_grads = zip(
            *(model.gradients(texts[k], int(labels[k])) for k in batch)
        )
        lr_scale = min(1, 2 * (1 - step / (n_steps + 1)))
        updates = np.float32(
            lr_scale * settings.embedding_rate / _BATCH_SIZE
        ) * np.stack(embedding_grads)
        np.subtract.at(model.embeddings, np.stack(rows, axis=1), updates[None])
        for weights, m, v, grads in zip(
            model.dense, first_moments, second_moments, zip(*dense_grads)
        ):
            gradient = np.mean(grads, axis=0)
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            weights -= lr_scale * settings.learning_rate * direction
        model.filters[~filter_mask] = 0
    return model


def _initialize_model(
    texts: list[np.ndarray],
    labels: np.ndarray,
    settings: CnnConfig,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return the initial model and a mask of the weights within each filter's width.

    Max pooling only backpropagates through the window with the highest activation, and random
    initialization rarely selects the informative one among thousands of words. The first embedding
    dimension is therefore initialized to each bucket's association with label 1, and every filter's
    weights on that dimension get a positive offset.
    """
    shape = settings.n_buckets, settings.dimensions
    embeddings = 0.005 * rng.standard_normal(shape, np.float32)
    embeddings[:, 0] = _label_association_scores(texts, labels, settings.n_buckets) / 4
    widths = np.repeat(settings.widths, settings.filters_per_width)[:, None]
    filter_mask = (
        np.arange(widths.max() * settings.dimensions) < widths * settings.dimensions
    )
    filters = 0.1 * rng.standard_normal(filter_mask.shape, np.float32)
    filters[:, :: settings.dimensions] += 1 / widths
    bias = np.zeros(len(widths), np.float32)
    output = np.full(len(widths), 0.2, np.float32)
    return (
        TextCnn(embeddings, filters * filter_mask, bias, output, np.float32([-2])),
        filter_mask,
    )


def _label_association_scores(
    texts: list[np.ndarray], labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Score each bucket from 0 to 1 by how far its texts' positive rate exceeds the base rate.

    Uses the lower bound of the Wilson score interval, which keeps rare words near 0.
    """
    counts = np.zeros((2, n_buckets), np.float32)
    for buckets, label in zip(texts, labels):
        counts[label, buckets] += 1
    n, z = counts.sum(axis=0), 3.0
    margin = z * np.sqrt(counts[0] * counts[1] / np.maximum(n, 1) + z * z / 4)
    lower_bound = (counts[1] + z * z / 2 - margin) / (n + z * z)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
