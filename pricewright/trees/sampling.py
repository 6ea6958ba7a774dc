"""Deterministic row sampling for tree training.

Each random number is a hash of its purpose, its stream and its position in the stream. Any task
can therefore reproduce any draw, and NumPy and Spark SQL generate identical values.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

# The seed of Spark's xxhash64, and the five primes of that hash function.
SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_STREAM_SHIFT, _PURPOSE_SHIFT = 40, 60


class RandomPurpose(IntEnum):
    """The sampling step that a random number stream is used for."""

    RESAMPLING = 0
    BAGGING = 1
    SUBSAMPLING = 2


class EnsembleMember(NamedTuple):
    """A model's training set: all rows, a bootstrap ``resample``, or all but a holdout ``fold``."""

    resample: int = 0
    fold: int = 0

    def rows(self, folds: np.ndarray) -> np.ndarray:
        """Return the training row indices in sampling order, given each row's fold."""
        train_rows = np.flatnonzero(folds != self.fold)
        return (
            resamples(train_rows, RandomPurpose.RESAMPLING, [self.resample])[0]
            if self.resample
            else train_rows
        )


def resamples(
    rows: np.ndarray, purpose: RandomPurpose, streams: Sequence[int]
) -> np.ndarray:
    """Draw one bootstrap sample per stream: ``len(rows)`` rows, sampled with replacement."""
    draws = uniform(purpose, streams, np.arange(len(rows)))
    return rows[(draws * len(rows)).astype(np.intp)]


def uniform(
    purpose: RandomPurpose, streams: Sequence[int], positions: np.ndarray
) -> np.ndarray:
    """Return uniform values in [0, 1), indexed by stream and position (any 64-bit integer)."""
    stream_keys = (purpose << _PURPOSE_SHIFT) + (
        np.array(streams, np.int64) << _STREAM_SHIFT
    )
    hashes = _xxhash64((stream_keys[:, None] ^ positions).view(np.uint64))
    return (hashes >> 11).view(np.int64) * 2.0**-53


def uniform_sql(purpose: RandomPurpose, stream: str, position: str) -> str:
    """Build the Spark SQL expression equivalent to :func:`uniform`."""
    stream_key = (
        f"({purpose << _PURPOSE_SHIFT}L + shiftleft(bigint({stream}), {_STREAM_SHIFT}))"
    )
    return f"(shiftrightunsigned(xxhash64({stream_key} ^ bigint({position})), 11) / {2**53}D)"


def _xxhash64(values: np.ndarray) -> np.ndarray:
    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    hashes = rotate_left(values * prime2, 31) * prime1 ^ (
        SEED + prime5 + values.itemsize
    )
    hashes = rotate_left(hashes, 27) * prime1 + prime4
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32
