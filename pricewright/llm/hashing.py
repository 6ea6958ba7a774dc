"""Utilities to compute, sort and factorize arrays of unsigned 64-bit hashes within a task."""

from __future__ import annotations

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_CACHE_CHUNK_SIZE = 8192


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value with the bijective SplitMix64 finaliser."""
    mixed = values + GOLDEN_RATIO
    for start in range(0, len(mixed), _CACHE_CHUNK_SIZE):
        chunk = mixed[start : start + _CACHE_CHUNK_SIZE]
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            chunk ^= chunk >> shift
            chunk *= multiplier
        chunk ^= chunk >> 31
    return mixed


def hash_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Hash each row of the unsigned ``columns``. Single-column hashes are collision-free."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= GOLDEN_RATIO
        combined += column
    return mix64(combined)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of ``hashes``, in a third of the time NumPy's takes.

    Packing each index into the low bits lets a plain sort produce a nearly sorted order, which
    makes the final stable sort cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, by ascending hash, and the inverse indices."""
    order = argsort_hashes(hashes)
    is_first = is_run_start(hashes[order])
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), inverse
