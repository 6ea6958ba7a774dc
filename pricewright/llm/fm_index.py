"""A word-level FM-index, built by one task over one shard (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from pricewright.llm.words import lengths_to_offsets


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (self._words[indices >> 6] >> (indices & 63).astype(np.uint64)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )

    def descend(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``indices`` to the next level by ``bits``, using a stable zeros-first partition."""
        n_ones = self.rank(indices)
        return np.where(bits, self.n_zeros + n_ones, indices - n_ones)


class FmIndex:
    """Finds phrases in a sequence of positive symbols, in time proportional to phrase length.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level, least
    significant bit first. This puts the leaves in symbol order, so descending by a symbol yields
    the number of smaller symbols plus that symbol's rank, which is one step of backward search.
    """

    def __init__(self, symbols: np.ndarray, sample_gap: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.uint32)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        is_sampled = suffix_array % sample_gap == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = text[suffix_array - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows that start with each phrase.

        Phrase ``i`` is ``symbols[ends[i] - lengths[i]:ends[i]]``. Symbol 0 represents a word that
        is not in the shard's vocabulary. A phrase with no matches gets an empty range.
        """
        ranges = np.stack([np.zeros_like(ends), np.full_like(ends, self._size)])
        active, step = np.arange(len(ends)), 0
        while len(active):
            step += 1
            symbol = symbols[ends[active] - step]
            next_ranges = ranges[:, active]
            for level, bit_vector in enumerate(self._levels):
                next_ranges = bit_vector.descend(next_ranges, (symbol >> level) & 1)
            ranges[:, active] = np.where(symbol > 0, next_ranges, 0)
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > step)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sample."""
        positions = np.empty_like(rows)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            sample_indices = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_indices] + steps
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the suffixes that are
    still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[rows] = tied = tied[order]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        rank[tied] = np.maximum.accumulate(rows * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_length]
        prefix_length *= 2
    return suffix_array
