"""Branch-and-bound top-k search over one index shard, without scoring every document.

Every posting list has a sparse table (Bender and Farach-Colton, 2000, "The LCA Problem Revisited"),
which gives its maximum impact in any interval of documents. Summing these maxima over a query's
lists gives an upper bound on the scores in the interval. Intervals are expanded highest bound
first: the document with the maximum impact is scored, and the interval is split around it. The
search ends when no upper bound reaches the top-k threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pricewright.llm.hashing import is_run_start
from pricewright.llm.words import lengths_to_offsets


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


class RangeMaxTable:
    """Sparse tables for lists concatenated in ``values`` in descending order of ``lengths``."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        levels, ends, span = [values], lengths.cumsum(), 1
        while n_lists := np.count_nonzero(lengths >= 2 * span):
            size = ends[n_lists - 1] - 2 * span + 1
            levels.append(np.maximum(levels[-1][:size], levels[-1][span : span + size]))
            span *= 2
        self._level_starts = lengths_to_offsets([len(level) for level in levels])
        self._table = np.concatenate(levels)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range. A range must be non-empty and lie within one list."""
        level = np.frexp(ends - starts)[1] - 1
        offset = self._level_starts[level]
        return np.maximum(
            self._table[offset + starts], self._table[offset + ends - (1 << level)]
        )


class TopKScores:
    """Tracks the ``top`` highest scores per query, initialised to ``min_scores``."""

    def __init__(self, min_scores: np.ndarray, top: int):
        self._scores = min_scores[:, None].repeat(top, axis=1)

    def needed(self, query: np.ndarray) -> np.ndarray:
        """Return the minimum score required to enter the top k of each ``query``."""
        return self._scores[query, -1]

    def note(self, query: np.ndarray, score: np.ndarray) -> None:
        unique_queries = np.unique(query)
        top = self._scores.shape[1]
        query_ids = np.append(unique_queries.repeat(top), query)
        scores = np.append(self._scores[unique_queries], score)
        order = np.lexsort([-scores, query_ids])
        self._scores[unique_queries] = scores[order][
            positions_within_runs(query_ids[order]) < top
        ].reshape(-1, top)


class Hits(NamedTuple):
    """Scored documents, identified by their shard-local ids."""

    query: np.ndarray
    doc: np.ndarray
    score: np.ndarray


class _CandidateIntervals(NamedTuple):
    """Unexpanded intervals. Each has ``n_ranges`` posting ranges, one per list that overlaps it."""

    query: np.ndarray
    bound: np.ndarray
    peak_doc: np.ndarray
    n_ranges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> _CandidateIntervals:
        range_indices = np.flatnonzero(mask.repeat(self.n_ranges))
        interval_columns = (column[mask] for column in self[:-2])
        return _CandidateIntervals(
            *interval_columns, self.starts[range_indices], self.ends[range_indices]
        )

    def in_better_half(self) -> np.ndarray:
        """Return a mask selecting the top half of each query's intervals by upper bound."""
        order = np.lexsort([-self.bound, self.query])
        in_top_half = np.empty(len(self.query), bool)
        query = self.query[order]
        in_top_half[order] = (
            2 * positions_within_runs(query) < np.bincount(query)[query]
        )
        return in_top_half


class ImpactPostingLists:
    """Posting lists by descending ``lengths``, each with ascending ``docs`` and their impacts."""

    def __init__(
        self, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int
    ):
        self._offsets = lengths_to_offsets(lengths)
        self._docs = docs
        self._impacts = impacts
        self._keys = (np.arange(len(lengths)) * n_docs).repeat(lengths) + docs
        # Break impact ties randomly so that a run of duplicates is split near its middle.
        tiebreakers = np.random.default_rng(0).permutation(n_docs)
        self._lot_bits = n_docs.bit_length()
        self._doc_of_lot = np.argsort(tiebreakers)
        self._maxima = RangeMaxTable(
            impacts << self._lot_bits | tiebreakers[docs], lengths
        )

    def search(
        self, query: np.ndarray, list_ids: np.ndarray, top_k: TopKScores
    ) -> Hits:
        """Return hits that reach the ``top_k`` threshold, for (query, list) pairs sorted by query.

        Each iteration expands the top half of every query's intervals to amortise NumPy overhead.
        """
        hits = [Hits(query[:0], query[:0], query[:0])]
        frontier = self._bounded(
            query, query, self._offsets[list_ids], self._offsets[list_ids + 1]
        )
        frontier = frontier.where(frontier.bound >= top_k.needed(frontier.query))
        while len(frontier.query):
            should_expand = frontier.in_better_half()
            scored, children = self._split(frontier.where(should_expand))
            is_hit = scored.score >= top_k.needed(scored.query)
            hits.append(Hits(*(column[is_hit] for column in scored)))
            top_k.note(hits[-1].query, hits[-1].score)
            remaining = frontier.where(
                ~should_expand & (frontier.bound >= top_k.needed(frontier.query))
            )
            children = children.where(children.bound >= top_k.needed(children.query))
            frontier = _CandidateIntervals(
                *map(np.concatenate, zip(remaining, children))
            )
        return Hits(*map(np.concatenate, zip(*hits)))

    def _split(
        self, intervals: _CandidateIntervals
    ) -> tuple[Hits, _CandidateIntervals]:
        """Score each interval's maximum-impact document and split the interval around it."""
        n_intervals = len(intervals.query)
        starts = intervals.starts
        interval_ids = np.arange(n_intervals).repeat(intervals.n_ranges)
        target_keys = (
            self._keys[starts] - self._docs[starts] + intervals.peak_doc[interval_ids]
        )
        split_points = np.searchsorted(self._keys, target_keys)
        has_posting = self._keys.take(split_points, mode="clip") == target_keys
        impacts = self._impacts.take(split_points, mode="clip") * has_posting
        scores = np.add.reduceat(impacts, lengths_to_offsets(intervals.n_ranges)[:-1])
        children = self._bounded(
            np.tile(intervals.query[interval_ids], 2),
            np.append(interval_ids, interval_ids + n_intervals),
            np.append(starts, split_points + has_posting),
            np.append(split_points, intervals.ends),
        )
        return Hits(intervals.query, intervals.peak_doc, scores), children

    def _bounded(
        self,
        query: np.ndarray,
        interval_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> _CandidateIntervals:
        """Build one candidate per run of equal ``interval_ids``, unless all its ranges are empty."""
        non_empty = np.flatnonzero(starts < ends)
        run_starts = np.flatnonzero(is_run_start(interval_ids[non_empty]))
        query = query[non_empty[run_starts]]
        starts = starts[non_empty]
        ends = ends[non_empty]
        maxima = self._maxima.of(starts, ends)
        upper_bound = np.add.reduceat(maxima >> self._lot_bits, run_starts)
        tiebreaker = np.maximum.reduceat(maxima, run_starts) & (
            (1 << self._lot_bits) - 1
        )
        n_ranges = np.diff(run_starts, append=len(non_empty))
        return _CandidateIntervals(
            query, upper_bound, self._doc_of_lot[tiebreaker], n_ranges, starts, ends
        )
