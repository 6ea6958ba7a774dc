"""Detect license texts and notices using the Dice coefficient of word bigram sets."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array, struct

from pricewright.llm.documents import expand_struct
from pricewright.llm.hashing import argsort_hashes, mix64, is_run_start
from pricewright.llm.license_templates import standard_templates
from pricewright.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    group_values_by_text,
    map_texts,
    lengths_to_offsets,
    make_struct_array,
)

# Spelling variants mapped to their canonical form.
_SPELLING_NORMALIZATIONS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}
# Consecutive unknown bigrams allowed in a run of template bigrams: none, or enough for a name.
_BIGRAM_RUN_GAPS = (0, 8)
# Longer templates are indexed separately, as their many common bigrams would mask short notices.
_SHORT_TEMPLATE_CHARS = 4_000
# A license text names itself in its opening words; later text may refer to other licenses.
_LICENSE_NAME_WORDS = 48
# Patterns for the license version and variant keywords, applied to normalized text.
_VERSION_PATTERN = re.compile(
    rb"\b(?:v|version|license|apache|cc0|[al]?gpl|mpl|bsd|by|nc|nd|sa|attribution|noncommercial"
    rb"|noderivatives|sharealike) v?(\d)(?: ([1-9]))?\b"
)
_VARIANT_PATTERN = re.compile(
    rb"\b(?:lesser|affero|library(?= general)|nc|nd|sa|noncommercial|noderivatives|sharealike)\b"
)
_MAX_TEMPLATE_CHARS = 16 << 20
_MATCHES_TYPE = (
    "array<struct<license: string, dice: double, start: bigint, end: bigint>>"
)


class _TemplateMatch(NamedTuple):
    """A template match covering the word range ``[first, end)``."""

    first: int
    end: int
    license: str
    dice: float
    n_shared: int


class _LicenseQualifiers(NamedTuple):
    """The version and variant keywords that distinguish closely related licenses."""

    version: tuple[bytes, ...] | None
    variants: frozenset[bytes]

    @classmethod
    def of(cls, words: TokenizedTexts, first: int, end: int) -> _LicenseQualifiers:
        prefix = slice(first, min(end, first + _LICENSE_NAME_WORDS))
        spans = zip(words.starts[prefix], words.ends[prefix])
        prefix_text = b" ".join(words.data[start:stop] for start, stop in spans)
        version = _VERSION_PATTERN.search(prefix_text.replace(b"licence", b"license"))
        return cls(
            version and version.groups(),
            frozenset(_VARIANT_PATTERN.findall(prefix_text)),
        )

    def agrees_with(self, other: _LicenseQualifiers) -> bool:
        versions = {self.version, other.version} - {None}
        return len(versions) < 2 and self.variants == other.variants


@dataclass(frozen=True)
class _TemplateIndex:
    """Template bigram sets in ascending order of size, along with their union."""

    licenses: list[str]
    namings: list[_LicenseQualifiers]
    bigram_sets: list[frozenset[int]]
    sizes: np.ndarray
    known: pa.Array

    @classmethod
    def of(cls, templates: Sequence[tuple[str, str]]) -> _TemplateIndex:
        words = TokenizedTexts.of(
            pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC_TABLE
        )
        bigrams = _hash_bigrams(words).tolist()
        bigram_sets = [
            frozenset(bigrams[start : max(start, end - 1)])
            for start, end in pairwise(words.bounds)
        ]
        order = sorted(range(len(bigram_sets)), key=lambda k: len(bigram_sets[k]))
        return cls(
            [templates[k][0] for k in order],
            [_LicenseQualifiers.of(words, *words.bounds[k : k + 2]) for k in order],
            [bigram_sets[k] for k in order],
            np.array([len(bigram_sets[k]) for k in order]),
            pa.array(frozenset().union(*bigram_sets), pa.uint64()),
        )

    def matches(
        self,
        words: TokenizedTexts,
        bigrams: np.ndarray,
        is_first_seen: np.ndarray,
        min_dice: float,
    ) -> Iterator[_TemplateMatch]:
        """Yield each passage-template pair that reaches ``min_dice`` and has compatible qualifiers."""
        is_known = pc.is_in(bigrams, self.known).to_numpy(zero_copy_only=False)
        passages = _prefilter_passages(
            _candidate_passages(words, is_known),
            is_first_seen,
            is_known,
            min_dice,
            self.sizes[0],
        )
        ratio = _min_size_ratio(min_dice)
        for first, end in passages.T.tolist():
            passage_bigrams = set(bigrams[first : end - 1].tolist())
            for k in range(
                *np.searchsorted(
                    self.sizes,
                    [len(passage_bigrams) * ratio, len(passage_bigrams) / ratio],
                )
            ):
                n_shared = len(passage_bigrams & self.bigram_sets[k])
                dice = 2 * n_shared / (len(passage_bigrams) + len(self.bigram_sets[k]))
                if dice >= min_dice and self.namings[k].agrees_with(
                    _LicenseQualifiers.of(words, first, end)
                ):
                    yield _TemplateMatch(first, end, self.licenses[k], dice, n_shared)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.85,
) -> DataFrame:
    """Add ``license_matches`` and a sorted array of the distinct matched ``licenses`` to ``docs``.

    ``templates`` holds ``(license, text)`` pairs and defaults to the standard templates. They are
    compared with the whole text, each paragraph, each line and each run of template bigrams, which
    catches notices inside sentences and headers above source code. ASCII case, punctuation, comment
    markers and British spelling are ignored. A passage does not match a template if it names a
    different version or variant, such as Lesser or NonCommercial.

    Each match is ``(license, dice, start, end)``, with offsets in code points. When matches overlap,
    the one with the highest product of Dice coefficient and shared bigram count is kept. Ties are
    broken by earliest passage, then by license in ascending order.

    Null and empty texts have no matches. Each row is scanned independently and in full, so IDs may
    be null or duplicated. Other columns are preserved unless an output column has the same name.
    Empty input yields empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}")
    templates = standard_templates() if templates is None else templates
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates go to every task, and may hold {_MAX_TEMPLATE_CHARS} characters"
        )
    short_templates = [
        template for template in templates if len(template[1]) <= _SHORT_TEMPLATE_CHARS
    ]
    long_templates = [
        template for template in templates if len(template[1]) > _SHORT_TEMPLATE_CHARS
    ]
    indexes = [
        _TemplateIndex.of(group) for group in (short_templates, long_templates) if group
    ]
    matches = map_texts(
        lambda texts: _scan_licenses(texts, indexes, min_dice), _MATCHES_TYPE
    )
    scanned = expand_struct(docs, struct(matches.alias("license_matches")))
    return scanned.withColumn(
        "licenses", sort_array(array_distinct("license_matches.license"))
    )


def _min_size_ratio(min_dice: float) -> float:
    """Return the fraction of the larger set that an intersection must exceed to reach ``min_dice``."""
    return min_dice / (2 - min_dice) * (1 - 1e-9)


def _hash_bigrams(words: TokenizedTexts) -> np.ndarray:
    """Hash each pair of adjacent words after normalizing spelling."""
    hashes = words.hashes.copy()
    spelling_hashes = TokenizedTexts.of(
        pa.array(map(" ".join, _SPELLING_NORMALIZATIONS.items())), ALPHANUMERIC_TABLE
    ).hashes
    for variant, canonical in spelling_hashes.reshape(-1, 2):
        hashes[hashes == variant] = canonical
    return mix64(hashes[:-1]) + hashes[1:]


def _scan_licenses(
    texts: pa.Array, indexes: list[_TemplateIndex], min_dice: float
) -> pa.ListArray:
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    bigrams = _hash_bigrams(words)
    order = argsort_hashes(bigrams)
    is_first_seen = np.zeros(len(bigrams), bool)
    is_first_seen[order] = is_run_start(bigrams[order])
    candidates = [
        match
        for index in indexes
        for match in index.matches(words, bigrams, is_first_seen, min_dice)
    ]
    matches = _select_non_overlapping_matches(candidates, len(words.starts))
    first = np.array([match.first for match in matches], np.int64)
    start, end = words.spans(
        first, np.array([match.end for match in matches], np.int64)
    )
    match_structs = make_struct_array(
        license=pa.array([match.license for match in matches], pa.string()),
        dice=pa.array([match.dice for match in matches], pa.float64()),
        start=start,
        end=end,
    )
    return group_values_by_text(words.text_of(first), match_structs, len(texts))


def _candidate_passages(words: TokenizedTexts, is_known: np.ndarray) -> np.ndarray:
    """Return the word ranges of all texts, paragraphs, lines and runs of known bigrams."""
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    paragraph_starts = line_starts[1:][np.diff(line_starts) == 0]
    passages = []
    for starts in (words.bounds, paragraph_starts, line_starts):
        boundaries = np.union1d(words.bounds, starts)
        passages.append([boundaries[:-1], boundaries[1:]])
    known_idx = np.flatnonzero(is_known)
    known_idx = known_idx[words.text_of(known_idx) == words.text_of(known_idx + 1)]
    for gap in _BIGRAM_RUN_GAPS if len(known_idx) else ():
        is_break = (np.diff(known_idx) > gap + 1) | (
            np.diff(words.text_of(known_idx)) > 0
        )
        passages.append(
            [
                known_idx[np.append(True, is_break)],
                known_idx[np.append(is_break, True)] + 2,
            ]
        )
    return np.hstack(passages)


def _prefilter_passages(
    passages: np.ndarray,
    is_first_seen: np.ndarray,
    is_known: np.ndarray,
    min_dice: float,
    min_template_size: int,
) -> np.ndarray:
    """Return the distinct passages with enough known bigrams, and few enough unknown ones, to match.

    Known bigrams count at every occurrence and unknown bigrams only once in the whole batch, so the
    filter has no false negatives.
    """
    first, end = passages
    prefix_sums = map(lengths_to_offsets, (is_known, is_first_seen & ~is_known))
    n_known, n_unknown = (
        prefix_sum[end - 1] - prefix_sum[first] for prefix_sum in prefix_sums
    )
    is_candidate = n_known > _min_size_ratio(min_dice) * (n_known + n_unknown).clip(
        min_template_size
    )
    return np.unique(passages[:, is_candidate], axis=1)


def _select_non_overlapping_matches(
    candidates: list[_TemplateMatch], n_words: int
) -> list[_TemplateMatch]:
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        candidates, key=lambda match: (-match.dice * match.n_shared, match)
    ):
        if not is_covered[match.first : match.end].any():
            is_covered[match.first : match.end] = True
            selected.append(match)
    return sorted(selected)
