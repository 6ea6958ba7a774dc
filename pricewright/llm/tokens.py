"""Tokenization with a published byte-level BPE vocabulary, loaded from a file of merge ranks."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from pricewright.llm.hashing import factorize_hashes
from pricewright.llm.words import lengths_to_offsets, concat_ranges, hash_spans

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The published pre-tokenization pattern for these vocabularies. Whitespace runs are capped at
# 100,000 characters here, because much longer ones overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"

_SPACE = ord(" ")


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks. They are serialized with the job, so executors do not need the file."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load the vocabulary from ``path``, or from the default file in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        ).read_bytes()
        entries = map(bytes.split, content.splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def end_token(self) -> int:
        """The end-of-document token id, which is the first id after the vocabulary."""
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.end_token)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """An encoder that treats special token strings as ordinary text."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as token ids, followed by the end token.

        No token spans a visible character and the space after it, so texts are split at those
        boundaries and each distinct segment between two splits is encoded only once.
        """
        contents = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([*contents, bytes(8)])
        data = np.frombuffer(joined, np.uint8)
        text_starts = lengths_to_offsets([len(content) + 1 for content in contents])
        splits = (
            np.flatnonzero((data[1:] == _SPACE) & (data[:-1].view(np.int8) > _SPACE))
            + 1
        )
        split_bounds = np.searchsorted(splits, text_starts)
        # Leave the segment after a text's last split empty, because the tail is encoded separately.
        ends = np.roll(splits, -1)
        last_splits = split_bounds[1:][np.diff(split_bounds) > 0] - 1
        ends[last_splits] = splits[last_splits]
        ids, id_offsets = self._encode_stretches(data, splits, ends)

        encoded = []
        for start, content, (first, stop) in zip(
            text_starts, contents, pairwise(split_bounds)
        ):
            end = start + len(content)
            head_end, tail_start = (
                splits[[first, stop - 1]] if stop > first else (end, end)
            )
            head = self._encode(joined[start:head_end])
            tail = self._encode(joined[tail_start:end])
            parts = (
                head,
                ids[id_offsets[first] : id_offsets[stop]],
                tail,
                [self.end_token],
            )
            encoded.append(np.concatenate(parts, dtype=self.id_type, casting="unsafe"))
        return encoded

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.end_token, np.int64)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return lengths

    def _encode(self, content: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(content.decode(), disallowed_special=())

    def _encode_stretches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and each segment's offset into them."""
        unique_idx, codes = factorize_hashes(hash_spans(data, starts, ends))
        lengths = (ends - starts)[unique_idx]
        ids = self._encode(data[concat_ranges(starts[unique_idx], lengths)].tobytes())
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(lengths)
        )
        n_ids = np.diff(bounds)[codes]
        return ids[concat_ranges(bounds[codes], n_ids)], lengths_to_offsets(n_ids)
