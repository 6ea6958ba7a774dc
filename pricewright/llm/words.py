"""Vectorized tokenization and hashing of Arrow batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pricewright.llm.documents import WHITESPACE, text_or_empty
from pricewright.llm.hashing import GOLDEN_RATIO, mix64

# Lookup tables mapping word bytes to 1 and delimiters to 0. Both map all non-ASCII bytes to 1.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing the hashes of its 8-byte chunks.

    ``data`` must have at least eight bytes of padding after the last range.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
    )
    return hashes


def group_values_by_text(
    text_idx: np.ndarray, values: pa.Array, n_texts: int
) -> pa.ListArray:
    """Group ``values`` into one list per text. They must be sorted by ``text_idx``."""
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about ``slice_bytes`` each, to bound a task's memory use."""
    slice_idx = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_idx)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply_in_slices, result_type)(text_or_empty())


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words stored as byte ranges in a shared buffer.

    ``data`` holds the UTF-8 texts with ASCII letters lowercased, each followed by a newline.
    Text ``k`` starts at byte ``text_starts[k]``, and its word indices run from ``bounds[k]`` to
    ``bounds[k + 1]`` (exclusive).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_table: bytes) -> TokenizedTexts:
        """Tokenize non-null ``texts`` into maximal runs of the bytes flagged in ``byte_table``."""
        joined = b"\n".join(
            [*texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).lower()
        is_word_byte = np.frombuffer(joined.translate(byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        bounds = np.searchsorted(starts, text_starts)
        return cls(np.frombuffer(joined, np.uint8), text_starts, starts, ends, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_spans(self.data, self.starts, self.ends)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word, remixed to differ from whole-word hashes."""
        ends = np.minimum(self.ends, self.starts + n_bytes)
        return mix64(hash_spans(self.data, self.starts, ends))

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def offsets_in_texts(
        self, text_idx: np.ndarray, byte_offsets: list[np.ndarray]
    ) -> np.ndarray:
        """Convert rows of ``byte_offsets`` in ``data`` to code point offsets within each text."""
        byte_offsets = np.stack([self.text_starts[text_idx], *byte_offsets])
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        code_points = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        return code_points[1:] - code_points[0]

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the start and end code point offsets of each word range within its text."""
        return self.offsets_in_texts(
            self.text_of(start), [self.starts[start], self.ends[end - 1]]
        )
