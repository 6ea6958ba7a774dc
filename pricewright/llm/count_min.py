"""A count-min sketch for identifying digests that are guaranteed to be unique.

The sketch never underestimates a count (Cormode and Muthukrishnan, 2005, "An Improved Data Stream
Summary"), so an estimate of one is exact. Counters therefore saturate at two, and the final sketch
needs one bit per counter. The counters are split into stripes that are aggregated in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pricewright.llm.hashing import mix64

_SKETCH_DEPTH = 3
# Counters per digest in each sketch row. This gives a false positive rate of about 1%.
_COUNTERS_PER_DIGEST = 4
_NUM_STRIPES = 64
_MAX_SKETCH_BYTES = 1 << 30


@dataclass(frozen=True)
class _SketchLayout:
    """Row-major layout with ``width`` counters per row, sampling a ``share`` of the digests."""

    width: int
    share: float

    @property
    def stripe_size(self) -> int:
        return _SKETCH_DEPTH * self.width // _NUM_STRIPES

    def counters(self, digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the sampled ``digests`` and their counter indices in each sketch row."""
        hashes = mix64(digests.to_numpy().view(np.uint64))
        is_sampled = hashes * 2.0**-64 <= self.share
        hashes, indices_by_row = hashes[is_sampled], []
        for row in range(_SKETCH_DEPTH):
            hashes = mix64(hashes)
            indices_by_row.append(
                (hashes % self.width).astype(np.int64) + row * self.width
            )
        return is_sampled, np.stack(indices_by_row)

    def increments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the counter offsets to increment per batch and stripe, each at most twice."""
        for batch in batches:
            indices, counts = np.unique(
                self.counters(batch["digest"])[1], return_counts=True
            )
            stripe_ids, offsets = np.divmod(
                indices.repeat(counts.clip(max=2)), self.stripe_size
            )
            stripes, starts = np.unique(stripe_ids, return_index=True)
            packed = [
                chunk.tobytes()
                for chunk in np.split(offsets.astype(np.uint32), starts)[1:]
            ]
            yield pa.record_batch(
                {"stripe": stripes, "packed": pa.array(packed, pa.binary())}
            )


def build_duplicate_filter(
    df: DataFrame, digest: Column, n_rows: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Sketch the 64-bit ``digest`` of ``n_rows`` rows and return a UDF flagging possible duplicates.

    The broadcast sketch takes 12 bits per input row, capped at ``max_bytes``. Hitting the cap adds
    false positives but never false negatives. If there are more digests than counters in a sketch
    row, only a sample that fits is counted, and all others are flagged as possible duplicates.
    """
    alignment = 8 * _NUM_STRIPES
    max_units = min(max_bytes, _MAX_SKETCH_BYTES) * 8 // _SKETCH_DEPTH // alignment
    width = alignment * max(
        min(math.ceil(n_rows * _COUNTERS_PER_DIGEST / alignment), max_units), 1
    )
    layout = _SketchLayout(width, width / max(n_rows, width))
    schema = "stripe long, packed binary"

    def aggregate_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum one stripe's increments and yield a bitmap of the counters that reached two."""
        counters = np.zeros(layout.stripe_size, np.uint8)
        for batch in batches:
            increment_offsets = np.frombuffer(
                b"".join(batch["packed"].to_pylist()), np.uint32
            )
            offsets, counts = np.unique(increment_offsets, return_counts=True)
            counters[offsets] = np.minimum(counters[offsets] + counts, 2)
        packed = np.packbits(counters > 1, bitorder="little").tobytes()
        yield pa.record_batch({"stripe": batch["stripe"][:1], "packed": [packed]})

    increments_df = df.select(digest.alias("digest")).mapInArrow(
        layout.increments, schema
    )
    bitmap = np.zeros((_NUM_STRIPES, layout.stripe_size // 8), np.uint8)
    stripes_df = increments_df.groupBy("stripe").applyInArrow(aggregate_stripe, schema)
    for stripe, packed in stripes_df.collect():
        bitmap[stripe] = np.frombuffer(packed, np.uint8)
    bitmap_bc = df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def is_possible_duplicate(digests: pa.Array) -> pa.Array:
        is_sampled, indices = layout.counters(digests)
        is_candidate = ~is_sampled
        is_candidate[is_sampled] = (
            bitmap_bc.value[indices >> 3] >> (indices & 7) & 1
        ).all(axis=0)
        return pa.array(is_candidate)

    return arrow_udf(is_possible_duplicate, "boolean")
