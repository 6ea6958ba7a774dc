"""Tests for sequence packing using hand-computed bins and token round trips."""

from __future__ import annotations

import base64
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from pricewright.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    transformer_costs,
)
from pricewright.llm.tokens import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_docs_df, numbered, make_edge_case_docs

COSTS = transformer_costs((64, 256, 1024), overhead=16, attention_parity=4096)


@pytest.fixture(scope="module")
def vocabulary_path(tmp_path_factory) -> str:
    """Write a small synthetic vocabulary of all single bytes and a few merges."""
    merges = (
        b"ka",
        b"lo",
        b" ka",
        b"  ",
        b"\n ",
        b" \n",
        b"a ",
        b"'s",
        "é".encode(),
        b" \xc2",
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    path = tmp_path_factory.mktemp("vocabulary") / "small.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    return str(path)


@pytest.mark.parametrize(
    ("lengths", "costs", "expected"),
    [
        ([8, 6, 3, 1], {10: 10}, [(10, [0]), (10, [1, 2, 3])]),
        ([3, 3, 3, 3], {4: 5, 10: 10}, [(10, [0, 1, 2]), (4, [3])]),
        ([3, 3, 9], {4: 2, 10: 10}, [(10, [2]), (4, [0]), (4, [1])]),
        ([6, 6], {6: 7, 10: 10}, [(6, [0]), (6, [1])]),
        ([], {4: 1}, []),
    ],
    ids=["tightest bin", "cheap large bin", "cheap small bin", "downsized", "nothing"],
)
def test_bins_match_hand_computed_examples(lengths, costs, expected):
    assert best_fit_decreasing(lengths, costs) == expected


def reference_best_fit(lengths: list[int], costs: dict) -> list[tuple[int, list[int]]]:
    pending, bins = sorted(enumerate(lengths), key=lambda item: -item[1]), []
    while pending:
        remaining_length, (item, length) = sum(
            length for _, length in pending
        ), pending.pop(0)
        if not (candidates := [b for b in bins if b["room"] >= length]):
            sizes = (size for size in sorted(costs) if size >= length)
            size = min(
                sizes, key=lambda size: costs[size] / min(size, remaining_length)
            )
            bins += (candidates := [{"size": size, "room": size, "items": []}])
        best_bin = min(candidates, key=lambda b: b["room"])
        best_bin["room"] -= length
        best_bin["items"].append(item)
    feasible_sizes = (
        [n for n in sorted(costs) if n >= b["size"] - b["room"]] for b in bins
    )
    return [
        (min(sizes, key=costs.get), b["items"])
        for sizes, b in zip(feasible_sizes, bins)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_bins_match_reference_best_fit(seed):
    rng = random.Random(seed)
    costs = {size: rng.randint(1, 3) * size + rng.randrange(9) for size in (8, 20, 50)}
    lengths = [rng.randint(1, rng.choice([5, 20, 50])) for _ in range(150)]
    assert best_fit_decreasing(lengths, costs) == reference_best_fit(lengths, costs)


def test_duplicate_rows_are_distributed_across_all_groups(spark, vocabulary_path):
    packed = pack_documents(
        make_docs_df(spark, [(1, "ka")] * 2_000), COSTS, vocabulary_path, 256 * 200
    )
    group_sizes = Counter()
    for row in packed.collect():
        group_sizes[row.sequence_id >> 32] += len(row.doc_ids)
    assert (
        group_sizes.total() == 2_000
        and len(group_sizes) == 10
        and max(group_sizes.values()) < 260
    )


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng, costs = random.Random(0), transformer_costs()
    lengths = [min(int(rng.lognormvariate(6.5, 1)) + 1, 8192) for _ in range(3000)]
    mixed_bins = best_fit_decreasing(lengths, costs)
    fixed_bins = best_fit_decreasing(lengths, {8192: costs[8192]})
    assert (
        sum(costs[capacity] for capacity, _ in mixed_bins)
        < len(fixed_bins) * costs[8192]
    )
    assert sum(lengths) > 0.99 * sum(capacity for capacity, _ in mixed_bins)


def test_deduplicated_batch_encoding_matches_per_text_encoding(vocabulary_path):
    rng = random.Random(0)
    parts = [" ", " ", "\n", "ka", "é", "'s", "\xa0", "1", ".", "\x1f", "漢"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(2000)]
    vocabulary = Vocabulary.read(vocabulary_path)
    expected = [[*vocabulary.encoding.encode_ordinary(text), 266] for text in texts]
    assert [ids.tolist() for ids in vocabulary.encode(pa.array(texts))] == expected


@pytest.mark.parametrize(
    "text", [" " * 1_500_000 + "ka", "ka" * 500_000], ids=["gap", "word"]
)
def test_very_long_whitespace_run_or_word_round_trips(vocabulary_path, text):
    vocabulary = Vocabulary.read(vocabulary_path)
    (ids,) = vocabulary.encode(pa.array([text]))
    assert vocabulary.encoding.decode(ids[:-1].tolist()) == text


def test_every_token_is_packed_once_regardless_of_row_order(spark, vocabulary_path):
    docs = [*make_edge_case_docs(), *[(77, "one row, repeated")] * 400]
    vocabulary = Vocabulary.read(vocabulary_path)
    expected = Counter()
    for doc_id, text in docs:
        ids = (*vocabulary.encoding.encode_ordinary(text or ""), vocabulary.end_token)
        expected.update(
            (doc_id, offset, ids[offset : offset + 1024])
            for offset in range(0, len(ids), 1024)
        )

    packed = pack_documents(
        numbered(spark, docs), COSTS, vocabulary_path, 40_000
    ).toArrow()
    actual = Counter()
    for row in packed.to_pylist():
        assert row["n_tokens"] == len(row["token_ids"]) == sum(row["lengths"])
        assert row["capacity"] == min(size for size in COSTS if size >= row["n_tokens"])
        chunks = zip(
            row["doc_ids"],
            row["doc_offsets"],
            row["lengths"],
            accumulate(row["lengths"]),
        )
        actual.update(
            (d, offset, tuple(row["token_ids"][end - n : end]))
            for d, offset, n, end in chunks
        )
    assert actual == expected
    assert len(packed["sequence_id"].unique()) == len(packed)
    packed_reversed = pack_documents(
        make_docs_df(spark, docs[::-1]), COSTS, vocabulary_path, 40_000
    )
    assert_same_rows(packed_reversed, packed)


def test_empty_input_and_invalid_capacities(spark, vocabulary_path):
    assert (
        pack_documents(make_docs_df(spark, []), vocabulary_path=vocabulary_path).count()
        == 0
    )
    with pytest.raises(ValueError, match="positive"):
        pack_documents(make_docs_df(spark, []), {0: 1.0}, vocabulary_path)
