"""Tests comparing SimHash fingerprints, pairs and groups with a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import xxhash

from pricewright.llm import simhash
from pricewright.llm.components import connected_components
from tests.llm.corpus import (
    ascii_lower,
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
    generate_text,
    split_on_whitespace,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bit.count("1") > len(hashes)] for bit in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 3
) -> set[tuple[int, int]]:
    candidates = combinations(sorted(set(fingerprints)), 2)
    return {
        (a, b)
        for a, b in candidates
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    }


def test_groups_match_brute_force(spark):
    near_duplicates = (
        (1000 - n, f"{generate_text(77, 700)} {generate_text(n + 300, n % 9)}")
        for n in range(60)
    )
    docs = [*make_edge_case_docs(), *near_duplicates]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(roots.values())) < len(roots) - 10
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (doc[0], fp) for doc, fp in zip(docs, fingerprints) if doc[0]
    ):
        min_doc_ids.setdefault(roots[fp], doc_id)
    rows = simhash.near_duplicate_groups(numbered(spark, docs, "fingerprint")).collect()
    assert Counter(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    ) == (
        Counter(
            (doc[0], fp, min_doc_ids.get(roots[fp]))
            for doc, fp in zip(docs, fingerprints)
        )
    )


@pytest.mark.parametrize(("max_distance", "n_segments"), [(3, 2), (4, 2), (5, 4)])
def test_probing_matches_brute_force_on_skewed_buckets(spark, max_distance, n_segments):
    rng = random.Random(0)
    bit_masks = [*(1 << bit for bit in range(0, 63, 4)), 1 << 31, -(1 << 63)]
    centres = (0, -1, rng.getrandbits(63))
    fingerprints = {
        c ^ sum(rng.sample(bit_masks, rng.randrange(5)))
        for c in centres
        for _ in range(150)
    }
    df = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    rows = simhash.find_similar_fingerprints(
        df, max_distance, n_segments, tile_rows=8
    ).collect()
    actual = {
        tuple(sorted((row.fingerprint, other)))
        for row in rows
        for other in row.neighbours
    }
    assert actual == find_near_duplicate_pairs(fingerprints, max_distance)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(-600, 20), 600)
    star_edges = ((999, n) for n in range(100, 400))
    cycle_edges = pairwise([50, 51, 52, 50, 50])
    edges = [*pairwise(path_nodes), *star_edges, *cycle_edges]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["node", "other"])
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


def test_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (9, None),
    ]
    rows = collect_in_input_order(
        simhash.drop_near_duplicates(numbered(spark, [*docs, (8, " ")]))
    )
    assert [row["place"] for row in rows] == [1, 4, 7]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_docs_df(spark, [])).count() == 0
