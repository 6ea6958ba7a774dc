"""Tests comparing the conversation trie with a dict-based reference. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from pricewright.llm import queries
from pricewright.llm.count_min import build_duplicate_filter
from pricewright.llm.prefix_digests import MAX_SEGMENT_TURNS
from pricewright.llm.prefix_trie import build_trie

Conversations = dict[int, list[tuple[str | None, str | None]]]

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
GREETING = [("system", "Be brief."), ("user", "héllo")]


def conversations() -> Conversations:
    rng = random.Random(0)
    choices = [
        ("user", "a"),
        ("user", "bb"),
        ("bot", "a"),
        (None, None),
        ("", ""),
        ("use", "ra"),
    ]
    long_conv = [("user", f"line {n % 7}") for n in range(45)]
    return {
        **{n: rng.choices(choices, k=rng.randint(1, 7)) for n in range(-20, 100)},
        **{
            n: [*GREETING, *(("bot", f"{n} {k}") for k in range(n % 6))]
            for n in range(100, 160)
        },
        **dict.fromkeys((-(2**40), 2**62), GREETING),
        200: long_conv,
        201: [*long_conv[:33], ("bot", "x" * 300_000), ("user", "oh")],
        202: long_conv,
        199: long_conv[:20],
        -50: [],
        300: [],
    }


def make_turns_df(spark, convs: Conversations):
    rows = [
        (conv_id, 3 * i if i else None, *turn)
        for conv_id, turns in convs.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    conflicting_cols = (
        "depth",
        "node",
        "parent",
        "rank",
        "count",
        "n_bytes",
        "hash_high",
        "segment",
    )
    df = spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(3)
    return df.withColumns(dict.fromkeys(conflicting_cols, lit("other")))


def make_trie(spark, convs: Conversations, **kwargs):
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in convs], "conv_id long"
    ).coalesce(1)
    return build_trie(make_turns_df(spark, convs), ids_df, **kwargs)


def reference_report(convs: Conversations) -> Counter:
    paths = {
        c: tuple((role or "", text or "") for role, text in turns)
        for c, turns in convs.items()
    }
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    rows = Counter()
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        n_leaves = sum(not n_children[other] for other in subtree)
        saved_bytes = sum(
            (len(ids_by_prefix[k]) - 1) * len(k[-1][1].encode()) for k in subtree if k
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[
            conv_ids[0],
            len(node),
            parent,
            len(conv_ids),
            n_children[node],
            n_leaves,
            saved_bytes,
            digest,
        ] += 1
    return rows


def report(trie) -> Counter:
    return Counter(map(tuple, queries.trie_report(trie).collect()))


def test_trie_matches_reference_and_tails_are_not_shuffled(spark):
    trie = make_trie(spark, conversations())
    expected = reference_report(conversations())
    assert report(trie) == expected
    n_unshared_parents = sum(
        n_convs == n_children == 1 for _, _, _, n_convs, n_children, *_ in expected
    )
    assert 0.95 * n_unshared_parents < trie.tails.count() <= n_unshared_parents
    assert "Exchange" not in trie.tails._jdf.queryExecution().executedPlan().toString()
    assert trie.nodes.agg(F.sum("n_ends")).first()[0] == len(conversations())


def test_undersized_sketch_and_short_segments_do_not_change_trie(
    spark, set_limit, monkeypatch
):
    set_limit(MAX_SEGMENT_TURNS, 4)
    monkeypatch.setattr(queries, "_IDS_PER_RUN_BITS", 2)
    trie = make_trie(spark, conversations(), max_sketch_bytes=200)
    assert report(trie) == reference_report(conversations())


@pytest.mark.parametrize(
    "convs", [{}, {3: [], 4: []}, {5: GREETING}], ids=["none", "mute", "one"]
)
def test_minimal_tries_match_reference(spark, convs):
    assert report(make_trie(spark, convs)) == reference_report(convs)


def test_handles_tied_turns_duplicate_turns_and_null_conv_ids(spark):
    tied = [(0, "user", "a"), (0, "user", "b"), (0, "user", "b")]
    rows = [
        *((1, *turn) for turn in tied),
        *((2, *turn) for turn in tied[::-1]),
        (None, *tied[0]),
    ]
    nodes = build_trie(spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(2)).nodes
    assert sorted(
        map(tuple, nodes.select("depth", "n_convs", "saved_bytes").collect())
    ) == [
        (0, 2, 3),
        (1, 2, 3),
        (2, 2, 2),
        (3, 2, 1),
    ]


@pytest.mark.parametrize(("max_bytes", "most_false"), [(1 << 20, 0.02), (2_000, 0.95)])
def test_duplicate_filter_has_full_recall_and_bounded_false_positives(
    spark, max_bytes, most_false
):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, id % 900, id) AS digest"
    )
    may_be_duplicate = build_duplicate_filter(df, col("digest"), 30_000, max_bytes)
    pass_rate = avg(may_be_duplicate(col("digest")).cast("int"))
    pass_rates = dict(df.groupBy(col("digest") % 3 == 0).agg(pass_rate).collect())
    assert pass_rates[True] == 1 and pass_rates[False] < most_false
