"""Build a prefix trie over conversations to find shared opening turns.

Most prefixes are unique to one conversation. When a count-min sketch proves a prefix unique, its
descendant nodes are built without a shuffle. Only potentially shared prefixes are shuffled, each
with its next turn, and grouped exactly.

Subtree totals need no level-by-level traversal. A conversation duplicates earlier ones up to some
depth and is the first member of every deeper node, so its contribution can be computed once and
applied to every node on its path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from pricewright.llm.count_min import build_duplicate_filter
from pricewright.llm.prefix_digests import compute_prefix_digests, segment
from pricewright.runtime import materialize

_NODE_TOTAL_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes")
# Salt buckets for the parent lookup, to limit join skew when a node has many children.
_SIBLING_GROUPS = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """Trie nodes, split into exactly ``grouped`` nodes and single-conversation ``tails``.

    A node is a distinct sequence of opening turns, and its members are the conversations that start
    with it. It is keyed by ``conv_id`` (its smallest member id) and ``depth`` (0 for the root).
    Each node has ``parent_conv_id``, ``n_children`` and ``n_convs`` members, of which ``n_ends``
    end there. ``n_leaves`` counts the leaves of the subtree rooted at the node, and ``saved_bytes``
    is the UTF-8 text saved by storing each node of that subtree once.

    ``endings`` has one row per conversation (``member_id``) that ends at a grouped node.
    """

    grouped: DataFrame
    tails: DataFrame
    endings: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.grouped.unionByName(self.tails)


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    max_sketch_bytes: int = 128 << 20,
) -> PrefixTrie:
    """Build a trie from ``turns`` with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash. A null role or
    text is treated as empty, texts are compared in full, and a duplicate row counts as another
    turn. Rows with a null ``conv_id`` and extra columns are ignored. ``conv_ids`` may list
    conversations with no turns, which end at the root. With no conversations there is no root.
    ``max_sketch_bytes`` limits the size of the broadcast sketch and does not affect the nodes.
    """
    prefixes = materialize(compute_prefix_digests(turns))
    may_be_duplicate = build_duplicate_filter(
        prefixes, col("node.high"), prefixes.count(), max_sketch_bytes
    )
    parent_may_be_shared = (col("depth") == 1) | may_be_duplicate(col("parent.high"))
    members = materialize(
        prefixes.where(parent_may_be_shared).union(
            _root_memberships(prefixes, conv_ids)
        )
    )
    nodes = materialize(_with_subtree_totals(members))
    tails = prefixes.where(~parent_may_be_shared).selectExpr(
        "conv_id",
        "depth",
        "conv_id AS parent_conv_id",
        "1L AS n_convs",
        "bigint(depth = n_turns) AS n_ends",
        "bigint(depth < n_turns) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_bytes",
    )
    terminal_members = members.where("depth = n_turns").selectExpr(
        "node", "depth", "conv_id AS member_id"
    )
    endings = _with_first_member(
        terminal_members, "node", "member_id", nodes
    ).selectExpr("first_member AS conv_id", "depth", "member_id")
    return PrefixTrie(_link_parent_nodes(nodes), tails, endings)


def _root_memberships(prefixes: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one root membership row per conversation, in the column order of ``prefixes``."""
    conv_sizes = prefixes.where("depth = 1").select("conv_id", "n_turns", "all_bytes")
    if conv_ids is not None:
        distinct_ids = conv_ids.select(col("conv_id").cast("long")).dropna().distinct()
        conv_sizes = conv_sizes.join(distinct_ids, "conv_id", "full").fillna(0)
    root_exprs = "0L", "named_struct('high', 0L, 'low', 0L)", "NULL", "0L"
    return conv_sizes.selectExpr("conv_id", *root_exprs, "n_turns", "all_bytes")


def _with_subtree_totals(members: DataFrame) -> DataFrame:
    """Aggregate memberships into one row per node, with subtree totals.

    Each leaf is attributed to its first member, and duplicate bytes to a node's other members.
    """
    member_aggs = (
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        expr("count_if(depth = n_turns) AS n_ends"),
    )
    first_member_stats = (
        members.groupBy("node", "bytes_before")
        .agg(*member_aggs, min_by("n_turns", "conv_id").alias("n_turns"))
        .groupBy("conv_id", "n_turns")
        .agg(
            F.min("bytes_before").alias("repeated_bytes"),
            expr("bool_or(n_convs IN (1, n_ends)) AS has_leaf"),
        )
        .withColumn("segment", explode(sequence(lit(0), segment("n_turns", members))))
        .drop("n_turns")
    )
    saved_bytes_sql = "greatest(coalesce(repeated_bytes, all_bytes) - bytes_before, 0)"
    return (
        members.withColumn("segment", segment("depth", members))
        .join(first_member_stats, ["conv_id", "segment"], "left")
        .groupBy("node", "parent", "depth")
        .agg(
            *member_aggs,
            count_if("has_leaf").alias("n_leaves"),
            expr(f"sum({saved_bytes_sql}) AS saved_bytes"),
        )
    )


def _link_parent_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``n_children`` to each grouped node.

    The fallbacks hold because an ungrouped parent, or a node with an ungrouped child, has exactly
    one member.
    """
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return (
        _with_first_member(nodes, "parent", "conv_id", nodes)
        .join(child_counts, "node", "left")
        .withColumns(
            {
                "parent_conv_id": expr(
                    "IF(depth = 0, NULL, coalesce(first_member, conv_id))"
                ),
                "n_children": expr("coalesce(n_children, n_convs - n_ends)"),
            }
        )
        .select("conv_id", "depth", "parent_conv_id", *_NODE_TOTAL_COLUMNS)
    )


def _with_first_member(
    df: DataFrame, digest_col: str, salt_by: str, nodes: DataFrame
) -> DataFrame:
    """Add the ``first_member`` of the node in ``digest_col``, salting the join to handle skew."""
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), _SIBLING_GROUPS))
    first_members = nodes.select("node", "conv_id").toDF(digest_col, "first_member")
    salted_lookup = (
        salted.select(digest_col, "salt").distinct().join(first_members, digest_col)
    )
    return salted.join(salted_lookup, [digest_col, "salt"], "left").drop("salt")
