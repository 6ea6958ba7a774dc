"""Distributed connected components, and a per-key minimum that uses salting to handle skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64

from pricewright.runtime import materialize_as_table

_MIN_SALT_BUCKETS = 256


def salt(spark: SparkSession, column: str) -> Column:
    """Hash ``column`` to a salt that spreads a key's rows across all shuffle partitions."""
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_SALT_BUCKETS
    )
    return pmod(xxhash64(column), n_buckets)


def with_group_minimum(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum of ``value_col`` for each ``key_col``.

    Salted pre-aggregation limits each key's window to one row per salt bucket, regardless of how
    many distinct values the key has.
    """
    salted_df = df.withColumn("group_salt", salt(df.sparkSession, value_col))
    min_df = (
        salted_df.groupBy(key_col, "group_salt")
        .agg(F.min(value_col).alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy(key_col)))
    )
    return salted_df.join(min_df, [key_col, "group_salt"]).drop("group_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Large-star and small-star steps alternate
    until every component is a star, which takes a number of steps logarithmic in its size (Kiveris
    et al., 2014, "Connected Components in MapReduce and Beyond").
    """
    orient_exprs = ("greatest(node, other) AS node", "least(node, other) AS other")
    graph_df = materialize_as_table(
        edges.where("node != other").selectExpr(*orient_exprs).distinct()
    )
    while not _is_star_forest(graph_df):
        graph_df = materialize_as_table(_small_star(_large_star(graph_df)))
    return graph_df.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adj_df = with_group_minimum(_symmetrize_edges(edges), "node", "other")
    return adj_df.where("other > node").selectExpr(
        "other AS node", "least(least, node) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adj_df = with_group_minimum(edges, "node", "other")
    rewired_df = adj_df.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
    return rewired_df.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees_df.where("least < node AND degree > 1").count() == 0
