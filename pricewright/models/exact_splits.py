"""Distributed exact split finding for tree nodes.

Sorting every feature of every row would shuffle the data once per feature and level. Instead,
rows are first aggregated into narrow histogram buckets. The aggregates give the exact gain at each
bucket boundary and an upper bound on the gain within the bucket. Only the few candidate buckets
that could contain the best split are then aggregated by distinct value.

There are 64 buckets per power of two, so a feature has at most 36,000. A window partition holds
only the distinct values of one candidate bucket in one node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from pricewright.operators.ranking import top_n_per_group
from pricewright.runtime import BROADCAST_ROWS, with_join_hint, materialize
from pricewright.trees.nodes import TIE_TOLERANCE

SPLIT_COLUMNS = ("slot", "value", "next_value", "missing_left")

_MAGNITUDE_SQL = "least(greatest(abs(value), 1e-46), 1e39)"
_BUCKET_SQL = f"int(signum(value) * (floor(log2({_MAGNITUDE_SQL}) * 64) + 10000))"
_BOUND_TOLERANCE = 1e-6
_TOTAL_COLUMNS = ("before_n", "before_sum", "node_n", "node_sum")


@dataclass(frozen=True)
class SplitCriterion:
    """Split gain: ``G * G / (n + penalty)`` summed over both children, minus the parent's."""

    penalty: float
    min_leaf_rows: int
    min_gain: float

    def gain(self, left_n: str, left_sum: str) -> str:
        """Build SQL for the split gain from the left child's totals, ``node_n`` and ``node_sum``."""

        def score(n: str, total: str) -> str:
            return f"pow({total}, 2) / greatest({n} + {self.penalty}D, 1D)"

        right_score = score(f"node_n - ({left_n})", f"node_sum - ({left_sum})")
        return f"({score(left_n, left_sum)} + {right_score} - {score('node_n', 'node_sum')})"

    def allows(self, left_n: str) -> str:
        return (
            f"({left_n} BETWEEN {self.min_leaf_rows} AND node_n - {self.min_leaf_rows})"
        )


def best_splits(
    df: DataFrame, node_key: Sequence[str], criterion: SplitCriterion
) -> DataFrame:
    """Find the best split of each splittable node from the ``target`` and ``features`` columns.

    Each result has the feature's ``slot``, the largest ``value`` in the left child, the following
    ``next_value``, and ``missing_left``. Ties are broken by lowest slot, then lowest value, then
    missing values going left. The closer a node's target sum is to zero, the more buckets are pruned.
    """
    values = df.selectExpr(*node_key, "target", "posexplode(features) AS (slot, value)")
    bucket_key = [*node_key, "slot", "bucket"]
    bucket_exprs = ("*", f"{_BUCKET_SQL} AS bucket")
    candidates = materialize(
        _find_candidate_buckets(values.selectExpr(*bucket_exprs), node_key, criterion)
    )
    hinted_candidates = with_join_hint(candidates, n_candidates := candidates.count())
    if n_candidates <= BROADCAST_ROWS.of(df.sparkSession):
        values = _values_in_bucket_range(candidates, df, node_key)
    bucket_window = (
        f"OVER (PARTITION BY {', '.join(bucket_key)}, missing_left ORDER BY value)"
    )
    splits = (
        values.selectExpr(*bucket_exprs)
        .join(hinted_candidates, bucket_key, "left_semi")
        .groupBy(*bucket_key, "value")
        .agg(F.count("*").alias("n"), F.sum("target").alias("total"))
        .join(hinted_candidates, bucket_key)
        .selectExpr(
            *bucket_key,
            "value",
            f"coalesce(lead(value) {bucket_window}, next_low) AS next_value",
            "missing_left",
            f"before_n + sum(n) {bucket_window} AS left_n",
            f"before_sum + sum(total) {bucket_window} AS left_sum",
            "node_n",
            "node_sum",
        )
        .where(f"next_value IS NOT NULL AND {criterion.allows('left_n')}")
        .selectExpr("*", f"{criterion.gain('left_n', 'left_sum')} AS gain")
    )
    tied_splits = _filter_near_best_splits(
        _filter_near_best_splits(splits, [*bucket_key, "missing_left"]), node_key
    )
    top_splits = top_n_per_group(
        tied_splits, node_key, ["slot", "value", desc("missing_left")], 1
    )
    return top_splits.where(f"best > {criterion.min_gain}").select(
        *node_key, *SPLIT_COLUMNS
    )


def _values_in_bucket_range(
    buckets: DataFrame, df: DataFrame, node_key: Sequence[str]
) -> DataFrame:
    """Select each feature's values in the range of its ``buckets``. Most features have none."""
    value_ranges = buckets.groupBy(*node_key, "slot").agg(
        F.min("low").alias("low"),
        expr("max(coalesce(next_low, double('inf'))) AS high"),
    )
    return (
        df.join(broadcast(value_ranges), list(node_key))
        .where("features[slot] BETWEEN low AND high")
        .selectExpr(*node_key, "target", "slot", "features[slot] AS value")
    )


def _filter_near_best_splits(splits: DataFrame, group_key: Sequence[str]) -> DataFrame:
    best_gain = F.max("gain").over(Window.partitionBy(*group_key))
    is_tied = f"gain > 0 AND gain >= best * (1 - {TIE_TOLERANCE})"
    return splits.withColumn("best", best_gain).where(is_tied)


def _find_candidate_buckets(
    values: DataFrame, node_key: Sequence[str], criterion: SplitCriterion
) -> DataFrame:
    """Return buckets whose upper bound reaches the best boundary gain, with their prefix sums."""
    node_partition = f"PARTITION BY {', '.join(node_key)}"
    feature_window = f"OVER ({node_partition}, slot)"
    running_window = f"OVER ({node_partition}, slot ORDER BY bucket NULLS LAST)"
    missing_directions = "IF(missing_n > 0, array(true, false), array(true))"
    histogram = values.groupBy(*node_key, "slot", "bucket").agg(
        F.count("*").alias("n"),
        F.sum("target").alias("total"),
        expr("sum(greatest(target, 0D)) AS rises"),
        F.min("value").alias("low"),
    )
    bucket_stats = (
        histogram.repartition(*node_key)
        .selectExpr(
            "*",
            f"sum(n) {feature_window} AS node_n",
            f"sum(total) {feature_window} AS node_sum",
            f"sum(IF(bucket IS NULL, n, 0)) {feature_window} AS missing_n",
            f"sum(IF(bucket IS NULL, total, 0D)) {feature_window} AS missing_sum",
            f"sum(n) {running_window} - n AS lower_n",
            f"sum(total) {running_window} - total AS lower_sum",
            f"lead(low) {running_window} AS next_low",
        )
        .where("bucket IS NOT NULL")
        .selectExpr("*", f"explode({missing_directions}) AS missing_left")
        .selectExpr(
            "*",
            "lower_n + IF(missing_left, missing_n, 0) AS before_n",
            "lower_sum + IF(missing_left, missing_sum, 0D) AS before_sum",
        )
    )
    # The gain is convex in the left count and sum, so its maximum is at a corner of their ranges.
    min_rows = criterion.min_leaf_rows
    corner_gains = (
        criterion.gain(
            f"greatest({min_rows}, least({count}, node_n - {min_rows}))", total
        )
        for count in ("before_n + 1", "before_n + n")
        for total in ("before_sum + rises", "before_sum + total - rises")
    )
    is_valid_boundary = f"next_low IS NOT NULL AND {criterion.allows('before_n + n')}"
    boundary_gain = f"IF({is_valid_boundary}, {criterion.gain('before_n + n', 'before_sum + total')}, 0D)"
    return (
        bucket_stats.selectExpr(
            "*", f"max({boundary_gain}) OVER ({node_partition}) AS best"
        )
        .selectExpr("*", f"greatest({', '.join(corner_gains)}) AS bound")
        .where(
            f"bound >= greatest(best, {criterion.min_gain}) * (1 - {_BOUND_TOLERANCE})"
        )
        .select(
            *node_key,
            "slot",
            "bucket",
            "missing_left",
            "low",
            "next_low",
            *_TOTAL_COLUMNS,
        )
    )
