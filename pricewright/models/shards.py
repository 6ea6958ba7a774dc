"""Sharded storage and scoring for models with too many nodes for one row.

A sharded model spans several model table rows, each with a contiguous range of trees and identical
values in all other columns. A task processes one *shard*: the model with every other tree replaced
by a zero-valued leaf. Predictions and Shapley values are additive over trees, so Spark sums the
per-shard outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from pricewright.runtime import materialize_lookup, materialize

N_TREES = "size(array_distinct(nodes.tree_no))"
# Model rows are large and readers batch thousands of rows. Small row groups cap the batch size.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Report columns and nested fields that are additive over trees.
_ADDITIVE_COLUMNS = frozenset(
    {"pred", "members", "stages", "preds", "attributions", "expected_value", "n_splits"}
    | {"scored", "details"}
)


def with_shard_metadata(models: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add each shard's ``first_tree`` and its model's ``n_trees``, both counted per member.

    Both are null for unsharded models. If no model is sharded, the input is returned unchanged
    without reading any trees.
    """
    key = list(key)
    sharded_keys = models.groupBy(*key).count().where("count > 1").drop("count")
    if sharded_keys.isEmpty():
        return models
    n_members = (
        "greatest(size(refit_bases), 1)" if "refit_bases" in models.columns else "1"
    )
    models_with_start = models.withColumn("start", array_min("nodes.tree_no"))
    shards = models_with_start.join(materialize_lookup(sharded_keys), key, "semi")
    model_window = Window.partitionBy(*key)
    shard_offsets = shards.selectExpr(
        *key, "start", f"{N_TREES} div {n_members} AS own"
    ).select(
        *key,
        "start",
        (F.sum("own").over(model_window.orderBy("start")) - col("own")).alias(
            "first_tree"
        ),
        F.sum("own").over(model_window).alias("n_trees"),
    )
    return models_with_start.join(
        materialize_lookup(shard_offsets), [*key, "start"], "left"
    ).drop("start")


def sum_shard_outputs(shard_reports: DataFrame) -> DataFrame:
    """Sum the additive columns across shards, grouping by all other columns except ``nodes``.

    Every row with ``nodes`` is preserved, and the sums go on the row with the model's first tree.
    """
    additive_fields = [
        field for field in shard_reports.schema if field.name in _ADDITIVE_COLUMNS
    ]
    group_columns = [
        name
        for name in shard_reports.columns
        if name not in {*_ADDITIVE_COLUMNS, "nodes"}
    ]

    def sum_column(name: str, data_type: DataType) -> Column:
        sorted_values = sort_array(collect_list(name))
        initial_value = lit(None).cast(data_type)
        return aggregate(
            sorted_values,
            initial_value,
            lambda acc, x: coalesce(_add_columns(acc, x, data_type), x),
        )

    sum_exprs = [
        sum_column(field.name, field.dataType).alias(field.name)
        for field in additive_fields
    ]
    if "nodes" not in shard_reports.columns:
        return (
            shard_reports.groupBy(*group_columns)
            .agg(*sum_exprs)
            .select(*shard_reports.columns)
        )
    keyed = materialize(shard_reports).withColumn("model", struct(*group_columns))
    trees = keyed.select("model", "nodes")
    totals = keyed.groupBy("model").agg(*sum_exprs)
    first_shards = totals.join(trees.where("nodes[0].tree_no = 0"), "model", "left")
    rows = first_shards.unionByName(
        trees.where("nodes[0].tree_no > 0"), allowMissingColumns=True
    )
    return rows.select("*", "model.*").select(*shard_reports.columns)


def _add_columns(left: Column, right: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return zip_with(
            left, right, lambda a, b: _add_columns(a, b, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        return left + right
    result = left
    for field in (field for field in data_type if field.name in _ADDITIVE_COLUMNS):
        field_sum = _add_columns(left[field.name], right[field.name], field.dataType)
        result = result.withField(field.name, field_sum)
    return result
