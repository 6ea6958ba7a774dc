"""Fit models with Java UDFs, using one input row per model and feature scaling method.

Spark collects a model's training rows in the stage that built them and joins them to its trials.
Plain predictions and stored models are computed entirely in the JVM. For other reports, the trees
and the requested rows are passed to Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first

from pricewright.java_functions import register_java_function
from pricewright.models.model import Model, Scaler, to_list_column
from pricewright.models.reports import STORE_TREES, Reporter
from pricewright.models.trials import THRESHOLD_MARGIN
from pricewright.runtime import SHARD_NODES
from pricewright.sources.schemas import MODELS
from pricewright.trees.compiled import unpack_fits
from pricewright.trees.growing import LearnerParams, enable_memory_reuse

FIT_TREES = "pricewright.models.FitTrees"
EXPLAIN_TREES = "pricewright.models.ExplainTrees"

# Input structs read by ``ScaledRows.java``, and the return schemas of the UDFs.
_ROW = "struct(seq, is_train, is_wanted, fold, label, features)"
_TRIAL = "struct(trial, n_estimators, max_depth, learning_rate, subsample, members)"
_TRIAL_GROUP = "struct(learner, scaling, margin, is_kept, trials, names)"
_ARGUMENTS = "model_rows, struct(learner, scaling, margin, is_kept, trials)"
_FITTED_SCHEMA = """struct<center:array<double>, spread:array<double>, varying:array<int>,
                    bases:array<array<double>>, nodes:binary>"""
_EXPLAINED_SCHEMA = f"struct<fitted:{_FITTED_SCHEMA}, attributions:array<binary>>"
_PREDICTED_SCHEMA = "array<array<struct<trial:int, pred:double, parts:array<double>>>>"
_STORED_SCHEMA = f"""array<struct<trial:int, base_value:double, scaler:{MODELS["scaler"]},
    nodes:{MODELS["nodes"]}, feature_names:array<string>, preds:array<double>>>"""

_BYTES_PER_BATCH = 1 << 20
_TABLES_PER_BATCH = 512


def has_java_fits(spark: SparkSession) -> bool:
    """Return whether :func:`fit_in_java` is available in this session."""
    return register_java_function(spark, FIT_TREES, _FITTED_SCHEMA) is not None


def fit_in_java(
    df: DataFrame, key: Sequence[str], trials: DataFrame, reporter: Reporter
) -> DataFrame:
    """Fit ``trials``, which must have defaults applied, and report on the requested rows."""
    if reporter.in_java is None:
        return _report_in_python(df, key, trials, reporter)
    class_name, columns = reporter.in_java
    if class_name == STORE_TREES:
        return _fit_stored_models(df, key, trials, reporter)
    predict_udf = register_java_function(df.sparkSession, class_name, _PREDICTED_SCHEMA)
    predictions_expr = f"inline(arrays_zip(wanted, {predict_udf}(model_rows, groups))) AS (own, predicted)"
    return (
        _collect_model_inputs(df, key, trials, _ROW, reporter.carried)
        .selectExpr(*key, predictions_expr)
        .selectExpr(*key, "own.*", "inline(predicted)")
        .selectExpr(*key, *reporter.carried, "trial", *columns)
        .select(*reporter.schema.names)
    )


def _fit_stored_models(
    df: DataFrame, key: Sequence[str], trials: DataFrame, reporter: Reporter
) -> DataFrame:
    """Build model table rows, with passthrough columns from each model's first requested row."""
    spark, (class_name, columns) = df.sparkSession, reporter.in_java
    store_udf = register_java_function(spark, class_name, _STORED_SCHEMA)
    shards_expr = f"inline({store_udf}(model_rows, shared, {SHARD_NODES.of(spark)}L))"
    passthrough_exprs = (f"wanted[0].{name} AS {name}" for name in reporter.carried)
    return (
        _collect_model_inputs(df, key, trials, _ROW, ["dt", "label", *reporter.carried])
        .where("size(wanted) > 0")
        .selectExpr(*key, "model_rows", "wanted", "explode_outer(groups) AS shared")
        .selectExpr(*key, "wanted", "shared.learner", shards_expr)
        .selectExpr("*", *passthrough_exprs, *columns)
        .select(*reporter.schema.names)
    )


def _collect_model_inputs(
    df: DataFrame,
    key: Sequence[str],
    trials: DataFrame,
    row_expr: str,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Collect each model's rows and join its ``trials``, in ``groups`` that share a feature matrix.

    ``wanted`` holds the ``passthrough_columns`` of the requested rows, sorted by ``seq``. A shuffle
    hash join built on the trials avoids sorting the wide rows.
    """
    fields = ", ".join(dict.fromkeys(["seq", *passthrough_columns]))
    rows_by_model = df.groupBy(*key).agg(
        F.expr(f"collect_list({row_expr}) AS model_rows"),
        F.expr(
            f"sort_array(collect_list(IF(is_wanted, struct({fields}), NULL))) AS wanted"
        ),
    )
    grouping_exprs = {
        "scaling": "IF(unscaled, 'none', scaler_kind)",
        "margin": f"IF(unscaled, 0D, {THRESHOLD_MARGIN}D)",
        "is_kept": "transform(feature_names, name -> array_contains(excluded, name) IS NOT TRUE)",
        "forest_members": "IF(learner = 'forest', members, NULL)",
    }
    trial_groups = (
        trials.withColumns(
            {name: F.expr(expr) for name, expr in grouping_exprs.items()}
        )
        .groupBy(*key, "learner", *grouping_exprs)
        .agg(
            F.expr(f"collect_list({_TRIAL}) AS trials"),
            first("feature_names").alias("names"),
        )
        .groupBy(*key, "scaling")
        .agg(F.expr(f"collect_list({_TRIAL_GROUP}) AS groups"))
        .drop("scaling")
    )
    return rows_by_model.join(trial_groups.hint("shuffle_hash"), list(key))


def _report_in_python(
    df: DataFrame, key: Sequence[str], trials: DataFrame, reporter: Reporter
) -> DataFrame:
    def report_group(group: pa.StructScalar) -> Iterator[pa.Table]:
        fitted = group["result"]["fitted"]
        feature_mask = group["is_kept"].values.to_numpy(zero_copy_only=False)
        center, scale, varying_features = (
            fitted[name].values.to_numpy() for name in ("center", "spread", "varying")
        )
        feature_names = list(
            compress(group["names"].values.to_numpy(zero_copy_only=False), feature_mask)
        )
        scaler = Scaler(feature_names, np.flatnonzero(feature_mask), center, scale)
        requested_rows = pa.Table.from_struct_array(group["wanted"].values)
        group_trials = group["trials"].as_py()
        kind = group["learner"].as_py()
        layout = (varying_features, fitted["bases"].as_py())
        learners = [
            LearnerParams(kind, trial["n_estimators"], trial["max_depth"])
            for trial in group_trials
        ]
        ensembles = unpack_fits(fitted["nodes"].as_buffer(), learners, layout)
        for index, (trial, ensemble) in enumerate(zip(group_trials, ensembles)):
            model = Model(
                scaler, ensemble, is_refit=trial["members"][0]["resample"] > 0
            )
            report_input = requested_rows
            if reporter.explains_all:
                values = np.frombuffer(
                    group["result"]["attributions"][index].as_py(), "<f8"
                )
                attributions = to_list_column(
                    values.reshape(len(requested_rows), len(feature_names))
                )
                report_input = requested_rows.append_column(
                    "attributions", attributions
                )
            yield reporter.report(model, report_input, trial["trial"])

    def report_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        groups = (group for batch in batches for group in batch.to_struct_array())
        return _coalesce_batches(
            table for group in groups for table in report_group(group)
        )

    if reporter.explains_all:
        explain_udf = register_java_function(
            df.sparkSession, EXPLAIN_TREES, _EXPLAINED_SCHEMA
        )
        row_expr = _ROW
        result_expr = f"{explain_udf}({_ARGUMENTS})"
    else:
        fit_udf = register_java_function(df.sparkSession, FIT_TREES, _FITTED_SCHEMA)
        row_expr = f"IF(is_train, {_ROW}, NULL)"
        result_expr = f"struct({fit_udf}({_ARGUMENTS}) AS fitted)"
    return (
        _collect_model_inputs(df, key, trials, row_expr, df.columns)
        .selectExpr("model_rows", "wanted", "inline_outer(groups)")
        .selectExpr(
            "learner",
            "names",
            "is_kept",
            "trials",
            "wanted",
            f"{result_expr} AS result",
        )
        .mapInArrow(report_partition, reporter.schema)
    )


def _coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small ``tables`` to reduce the per-batch overhead of returning data to Spark."""
    buffer, n_bytes = [], 0
    for table in tables:
        buffer.append(table)
        n_bytes += table.get_total_buffer_size()
        if n_bytes >= _BYTES_PER_BATCH or len(buffer) >= _TABLES_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()
