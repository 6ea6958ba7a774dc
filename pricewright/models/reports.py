"""Reports that a task computes from a model and a batch of its rows.

Reports contain mostly raw predictions. Error metrics, prediction intervals and rankings are
computed downstream in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.functions.arrays import array_stddev, array_mean
from pricewright.functions.metrics import MACHINE_EPSILON
from pricewright.models.model import (
    Model,
    to_list_column,
    to_matrix,
    to_single_row_list,
)
from pricewright.models.shards import sum_shard_outputs
from pricewright.operators.specs import MODEL_KEY
from pricewright.runtime import SHARD_NODES
from pricewright.sources import schemas
from pricewright.trees.ensemble import FOREST, LEAF
from pricewright.trees.shapley import shapley_values

PREDICT_MEMBERS = "pricewright.models.Predict$Members"
PREDICT_STAGES = "pricewright.models.Predict$Stages"
PREDICT_FOLDS = "pricewright.models.Predict$Folds"
STORE_TREES = "pricewright.models.StoreTrees"

_ROWS_PER_CALL = 2_048
_SCORED_SCHEMA = "array<struct<seq:int,dt:date,label:double,pred:double>>"
_RELATIVE_ERROR = (
    f"abs(row.label - row.pred) / greatest(abs(row.label), {MACHINE_EPSILON})"
)

MAPE_EXPR = (
    f"aggregate(scored, 0D, (total, row) -> total + {_RELATIVE_ERROR}) / size(scored)"
)

Columns = dict[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class Report:
    """A report's output schema and the functions that compute it.

    ``compute`` returns the new ``columns`` plus ``row``, the indices of the input rows to copy the
    ``carried`` columns from. A report with a ``nodes`` column returns one row, to which the
    serialized model is attached. A report that is not additive across shards sets ``in_shards`` to
    an additive report and a function that finalizes its totals.

    ``in_java`` names an equivalent Java function and the SQL that derives ``columns`` from its
    result. If ``explains_all`` is set and the model was fitted in Java, the input rows include a
    precomputed ``attributions`` column.
    """

    carried: Sequence[str]
    columns: schemas.Schema
    compute: Callable[[Model, np.ndarray, pa.Table], Columns]
    in_shards: tuple[Report, Callable[[DataFrame], DataFrame]] | None = None
    in_java: tuple[str, Sequence[str]] | None = None
    explains_all: bool = False


class Reporter:
    """A report bound to the key and schema of a feature DataFrame."""

    def __init__(self, report: Report, rows: DataFrame, key: Sequence[str]):
        self._compute = report.compute
        self._carried = [*key, *report.carried]
        self.in_java = report.in_java
        self.carried = report.carried
        self.explains_all = report.explains_all
        report_fields = StructType.fromDDL(
            schemas.to_ddl({"trial": "int", **report.columns})
        )
        self.schema = StructType(
            [*(rows.schema[n] for n in self._carried), *report_fields]
        ).toNullable()
        self._arrow_schema = to_arrow_schema(self.schema)
        self._nodes_per_row = SHARD_NODES.of(rows.sparkSession)
        additive_report, self._finish = report.in_shards or (report, None)
        if "seq" not in additive_report.carried:
            # Include seq so that otherwise identical rows are not summed together.
            additive_report = replace(
                additive_report, carried=(*additive_report.carried, "seq")
            )
        self.of_shards = (
            self if additive_report is report else Reporter(additive_report, rows, key)
        )

    def report(self, model: Model, rows: pa.Table, trial: int = 0) -> pa.Table:
        tables = []
        for start in range(0, len(rows), _ROWS_PER_CALL):
            batch = rows.slice(start, _ROWS_PER_CALL)
            columns = self._compute(
                model, model.scaler.apply(to_matrix(batch["features"])), batch
            )
            if "nodes" in self.schema.names and "nodes" not in columns:
                serialize = (
                    model.to_packed
                    if "packed" in self.schema.names
                    else model.to_stored
                )
                columns = _attach_stored_rows(columns, serialize(self._nodes_per_row))
            passthrough = batch.select(self._carried).take(columns.pop("row"))
            columns.update(zip(self._carried, passthrough.columns))
            columns["trial"] = np.full(len(passthrough), trial, np.int32)
            tables.append(pa.table(columns, schema=self._arrow_schema))
        return self.table(tables)

    def added_up(self, shard_reports: DataFrame) -> DataFrame:
        """Aggregate the per-shard output of :attr:`of_shards` into reports for the full models."""
        totals = sum_shard_outputs(shard_reports)
        return (self._finish(totals) if self._finish else totals).select(
            *self.schema.names
        )

    def table(self, tables: Sequence[pa.Table]) -> pa.Table:
        if not tables:
            return self._arrow_schema.empty_table()
        return pa.concat_tables(tables).combine_chunks()


def _attach_stored_rows(columns: Columns, stored: Columns) -> Columns:
    """Repeat single-row ``columns`` for each ``stored`` row, with predictions only on the first."""
    repeat_indices = np.zeros(len(stored["nodes"]), np.intp)
    first_only_indices = pa.array(
        repeat_indices, mask=np.arange(len(repeat_indices)) > 0
    )
    return stored | {
        name: column.take(
            first_only_indices if name in ("scored", "details") else repeat_indices
        )
        for name, column in columns.items()
    }


def _compute_predictions(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    leaves = model.ensemble.leaves(x)
    final_preds = model.ensemble.staged(leaves)[:, -1]
    if model.is_refit:
        pred = pa.nulls(len(x), pa.float64())
        members = final_preds
    else:
        pred = pa.array(final_preds[0])
        members = leaves[0] if model.ensemble.learner == FOREST else final_preds[:0]
    return {
        "row": np.arange(len(x)),
        "pred": pred,
        "members": to_list_column(members.T),
    }


def _compute_staged_predictions(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    stages = model.ensemble.staged(model.ensemble.leaves(x))[0]
    return {"row": np.arange(len(x)), "stages": to_list_column(stages.T)}


def _compute_out_of_fold(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    tree_counts = rows["tree_counts"][0].as_py()
    folds = rows["fold"].to_numpy()
    preds = np.empty((len(x), len(tree_counts)))
    for fold in np.unique(folds):
        member = model.ensemble.member(fold - 1)
        is_held_out = folds == fold
        preds[is_held_out] = member.staged(member.leaves(x[is_held_out]))[
            0, tree_counts
        ].T
    return {"row": np.arange(len(x)), "preds": to_list_column(preds)}


def _compute_attributions(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    if "attributions" in rows.column_names:
        values = to_matrix(rows["attributions"]).reshape(x.shape)
        _, expected_value = shapley_values(model.ensemble, x[:0])
    else:
        values, expected_value = shapley_values(model.ensemble, x)
    rule = model.ensemble.trees.rule
    n_features = x.shape[1]
    n_splits = np.bincount(
        model.ensemble.rules.feature[rule[rule != LEAF]], minlength=n_features
    )
    return {
        "row": np.zeros(n_features, dtype=np.intp),
        "feature": pa.array(model.scaler.names, pa.string()),
        "feature_no": (model.scaler.columns + 1).astype(np.int32),
        "n_splits": n_splits.astype(np.int32),
        "expected_value": np.full(n_features, expected_value),
        "n_rows": np.full(n_features, len(x)),
        "sum_abs": np.abs(values).sum(axis=0),
        "sum_signed": values.sum(axis=0),
        "attributions": to_list_column(values.T),
    }


def _compute_importance(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    is_train = rows["is_train"].to_numpy()
    columns = _compute_attributions(model, x[is_train], rows.filter(is_train))
    scored = _build_scored_array(model, x[~is_train], rows.filter(~is_train))
    return {**columns, "scored": scored.take(columns["row"])}


def _build_scored_array(model: Model, x: np.ndarray, rows: pa.Table) -> pa.Array:
    fields = {name: rows[name].combine_chunks() for name in ("seq", "dt", "label")}
    fields["pred"] = _compute_predictions(model, x, rows)["pred"]
    return to_single_row_list(pa.record_batch(fields).to_struct_array())


def _compute_stored_model(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    return {
        "row": np.array([0]),
        "feature_names": to_single_row_list(pa.array(model.scaler.names, pa.string())),
        "scored": _build_scored_array(model, x, rows),
    }


def _compute_stored_with_refits(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    base_values = pa.array(
        [model.base if model.is_refit else None], pa.list_(pa.float64())
    )
    return {**_compute_stored_model(model, x, rows), "refit_bases": base_values}


def _compute_full_report(model: Model, x: np.ndarray, rows: pa.Table) -> Columns:
    details = rows.select(["seq", "dt", "label", "split_role", "is_scoring"])
    predictions = _compute_predictions(model, x, rows)
    attributions = [None] * len(x)
    stored = dict.fromkeys(STORED_MODEL.columns, [None]) | {"row": [0]}
    if not model.is_refit:
        is_held_out = rows["split_role"].to_numpy() == "holdout"
        stored = _compute_stored_model(model, x[is_held_out], rows.filter(is_held_out))
        explained_indices = np.flatnonzero(rows["is_explained"])
        for i, values in zip(
            explained_indices, shapley_values(model.ensemble, x[explained_indices])[0]
        ):
            attributions[i] = values
    predictions["attributions"] = pa.array(attributions, pa.list_(pa.float64()))
    for name in ("pred", "members", "attributions"):
        details = details.append_column(name, predictions[name])
    return {
        **stored,
        "details": to_single_row_list(details.to_struct_array().combine_chunks()),
    }


def _build_feature_report(
    passthrough: Sequence[str], compute: Callable, **columns: str
) -> Report:
    """Build a per-feature attribution report.

    Shards return per-row attributions because absolute values are not additive across shards.
    """
    feature_columns = {"feature": "string", "feature_no": "int", "n_splits": "int"}
    common_columns = {
        **feature_columns,
        "expected_value": "double",
        "n_rows": "bigint",
        **columns,
    }
    sum_terms = {"sum_abs": "abs(value)", "sum_signed": "value"}

    def finalize(totals: DataFrame) -> DataFrame:
        format_sum = "aggregate(attributions, 0D, (total, value) -> total + {})".format
        return totals.withColumns(
            {name: expr(format_sum(term)) for name, term in sum_terms.items()}
        )

    additive_report = Report(
        passthrough, {**common_columns, "attributions": "array<double>"}, compute
    )
    return Report(
        passthrough,
        common_columns | dict.fromkeys(sum_terms, "double"),
        compute,
        (additive_report, finalize),
    )


# Per row: the model's prediction, plus per-tree predictions for forests. Refits set only members.
PREDICTIONS = Report(
    ("seq", "dt", "label", "n_train"),
    {"pred": "double", "members": "array<double>"},
    _compute_predictions,
    in_java=(PREDICT_MEMBERS, ["pred", "parts AS members"]),
)
# Per row: ``stages[n]`` is the prediction of the first n trees.
STAGED_PREDICTIONS = Report(
    ("label", "is_train"),
    {"stages": "array<double>"},
    _compute_staged_predictions,
    in_java=(PREDICT_STAGES, ["parts AS stages"]),
)
# Per row: one out-of-fold prediction for each value in ``tree_counts``.
OUT_OF_FOLD = Report(
    ("label", "fold", "tree_counts"),
    {"preds": "array<double>"},
    _compute_out_of_fold,
    in_java=(
        PREDICT_FOLDS,
        ["transform(tree_counts, n -> parts[pmod(n, size(parts))]) AS preds"],
    ),
)
# Per feature and row batch: partial sums of Shapley values, aggregated by ``mean_attributions``.
ATTRIBUTIONS = _build_feature_report((), _compute_attributions)
# ATTRIBUTIONS for the batch's training rows, with predictions for the remaining rows in ``scored``.
IMPORTANCE = replace(
    _build_feature_report(("n_train",), _compute_importance, scored=_SCORED_SCHEMA),
    explains_all=True,
)
# Per model: the serialized model, with predictions for a few rows in ``scored``.
STORED_MODEL = Report(
    ("product", "n_train"),
    {
        **{
            name: schemas.MODELS[name]
            for name in ("learner", "base_value", "scaler", "nodes")
        },
        "feature_names": "array<string>",
        "scored": _SCORED_SCHEMA,
    },
    _compute_stored_model,
    in_java=(
        STORE_TREES,
        [
            "zip_with(wanted, preds, (w, p) -> struct(w.seq, w.dt, w.label, p AS pred)) AS scored"
        ],
    ),
)
# Per model or refit batch: STORED_MODEL plus the refits' base values and packed trees.
STORED_WITH_REFITS = Report(
    STORED_MODEL.carried,
    {**STORED_MODEL.columns, "refit_bases": "array<double>", "packed": "binary"},
    _compute_stored_with_refits,
)
# Per model or refit batch: per-row predictions in ``details``. Models that are not refits also
# include the serialized model and Shapley values for the ``is_explained`` rows.
FULL_REPORT = Report(
    STORED_MODEL.carried,
    {
        **STORED_MODEL.columns,
        "details": """array<struct<seq:int, dt:date, label:double, split_role:string,
            is_scoring:boolean, pred:double, members:array<double>, attributions:array<double>>>""",
    },
    _compute_full_report,
)
# FULL_REPORT without the serialized model.
FULL_REPORT_WITHOUT_TREES = Report(
    FULL_REPORT.carried,
    {
        name: FULL_REPORT.columns[name]
        for name in ("feature_names", "scored", "details")
    },
    _compute_full_report,
)


def collect_members(predictions: DataFrame) -> DataFrame:
    """Return one row per scored input row, concatenating ``members`` across refit batches."""
    members = "flatten(collect_list(members)) AS members"
    grouped = predictions.groupBy(*MODEL_KEY, *PREDICTIONS.carried)
    return grouped.agg(F.max("pred").alias("pred"), expr(members))


def with_member_stats(predictions: DataFrame) -> DataFrame:
    """Replace ``members`` with ``n_members``, ``member_mean`` and population stddev ``sigma``.

    Values are summed in sorted order so that floating-point results do not depend on batch order.
    The mean is bound to a lambda variable to stop Spark from recomputing it for every member.
    """
    stddev_expr = array_stddev("members", "center", sample=False)
    sigma = f"transform(array(member_mean), center -> {stddev_expr})[0]"
    return (
        predictions.withColumn("members", sort_array("members"))
        .selectExpr("*", f"{array_mean('members')} AS member_mean")
        .selectExpr("*", "size(members) AS n_members", f"{sigma} AS sigma")
        .drop("members")
    )


def mean_attributions(attribution_sums: DataFrame) -> DataFrame:
    """Compute ``mean_abs`` and ``mean_signed`` per model and feature over all explained rows."""
    return attribution_sums.groupBy(
        *MODEL_KEY, "feature", "feature_no", "n_splits"
    ).agg(
        expr("int(sum(n_rows)) AS n_rows"),
        expr("sum(sum_abs) / sum(n_rows) AS mean_abs"),
        expr("sum(sum_signed) / sum(n_rows) AS mean_signed"),
        F.max("expected_value").alias("expected_value"),
    )
