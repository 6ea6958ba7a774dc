"""Fit the models for all series in a single job.

Spark groups each model's feature rows with its trials, then a task fits them and reports on the
requested rows. Fitted trees leave the task only if the job persists them. Models with too many
rows for one group use distributed training instead, with the same result.

Within a task, a Java UDF scales a model's features and grows its trees. If Java UDFs are
unavailable, a NumPy fallback grows the same trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import col, expr

from pricewright.models.java_fits import fit_in_java, has_java_fits
from pricewright.models.model import Model, Scaler, to_matrix
from pricewright.models.oversized import fit_oversized
from pricewright.models.reports import Report, Reporter
from pricewright.models.trials import Trial, with_trial_defaults
from pricewright.operators.features import split_by_model_size
from pricewright.operators.series import SeriesFrame
from pricewright.operators.specs import HORIZONS
from pricewright.operators.validation import fold_number
from pricewright.runtime import GROUP_ROWS, with_join_hint, materialize
from pricewright.trees.ensemble import BOOSTED, FOREST
from pricewright.trees.growing import (
    LearnerParams,
    BoostingProblem,
    FitRequest,
    fit_boosted_models,
    fit_all,
    enable_memory_reuse,
)

HOLDOUT_FILTER = "split_role = 'holdout'"
SCORING_FILTER = "is_scoring"

# Cost per feature row of fitting a typical model, relative to one window pass.
FIT_COST = 200.0
# The equivalent cost for a batch of refits or grid search candidates.
BATCH_COST = 100 * FIT_COST

# Work (rows * trees * levels) that one task can complete in a few seconds.
_STEPS_PER_BATCH = 40_000_000
# Standalone boosted fits are buffered until they total about this many training rows.
_MAX_BUFFERED_ROWS = 24_000
_MAX_BUFFERED_GROUPS = 512


def with_batch_count(
    models: DataFrame, features: SeriesFrame, total_levels: str, max_batches: str
) -> DataFrame:
    """Add ``n_batches``, the number of tasks for a model's trials, capped at ``max_batches``.

    ``total_levels`` is the number of tree levels across all its trials. Both are SQL expressions.
    """
    bar_counts = features.sizes.counts.withColumnRenamed("count", "n_bars")
    target_batches = f"ceil(double(n_bars) * {total_levels} / {_STEPS_PER_BATCH})"
    return models.join(bar_counts, "grain_id").selectExpr(
        *models.columns,
        f"int(greatest(least({target_batches}, {max_batches}), 1)) AS n_batches",
    )


def fit_and_report(
    features: SeriesFrame, trials: DataFrame, report: Report, on: str
) -> DataFrame:
    """Fit each trial on its model's training rows and compute ``report`` for rows matching ``on``.

    If trials have a ``batch`` column, batch 0 is fitted in the partition that built the model's
    rows. Every other batch gets a copy of the rows, so expensive models do not become stragglers.

    Models with no training rows produce no output. A model depends only on its own training rows
    and settings, not on other series, partitioning or task retries.
    """
    required_rows = features.transform(partial(_select_required_rows, on=on))
    small, oversized = split_by_model_size(required_rows, GROUP_ROWS.of(features.spark))
    reporter = Reporter(report, required_rows.short, features.key)
    is_batched = "batch" in trials.columns
    first_batch = trials.where("batch = 0") if is_batched else trials
    results = [
        small.transform(partial(_fit_in_groups, small.key, first_batch, reporter)).rows
    ]
    if is_batched and (
        replicas := _replicate_rows_per_batch(
            small, extra_batches := trials.where("batch > 0")
        )
    ):
        results.append(
            replicas.transform(
                partial(_fit_in_groups, replicas.key, extra_batches, reporter)
            ).rows
        )
    if oversized is not None:
        results.append(fit_oversized(oversized, features.key, trials, reporter))
    return reduce(DataFrame.unionByName, results)


def _replicate_rows_per_batch(
    features: SeriesFrame, trials: DataFrame
) -> SeriesFrame | None:
    """Replicate each model's rows per batch of ``trials``, or return None if there are no batches.

    The semi-join is pushed down to the scan, which avoids recomputing features for other series.
    """
    key = (*features.key, "batch")
    batches = materialize(trials.select(*key).distinct())
    if not (n_batches := batches.count()):
        return None
    series_ids = with_join_hint(batches.select("grain_id"), n_batches)
    matched_features = features.transform(
        lambda df: df.join(series_ids, "grain_id", "left_semi")
    )
    return (
        matched_features.join(batches, n_batches)
        .keyed_by(*key)
        .colocated(BATCH_COST, len(HORIZONS))
    )


def _fit_in_groups(
    key: Sequence[str], trials: DataFrame, reporter: Reporter, rows: DataFrame
) -> DataFrame:
    resolved_trials = with_trial_defaults(trials, key)
    # Unknown learners fall back to Python, which raises the error that callers expect.
    unsupported_trials = trials.where(~col("learner").isin(FOREST, BOOSTED))
    if has_java_fits(rows.sparkSession) and unsupported_trials.isEmpty():
        return fit_in_java(rows, key, resolved_trials, reporter)
    groups = rows.groupBy(*key).cogroup(resolved_trials.groupBy(*key))
    return _fit_in_numpy(groups, "batch" in trials.columns, reporter)


def _fit_in_numpy(
    groups: PandasCogroupedOps, is_batched: bool, reporter: Reporter
) -> DataFrame:
    """Fit one group per UDF call if batched, otherwise many per call to amortize the overhead."""

    def fit_group(group_rows: pa.Table, group_trials: pa.Table) -> pa.Table:
        return reporter.table(
            list(_fit_trial_groups([(group_rows, group_trials)], reporter))
        )

    def serialize_group(group_rows: pa.Table, group_trials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "rows": [_to_ipc_bytes(group_rows)],
                "trials": [_to_ipc_bytes(group_trials)],
            }
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        tables = (
            [pa.ipc.open_stream(payload.as_py()).read_all() for payload in pair]
            for pair in pairs
        )
        for report_table in _fit_trial_groups(tables, reporter):
            yield from report_table.to_batches()

    if is_batched:
        return groups.applyInArrow(fit_group, reporter.schema)
    serialized_groups = groups.applyInArrow(
        serialize_group, "rows binary, trials binary"
    )
    return serialized_groups.mapInArrow(fit_partition, reporter.schema)


def _to_ipc_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _select_required_rows(features: DataFrame, on: str) -> DataFrame:
    return features.withColumns(
        {
            "is_train": expr("split_role = 'train'"),
            "is_wanted": expr(on),
            "fold": fold_number("row_no", "n_train"),
        }
    ).where("n_train > 0 AND (is_train OR is_wanted)")


def _fit_trial_groups(
    model_inputs: Iterable[Sequence[pa.Table]], reporter: Reporter
) -> Iterator[pa.Table]:
    """Yield a report for each trial in ``model_inputs``, which holds (rows, trials) pairs.

    Trials that share a feature matrix are fitted together. A boosted fit that does not share its
    matrix is buffered and fitted alongside those of other models instead.
    """
    problems, contexts = [], []

    def flush_buffer() -> Iterator[pa.Table]:
        for index, ensemble in fit_boosted_models(problems):
            trial, scaler, requested_rows = contexts[index]
            yield reporter.report(
                Model(scaler, ensemble, trial.is_refit), requested_rows, trial.number
            )
        del problems[:], contexts[:]

    for group in (group for tables in model_inputs for group in _group_trials(*tables)):
        members, learner = group.requests[0]
        if learner.kind == BOOSTED and len(group.requests) == len(members) == 1:
            problems.append(
                BoostingProblem(
                    group.x, group.labels, members[0], learner, group.margin
                )
            )
            contexts.append((group.trials[0], group.scaler, group.wanted))
        else:
            ensembles = fit_all(group.x, group.labels, group.requests, group.margin)
            for trial, ensemble in zip(group.trials, ensembles):
                model = Model(group.scaler, ensemble, trial.is_refit)
                yield reporter.report(model, group.wanted, trial.number)
        n_buffered_rows = sum(len(problem.x) for problem in problems)
        if (
            n_buffered_rows >= _MAX_BUFFERED_ROWS
            or len(problems) >= _MAX_BUFFERED_GROUPS
        ):
            yield from flush_buffer()
    yield from flush_buffer()


class _TrialGroup(NamedTuple):
    """A model's ``trials`` that share a feature matrix, including its scaling and sort order."""

    trials: Sequence[Trial]
    requests: Sequence[FitRequest]
    scaler: Scaler
    x: np.ndarray
    labels: np.ndarray
    wanted: pa.Table

    @property
    def margin(self) -> float:
        return self.trials[0].margin


def _group_trials(rows: pa.Table, trials: pa.Table) -> Iterator[_TrialGroup]:
    if not len(rows):
        return
    sorted_rows = rows.sort_by("seq")
    train_rows = sorted_rows.select(["features", "label", "fold"]).filter(
        sorted_rows["is_train"]
    )
    requested_rows = sorted_rows.filter(sorted_rows["is_wanted"])
    features = to_matrix(train_rows["features"])
    trials_by_key = defaultdict(list)
    labels = train_rows["label"].to_numpy()
    folds = train_rows["fold"].to_numpy()
    for trial in map(Trial.of, trials.to_pylist()):
        trials_by_key[trial.shared_work].append(trial)
    for group in trials_by_key.values():
        scaler = _fit_trial_scaler(group[0], features)
        requests = [
            FitRequest([m.rows(folds) for m in t.members], t.learner) for t in group
        ]
        yield _TrialGroup(
            group, requests, scaler, scaler.apply(features), labels, requested_rows
        )


def _fit_trial_scaler(trial: Trial, features: np.ndarray) -> Scaler:
    if trial.unscaled:
        return Scaler.identity(trial.feature_names).without(trial.excluded)
    return Scaler.fit(trial.scaler_kind, trial.feature_names, features).without(
        trial.excluded
    )
