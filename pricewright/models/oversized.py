"""Distributed training for series too large for one group, e.g. due to many conflicting bars.

All models are trained together as keyed DataFrames, one tree level per step, with the same sampling
and exact split search as single-task training. The wide feature rows are written once. Predictions
pass between trees in narrow rows, one per sample, and no tree is collected to the driver. Finished
trees are grouped into shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from pricewright.models.exact_splits import SplitCriterion, best_splits
from pricewright.models.model import Model, Scaler
from pricewright.models.reports import Reporter
from pricewright.models.trials import THRESHOLD_MARGIN, Trial, with_trial_defaults
from pricewright.operators.scaling import fit_scalers, collect_scaler_arrays
from pricewright.operators.validation import CV_FOLDS
from pricewright.runtime import (
    GROUP_ROWS,
    SHARD_NODES,
    with_join_hint,
    run_concurrently,
    materialize_lookup,
    materialize_as_table,
    materialize,
)
from pricewright.trees.ensemble import FOREST, LEAF, Ensemble, SplitRules, Trees
from pricewright.trees.growing import LearnerParams
from pricewright.trees.nodes import MIN_GAIN
from pricewright.trees.sampling import RandomPurpose, uniform_sql

_HYPERPARAMETERS = (
    "n_estimators",
    "max_depth",
    "learning_rate",
    "subsample",
    "unscaled",
)
_NODE_FIELDS = "slot, threshold, missing_left, value, cover, base"
_NULL_SPLIT_COLUMNS = (
    "int(NULL) AS slot",
    "double(NULL) AS threshold",
    "boolean(NULL) AS missing_left",
)
_SCALED = "transform(features, (x, i) -> try_divide(x - centers[i], spreads[i]))"
_IS_USED = "transform(feature_names, name -> NOT array_contains(excluded, name))"


def _row_block_id(block_size: int) -> Column:
    """Return a block ID that splits training rows by ``block_size``. All other rows get -1."""
    return expr(f"IF(split_role = 'train', row_no div {block_size}, -1) AS block")


def fit_oversized(
    rows: DataFrame, key: Sequence[str], trials: DataFrame, reporter: Reporter
) -> DataFrame:
    """Fit models on the ``is_train`` rows and report on the ``is_wanted`` rows."""
    spark, key, rows = rows.sparkSession, list(key), materialize(rows)
    trials = with_trial_defaults(trials, key)
    scalers = fit_scalers(rows, trials.select(*key, "scaler_kind").distinct(), key)
    train_counts = rows.select(*key, "n_train").distinct()
    trials = materialize(
        trials.join(train_counts, key).join(collect_scaler_arrays(scalers, key), key)
    )
    train = rows.where("is_train").select(*key, "row_no", "label", "features")

    def build_trees(max_params: LearnerParams) -> list[DataFrame]:
        builder = _DistributedTreeBuilder(
            train, trials.where(col("learner") == max_params.kind), key, max_params
        )
        return builder.forests() if max_params.kind == FOREST else builder.boosted()

    learners = (
        trials.groupBy("learner")
        .agg(F.max("n_estimators"), F.max("max_depth"))
        .collect()
    )
    levels = sum(
        run_concurrently(
            spark, *(partial(build_trees, LearnerParams(*row)) for row in learners)
        ),
        [],
    )
    if not levels:
        return spark.createDataFrame([], reporter.schema)

    nodes = reduce(DataFrame.unionByName, levels)
    trial_key = [*key, "trial"]
    shard_count = expr(f"ceil(count(*) / {SHARD_NODES.of(spark)}) AS n_shards")
    sized_trials = trials.join(nodes.groupBy(*trial_key).agg(shard_count), trial_key)
    trials = materialize_as_table(
        sized_trials.withColumn("shard_trees", expr("ceil(n_estimators / n_shards)"))
    )
    level_order_struct = (
        f"struct(length(path) AS depth, member_no, tree_no, path, {_NODE_FIELDS})"
    )
    fitted = materialize_as_table(
        nodes.join(
            materialize_lookup(trials.select(*trial_key, "shard_trees")), trial_key
        )
        .groupBy(*trial_key, expr("tree_no - tree_no % shard_trees AS first_tree"))
        .agg(expr(f"sort_array(collect_list({level_order_struct})) AS nodes"))
        .join(trials, trial_key)
    )
    report_rows = rows.where("is_wanted")
    unsharded_reports = report_in_blocks(
        report_rows, fitted.where("n_shards = 1"), key, reporter, _read_models
    )
    if trials.where("n_shards > 1").isEmpty():
        return unsharded_reports
    shard_reports = report_in_blocks(
        report_rows, fitted.where("n_shards > 1"), key, reporter.of_shards, _read_models
    )
    return unsharded_reports.unionByName(reporter.added_up(shard_reports))


def report_in_blocks(
    rows: DataFrame,
    models: DataFrame,
    key: Sequence[str],
    reporter: Reporter,
    read_models: Callable[[pa.Table], Iterator[tuple[int, Model]]],
) -> DataFrame:
    """Cogroup each row of ``models`` with blocks of its ``rows`` and compute the report.

    Model rows are identified by ``key``, ``trial`` and ``first_tree``. Each group has one block of
    rows and one model or shard, which ``read_models`` deserializes.
    """

    def report_block(block: pa.Table, model_table: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("seq")
        trial_models = read_models(model_table)
        return reporter.table(
            [
                reporter.report(model, sorted_block, trial)
                for trial, model in trial_models
            ]
        )

    def select_distinct_keys(df: DataFrame, *names: str) -> DataFrame:
        return materialize_lookup(
            df.selectExpr(*(f"{name} AS {name}" for name in names)).distinct()
        )

    key, shard_key = list(key), [*key, "trial", "first_tree"]
    blocks = rows.select("*", _row_block_id(GROUP_ROWS.of(rows.sparkSession)))
    replicated_rows = blocks.join(select_distinct_keys(models, *shard_key), key)
    replicated_models = models.join(select_distinct_keys(blocks, *key, "block"), key)
    groups = replicated_rows.groupBy(*shard_key, "block").cogroup(
        replicated_models.groupBy(*shard_key, "block")
    )
    return groups.applyInArrow(report_block, reporter.schema)


@dataclass(frozen=True)
class _DistributedTreeBuilder:
    """Builds trees as node DataFrames for one learner's ``trials`` from their ``train`` rows.

    ``largest`` holds the maximum tree count and depth across trials. A node is identified by its
    fit key, ``tree_no`` and ``path``, the string of L and R branches from the root.
    """

    train: DataFrame
    trials: DataFrame
    key: list[str]
    largest: LearnerParams

    @property
    def fit(self) -> list[str]:
        return [*self.key, "trial", "member_no"]

    def forests(self) -> list[DataFrame]:
        trees = self._fits().selectExpr(
            "*", "explode(sequence(0, n_estimators - 1)) AS tree_no"
        )
        bagging_index = (
            f"floor({uniform_sql(RandomPurpose.BAGGING, 'tree_no', 'draw')} * n_draws)"
        )
        initial_values = {"base": 0.0, "pred": 0.0, "learning_rate": 1.0, "kept": True}
        constants = {name: lit(value) for name, value in initial_values.items()}
        with self._with_inputs(
            self._draws(trees, bagging_index).withColumns(constants)
        ) as rows:
            return self._grow(rows)[0]

    def boosted(self) -> list[DataFrame]:
        samples = self._draws(self._fits(), "draw")
        label_mean = expr("least(greatest(avg(label), min(label)), max(label)) AS base")
        base_values = (
            samples.join(self.train, [*self.key, "row_no"])
            .groupBy(*self.fit)
            .agg(label_mean)
        )
        samples = samples.join(materialize_lookup(base_values), self.fit).withColumn(
            "pred", col("base")
        )
        levels = []
        for tree_no in range(self.largest.n_estimators):
            with self._with_inputs(self._subsampled(samples, tree_no)) as rows:
                tree_levels, updated_rows = self._grow(rows)
                active_rows = updated_rows.where(col("n_estimators") > tree_no + 1)
                levels, samples = levels + tree_levels, materialize_as_table(
                    active_rows.select(*samples.columns)
                )
        return levels

    def _fits(self) -> DataFrame:
        """Return one row per member with its sample size and held-out fold range."""

        def fold_offset_sql(n_folds: str) -> str:
            return f"{n_folds} * (n_train div {CV_FOLDS}) + least({n_folds}, n_train % {CV_FOLDS})"

        return (
            self.trials.selectExpr("*", "posexplode(members) AS (member_no, member)")
            .selectExpr(
                "*", f"{fold_offset_sql('greatest(member.fold - 1, 0)')} AS skip_from"
            )
            .selectExpr(
                "*", f"{fold_offset_sql('member.fold')} - skip_from AS n_skipped"
            )
            .selectExpr("*", "n_train - n_skipped AS n_draws", "member.resample")
            .select(
                *self.fit,
                *_HYPERPARAMETERS,
                "resample",
                "skip_from",
                "n_skipped",
                "n_draws",
            )
        )

    def _draws(self, fits: DataFrame, index_expr: str) -> DataFrame:
        """Map each fit and ``draw`` to the ``row_no`` at ``index_expr`` in the member's sample."""
        resampled_index = f"floor({uniform_sql(RandomPurpose.RESAMPLING, 'resample', 'place')} * n_draws)"
        return (
            self.train.selectExpr(*self.key, "row_no - 1 AS draw")
            .join(materialize_lookup(fits), self.key)
            .where("draw < n_draws")
            .withColumn("place", expr(index_expr))
            .withColumn("place", expr(f"IF(resample > 0, {resampled_index}, place)"))
            .withColumn(
                "row_no", expr("int(place + IF(place < skip_from, 1, n_skipped + 1))")
            )
            .drop("place", "resample", "skip_from", "n_skipped", "n_draws")
        )

    def _subsampled(self, samples: DataFrame, tree_no: int) -> DataFrame:
        is_sampled = expr(
            f"{uniform_sql(RandomPurpose.SUBSAMPLING, str(tree_no), 'draw')} < subsample"
        )
        has_rows = samples.groupBy(*self.fit).agg(bool_or(is_sampled).alias("has_rows"))
        subsample_columns = {
            "kept": is_sampled | ~col("has_rows"),
            "tree_no": lit(tree_no),
        }
        return samples.join(materialize_lookup(has_rows), self.fit).withColumns(
            subsample_columns
        )

    @contextmanager
    def _with_inputs(self, samples: DataFrame) -> Iterator[DataFrame]:
        """Yield the samples with features, targets and the root path, cached until exit."""
        joined = samples.join(
            with_join_hint(self._inputs), [*self.key, "trial", "row_no"]
        )
        rows = joined.selectExpr("*", "label - pred AS target", "'' AS path").persist()
        try:
            yield rows
        finally:
            rows.unpersist()

    def _grow(self, rows: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """Grow a tree per fit and ``tree_no``. Return the levels and rows with updated ``pred``."""
        node_key = [*self.fit, "tree_no", "path"]
        levels = []
        goes_left = "coalesce(features[slot] <= threshold, missing_left)"
        column_updates = {
            "path": expr(f"IF(slot IS NULL, path, path || IF({goes_left}, 'L', 'R'))"),
            "pred": expr("IF(slot IS NULL, pred + coalesce(value, 0D), pred)"),
        }
        for depth in range(self.largest.max_depth + 1):
            level = materialize_as_table(self._level(rows, node_key, depth))
            n_nodes, n_splits = level.agg(count("*"), count("slot")).first()
            node_lookup = with_join_hint(level.drop("cover", "base"), n_nodes)
            rows = (
                rows.join(node_lookup, node_key, "left")
                .withColumns(column_updates)
                .select(*rows.columns)
            )
            levels.append(level)
            if not n_splits:
                break
        return levels, rows

    @cached_property
    def _inputs(self) -> DataFrame:
        """Training labels and features, preprocessed per trial. Excluded features are null."""
        scaling_columns = ("unscaled", "centers", "spreads", f"{_IS_USED} AS used")
        trial_scalers = materialize_lookup(
            self.trials.selectExpr(*self.key, "trial", *scaling_columns)
        )
        features = f"zip_with(IF(unscaled, features, {_SCALED}), used, (x, u) -> IF(u, x, NULL))"
        columns = (*self.key, "trial", "row_no", "label", f"{features} AS features")
        return materialize_as_table(
            self.train.join(trial_scalers, self.key).selectExpr(*columns)
        )

    def _level(self, rows: DataFrame, node_key: list[str], depth: int) -> DataFrame:
        """Compute the ``value``, ``cover`` and best split, if any, of each node at ``depth``."""
        rows = rows.where(f"kept AND length(path) = {depth}")
        penalty = self.largest.penalty
        node_stats = rows.groupBy(*node_key, "base", "learning_rate", "unscaled").agg(
            expr("double(count(*)) AS cover"),
            expr(f"sum(target) / (count(*) + {penalty}D) AS mean"),
        )
        node_columns = (*node_key, "base", "cover", "learning_rate * mean AS value")
        if depth == self.largest.max_depth:
            return node_stats.selectExpr(*node_columns, *_NULL_SPLIT_COLUMNS)
        active_rows = rows.where(col("max_depth") > depth)
        if not penalty:
            # Without a penalty, centering the target leaves gains unchanged and improves precision.
            node_stats = materialize_lookup(node_stats)
            active_rows = active_rows.join(
                node_stats.select(*node_key, "mean"), node_key
            )
            active_rows = active_rows.withColumn("target", col("target") - col("mean"))
        midpoint = f"(value + next_value) / 2 + IF(unscaled, 0, {THRESHOLD_MARGIN})"
        threshold = f"IF({midpoint} < next_value, {midpoint}, value) AS threshold"
        splits = best_splits(
            active_rows, node_key, SplitCriterion(penalty, 1, MIN_GAIN)
        )
        nodes = node_stats.join(splits, node_key, "left")
        return nodes.selectExpr(*node_columns, "slot", threshold, "missing_left")


def _read_models(fitted: pa.Table) -> Iterator[tuple[int, Model]]:
    """Yield each trial number with its model or shard, rebuilt from level-ordered ``nodes``."""
    for row, nodes in zip(fitted.drop_columns("nodes").to_pylist(), fitted["nodes"]):
        trial = Trial.of(row)
        nodes = pa.Table.from_struct_array(nodes.values)
        center, spread = np.array([row["centers"], row["spreads"]], dtype=float)
        scaler = Scaler.identity(trial.feature_names)
        scaler = (
            scaler if trial.unscaled else scaler._replace(center=center, spread=spread)
        )
        scaler = scaler.without(trial.excluded)

        is_split = nodes["slot"].is_valid().to_numpy()
        slot, *rule_columns = (
            nodes.filter(is_split).select(["slot", "threshold", "missing_left"]).columns
        )
        rules = SplitRules.numbered_from_one(
            np.searchsorted(scaler.columns, slot), *rule_columns
        )
        first_tree = row["first_tree"]
        n_trees = trial.learner.n_estimators
        shape = len(trial.members), min(row["shard_trees"], n_trees - first_tree)
        columns = (
            np.where(is_split, is_split.cumsum(), LEAF),
            nodes["value"],
            nodes["cover"],
        )
        roots_and_descendants = zip(
            *(np.split(np.array(column), [np.prod(shape)]) for column in columns)
        )
        trees = Trees.from_levels(list(roots_and_descendants))
        trees = trees._replace(roots=trees.roots.reshape(shape))
        base = nodes["base"].to_numpy()[trees.roots[:, 0]]
        model = Model(
            scaler, Ensemble(trial.learner.kind, base, trees, rules), trial.is_refit
        )
        yield trial.number, (
            model.as_shard(first_tree, n_trees) if row["n_shards"] > 1 else model
        )
