"""Training trials: the model fits requested by a job, represented as DataFrame rows.

Each trial is a row of a model plan. Jobs customise trials with ordinary column operations:
overriding settings, exploding a model into several numbered trials, or setting optional columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from pricewright.trees.ensemble import FOREST
from pricewright.trees.growing import LearnerParams
from pricewright.trees.sampling import EnsembleMember

DEFAULT_LEARNING_RATE = 0.3
DEFAULT_SUBSAMPLE = 1.0

# Raise scaled split thresholds slightly so boundary values go left regardless of rounding error.
THRESHOLD_MARGIN = 1e-10
_COLUMN_DEFAULTS = {
    "trial": "0",
    "excluded": "CAST(array() AS array<string>)",
    "resamples": "array(0)",
    "folds": "0",
    "unscaled": "false",
}
_MEMBERS = """
    IF(folds > 0, transform(sequence(1, folds), n -> struct(0 AS resample, n AS fold)),
       transform(resamples, n -> struct(n AS resample, 0 AS fold)))"""


class Trial(NamedTuple):
    """Executor-side representation of a row returned by :func:`with_trial_defaults`."""

    number: int
    learner: LearnerParams
    members: Sequence[EnsembleMember]
    feature_names: Sequence[str]
    excluded: Sequence[str]
    scaler_kind: str
    unscaled: bool

    @classmethod
    def of(cls, row: Mapping[str, Any]) -> Trial:
        param_names = (
            "learner",
            "n_estimators",
            "max_depth",
            "learning_rate",
            "subsample",
        )
        return cls(
            row["trial"],
            LearnerParams(*(row[name] for name in param_names)),
            [EnsembleMember(**member) for member in row["members"]],
            *(
                row[name]
                for name in ("feature_names", "excluded", "scaler_kind", "unscaled")
            ),
        )

    @property
    def is_refit(self) -> bool:
        return self.members[0].resample > 0

    @property
    def shared_work(self) -> tuple:
        """Grouping key for trials of the same model that can be fitted together."""
        inputs = (
            *self.feature_names,
            frozenset(self.excluded),
            self.scaler_kind,
            self.unscaled,
        )
        return (
            inputs,
            self.learner.kind,
            self.learner.kind == FOREST and tuple(self.members),
        )

    @property
    def margin(self) -> float:
        return 0.0 if self.unscaled else THRESHOLD_MARGIN


def with_trial_defaults(models: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select the columns needed for fitting, adding defaults for missing optional columns.

    * ``trial``: identifies a trial within its model.
    * ``excluded``: names of features the model must not use.
    * ``resamples``: 1-based bootstrap resample numbers to refit on instead of the base fit.
    * ``folds``: number of cross-validation folds; replaces the base fit with one per held-out fold.
    * ``unscaled``: disables feature scaling.

    ``resamples`` and ``folds`` are converted into the ``members`` array.
    """
    existing_cols = models.columns
    default_exprs = (
        f"{v} AS {name}"
        for name, v in _COLUMN_DEFAULTS.items()
        if name not in existing_cols
    )
    return models.selectExpr("*", *default_exprs).selectExpr(
        *(f"{name} AS {name}" for name in key_cols),
        "trial",
        "learner",
        "n_estimators",
        "max_depth",
        f"coalesce(learning_rate, {DEFAULT_LEARNING_RATE}D) AS learning_rate",
        f"coalesce(subsample, {DEFAULT_SUBSAMPLE}D) AS subsample",
        f"{_MEMBERS} AS members",
        "feature_names",
        "excluded",
        "scaler_kind",
        "unscaled",
    )
