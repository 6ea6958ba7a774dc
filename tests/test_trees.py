"""Tests for the tree algorithms that run inside a task. No Spark session is needed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pricewright.models.model import Model, Scaler
from pricewright.models.trials import THRESHOLD_MARGIN
from pricewright.trees import exact_search, growing
from pricewright.trees.exact_search import SortedColumns
from pricewright.trees.growing import LearnerParams, FitRequest, fit, fit_all
from pricewright.trees.sampling import EnsembleMember
from tests import brute_force

FEATURE_NAMES = ["a", "b", "flag", "patchy", "constant", "unknown"]
LEARNERS = [LearnerParams("forest", 7, 6), LearnerParams("boosted", 6, 4, 0.4, 0.8)]


def make_regression_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a, b, partly_missing = rng.normal(size=(3, n_rows)).round(1)
    flag, is_missing = rng.random((2, n_rows)) < 0.25
    partly_missing[is_missing], b[rng.random(n_rows) < 0.03] = np.nan, np.nan
    x = np.column_stack(
        [a, b, flag, partly_missing, np.full(n_rows, 7.0), np.full(n_rows, np.nan)]
    )
    return x, 1000 + 30 * np.sin(2 * a) + 20 * flag - 15 * is_missing + rng.normal(
        size=n_rows
    )


def fitted(x, labels, learner, members=(EnsembleMember(),), folds=None):
    folds = np.ones(len(x)) if folds is None else folds
    return fit(x, labels, [member.rows(folds) for member in members], learner)


def predict(ensemble, x):
    return ensemble.staged(ensemble.leaves(x))[:, -1]


@pytest.mark.parametrize("n_rows", [2, 9, 120, 511, 512, 1500])
@pytest.mark.parametrize("penalty", [0.0, 1.0])
def test_best_split_gain_matches_brute_force(n_rows, penalty):
    for seed in range(5):
        x, labels = make_regression_data(n_rows, seed)
        targets = labels - 1000 * penalty
        weights = np.arange(n_rows) % 3 + 1
        row_indices = np.arange(n_rows).repeat(weights)
        best_gain = max(
            brute_force.iter_split_gains(x[row_indices], targets[row_indices], penalty),
            default=0,
        )
        node_ids = np.zeros(n_rows, int)
        split_nodes, rules = SortedColumns.of(x).best_splits(
            node_ids, weights, targets, penalty
        )
        left_mask = (
            rules.send_left(x, row_indices, 0) if len(split_nodes) else row_indices >= 0
        )
        gain = brute_force.split_gain(targets[row_indices], left_mask, penalty)
        assert gain == pytest.approx(max(best_gain, 0), rel=1e-9)


@pytest.mark.parametrize("missing_left", [False, True])
def test_learns_default_direction_from_single_missing_value(missing_left):
    x = np.append(np.arange(99.0), np.nan)[:, None]
    labels = np.append(x[:-1, 0] > 70, not missing_left).astype(float)
    rules = fitted(x, labels, LearnerParams("boosted", 1, 1)).rules
    assert (rules.threshold[1], rules.missing_left[1]) == (
        pytest.approx(70.5),
        missing_left,
    )


def test_splits_on_rare_binary_value():
    for rare_value in (0.0, 1.0):
        x = np.array([[rare_value]] + [[1 - rare_value]] * 99)
        rules = fitted(x, x[:, 0], LearnerParams("boosted", 1, 1)).rules
        assert rules.threshold[1:] == pytest.approx([0.5])


@pytest.mark.parametrize(
    "learner",
    [LearnerParams("forest", 30, 8), LearnerParams("boosted", 40, 3, 0.3, 0.8)],
)
def test_learns_synthetic_signal(learner):
    (x, labels), (test_x, test_labels) = make_regression_data(
        250
    ), make_regression_data(200, seed=1)
    mae = np.abs(predict(fitted(x, labels, learner), test_x)[0] - test_labels).mean()
    assert mae < 0.3 * np.abs(test_labels - labels.mean()).mean()


@pytest.mark.parametrize("learner", LEARNERS)
@pytest.mark.parametrize("n_rows", [1, 2, 50])
def test_constant_labels_are_predicted_exactly(learner, n_rows):
    x, _ = make_regression_data(n_rows)
    ensemble = fitted(x, np.full(n_rows, 0.1), learner)
    assert (predict(ensemble, make_regression_data(20)[0]) == 0.1).all()
    assert ensemble.trees.depth() == 0


def test_boosted_stump_matches_hand_computed_values():
    x = np.array([[0.0], [0.0], [0.0], [1.0]])
    labels = np.array([10.0, 10.0, 10.0, 30.0])
    ensemble = fitted(x, labels, LearnerParams("boosted", 1, 1, learning_rate=0.5))
    expected_left = 15 + 0.5 * -15 / (3 + 1)
    expected_right = 15 + 0.5 * 15 / (1 + 1)
    assert predict(ensemble, np.array([[0.5], [0.6]]))[0] == pytest.approx(
        [expected_left, expected_right]
    )


@pytest.mark.parametrize("learner", LEARNERS)
def test_trees_respect_hyperparameters(learner):
    trees = fitted(*make_regression_data(90), learner).trees
    is_split = trees.rule > 0
    assert trees.roots.shape == (1, learner.n_estimators)
    assert trees.depth() == learner.max_depth
    assert (trees.cover > 0).all()
    assert (trees.cover[trees.left] + trees.cover[trees.right] == trees.cover)[
        is_split
    ].all()
    sample_fraction = 1 if learner.kind == "forest" else learner.subsample
    assert trees.cover[trees.roots].mean() == pytest.approx(
        90 * sample_fraction, abs=5 * (sample_fraction < 1)
    )


def test_bootstrap_members_differ_and_do_not_affect_main_model():
    x, labels = make_regression_data(80)
    members = [EnsembleMember(resample=i) for i in range(12)]
    ensemble = fitted(x, labels, LEARNERS[1]._replace(subsample=1), members)
    assert (ensemble.trees.cover[ensemble.trees.roots] == 80).all()
    member_predictions = predict(fitted(x, labels, LEARNERS[1], members), x)
    assert (
        member_predictions[0] == predict(fitted(x, labels, LEARNERS[1]), x)[0]
    ).all()
    assert len(np.unique(member_predictions, axis=0)) == len(members)


@pytest.mark.parametrize("learner", LEARNERS)
def test_held_out_fold_does_not_affect_fit(learner):
    x, labels = make_regression_data(60)
    folds = np.arange(60) // 12 + 1
    fold_predictions = predict(
        fitted(x, labels, learner, [EnsembleMember(fold=k) for k in (1, 2, 3)], folds),
        x,
    )
    fit_without_fold = fitted(x[folds != 2], labels[folds != 2], learner)
    assert (fold_predictions[1] == predict(fit_without_fold, x)[0]).all()


@pytest.mark.parametrize("learner", LEARNERS)
def test_smaller_ensemble_is_prefix_of_larger_ensemble(learner):
    x, labels = make_regression_data(60)
    large = fitted(x, labels, learner)
    small = fitted(x, labels, learner._replace(n_estimators=3))
    assert large.staged(large.leaves(x))[:, 3] == pytest.approx(
        predict(small, x), rel=1e-14
    )


def test_scaler_rounding_error_does_not_affect_refits():
    x, labels = make_regression_data(40)
    members = [EnsembleMember(resample=i).rows(np.ones(40)) for i in range(50)]

    def fit_predict(scale: float) -> np.ndarray:
        scaled = (x - 0.37) / scale
        return predict(
            fit(scaled, labels, members, LEARNERS[1], THRESHOLD_MARGIN), scaled
        )

    assert (fit_predict(1.7) == fit_predict(np.nextafter(1.7, 2))).all()


def test_shallow_forest_matches_truncated_deep_forest():
    x, labels = make_regression_data(60)
    deep, shallow = (
        fitted(x, labels, LearnerParams("forest", 5, depth)) for depth in (9, 2)
    )
    assert (deep.leaves(x, max_depth=2) == shallow.leaves(x)).all()


def test_forest_is_independent_of_pass_count(monkeypatch):
    x, labels = make_regression_data(60)
    single_pass_leaves = fitted(x, labels, LEARNERS[0]).leaves(x)
    monkeypatch.setattr(growing, "_ELEMENTS_PER_PASS", 1)
    assert (fitted(x, labels, LEARNERS[0]).leaves(x) == single_pass_leaves).all()


@pytest.mark.parametrize("learner", LEARNERS)
@pytest.mark.parametrize("n_rows", [12, 90, 500, 700])
@pytest.mark.parametrize("oddity", ["none", "outlier", "missing", "rounded"])
def test_pruning_split_candidates_by_bound_does_not_change_trees(
    monkeypatch, learner, n_rows, oddity
):
    x, labels = make_regression_data(n_rows)
    x = np.column_stack(
        [x, -x[:, 0], np.random.default_rng(1).normal(size=(n_rows, 9))]
    )
    labels = {
        "none": labels,
        "outlier": np.append(1e9, labels[1:]),
        "missing": labels + 500 * np.isnan(x[:, 3]),
        "rounded": labels.round(-1),
    }[oddity]

    def fit_trees(min_rows: float) -> tuple:
        monkeypatch.setattr(exact_search, "_LEAST_VALUES_SHORTLISTED", 0)
        monkeypatch.setattr(exact_search, "_LEAST_SHORTLISTED", min_rows)
        ensemble = fitted(
            x, labels, learner, [EnsembleMember(resample=i) for i in range(4)]
        )
        return *ensemble.trees, *ensemble.rules

    np.testing.assert_equal(fit_trees(min_rows=-np.inf), fit_trees(min_rows=np.inf))


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_batched_candidates_match_individual_fits(kind):
    x, labels = make_regression_data(75)
    members = [EnsembleMember(fold=k).rows(np.arange(75) // 15 + 1) for k in (1, 2, 5)]
    param_sets = [(4, 2, 0.5, 1.0), (7, 1, 0.1, 0.6), (2, 5, 0.3, 0.01)]
    requests = [
        FitRequest(members, LearnerParams(kind, *params)) for params in param_sets
    ]
    for request, batched_fit in zip(
        requests, fit_all(x, labels, requests), strict=True
    ):
        models = (
            Model(Scaler.identity(FEATURE_NAMES), ensemble)
            for ensemble in (batched_fit, fit(x, labels, *request))
        )
        assert next(models).to_stored() == next(models).to_stored()


def test_rejects_unknown_learner():
    with pytest.raises(ValueError, match="linear"):
        fitted(*make_regression_data(9), LearnerParams("linear", 1, 1))


@pytest.mark.parametrize("values_per_scan", [1, 10_000])
@pytest.mark.parametrize("seed", range(4))
def test_exact_boosting_matches_brute_force(monkeypatch, seed, values_per_scan):
    monkeypatch.setattr(exact_search, "_VALUES_PER_SCAN", values_per_scan)
    x, labels = make_regression_data(60, seed)
    x = np.column_stack([x, -x[:, 0]])
    ensemble = fitted(x[:40], labels[:40], LearnerParams("boosted", 5, 4, 0.3))
    expected = brute_force.brute_force_boost(x, labels, np.arange(60) < 40, 5, 4, 0.3)
    np.testing.assert_allclose(
        ensemble.staged(ensemble.leaves(x))[0], expected, rtol=1e-12
    )


@pytest.mark.parametrize("learner", LEARNERS)
@pytest.mark.parametrize("kind", ["standard", "minmax"])
def test_reloaded_model_gives_identical_predictions(learner, kind):
    x, labels = make_regression_data(70)
    scaler = Scaler.fit(kind, FEATURE_NAMES, x)
    model = Model(scaler, fitted(scaler.apply(x), labels, learner))
    reloaded = Model.from_stored(pa.table(model.to_stored()), FEATURE_NAMES[::-1])
    assert reloaded.scaler.names == FEATURE_NAMES[:-1]
    reloaded_predictions = predict(reloaded.ensemble, reloaded.scaler.apply(x[:, ::-1]))
    assert (reloaded_predictions == predict(model.ensemble, scaler.apply(x))).all()


@pytest.mark.parametrize(
    ("kind", "train", "expected"),
    [
        ("standard", [1, 2, 3, np.nan], 3.674235),
        ("minmax", [1, 2, 3], 2),
        ("standard", [3, 3, 3], 2),
        ("minmax", [3, 3, 3 + 1e-13], 2),
    ],
)
def test_scalers_match_hand_computed_values(kind, train, expected):
    scaler = Scaler.fit(kind, ["x"], np.array(train, dtype=float)[:, None])
    assert scaler.apply(np.array([[5.0]])).item() == pytest.approx(expected)
