"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

from __future__ import annotations

from importlib import import_module

import pytest

from pricewright.runtime import BROADCAST_ROWS, GROUP_ROWS, SERIES_ROWS
from tests.comparing import assert_same_rows, run_sql

MODULES = (
    "plans.intake",
    "plans.screening",
    "plans.bar_features",
    "plans.indicators",
    "plans.model_features",
    "plans.stored",
    "plans.updates",
    "plans.track_record",
    "plans.release",
    "plans.pooled",
    "streaming.replays",
)


def discover_jobs_with_sql() -> dict:
    """Pair each public job with the query of the same name in its sibling ``_sql`` module."""
    pairs = {}
    for module in MODULES:
        jobs = vars(import_module(f"pricewright.{module}"))
        queries = vars(import_module(f"pricewright.{module}_sql"))
        defined_names = (
            n
            for n, job in jobs.items()
            if getattr(job, "__module__", "").endswith(module)
        )
        pairs.update(
            {
                n: (jobs[n], queries[n.upper()])
                for n in defined_names
                if n.upper() in queries
            }
        )
    return {name: pair for name, pair in pairs.items() if not name.startswith("_")}


JOBS = discover_jobs_with_sql()
# Scaling needs a looser tolerance: it divides the rounding error of a mean in the billions by a
# scale of only a few units.
TOLERANCES = {
    "scaled_features": 1e-6,
    "scaler_parameters": 1e-6,
    "indicator_lag_correlation": 1e-6,
}


def check(spark, name: str, data_dir: str) -> None:
    job, query = JOBS[name]
    expected = run_sql(query, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected, TOLERANCES.get(name, 1e-9))


def test_discovers_all_reference_queries():
    assert len(JOBS) == 56


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    check(spark, name, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "lagged_bar_ranges",
        "shifted_rolling_stats",
        "season_anchors",
        "price_spike_screen",
        "season_settings",
        "indicator_lag_correlation",
        "scoring_features",
        "scaled_features",
        "stored_model_scores",
    ],
)
def test_matches_sql_when_long_series_are_split_into_blocks(
    spark, odd_dir, set_limit, name
):
    set_limit(SERIES_ROWS, 48)
    set_limit(GROUP_ROWS, 20)
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", ["design_matrix"])
def test_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, odd_dir, set_limit, name
):
    set_limit(BROADCAST_ROWS, 0)
    set_limit(SERIES_ROWS, 200)
    check(spark, name, odd_dir)
