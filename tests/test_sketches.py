"""Approximate aggregates match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from pricewright.functions.metrics import relative_error
from pricewright.operators.archive import join_actuals
from pricewright.plans import intake, track_record
from pricewright.sources.tables import InputTables
from tests.comparing import run_sql


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, probabilities, tolerance: float) -> None:
    """Assert each estimate occurs in ``values`` within ``tolerance * n + 1`` of its target rank."""
    sorted_values = np.sort(values)
    target_ranks = np.array(probabilities) * len(values)
    min_ranks = np.searchsorted(sorted_values, estimates) + 1
    max_ranks = np.searchsorted(sorted_values, estimates, "right")
    assert (min_ranks <= max_ranks).all() and (np.diff(estimates) >= 0).all()
    assert (
        np.abs(target_ranks.clip(min_ranks, max_ranks) - target_ranks)
        <= tolerance * len(values) + 1
    ).all()


def test_quote_quantiles_and_market_counts(spark, data_dir):
    quotes_sql = """
        SELECT DISTINCT quote_id, grain_id, price, market_id,
               date_trunc('month', observed_at)::DATE AS dt
        FROM price_quotes WHERE isfinite(price)"""
    groups = dict(
        list(run_sql(quotes_sql, data_dir).to_pandas().groupby(["grain_id", "dt"]))
    )
    result_rows = intake.approx_quote_quantiles(spark, data_dir).collect()
    assert len(result_rows) == len(groups)
    for row in result_rows:
        group = groups[row.grain_id, row.dt]
        assert row.n == len(group)
        assert_quantiles(
            [row.p05, row.p50, row.p95], group.price, [0.05, 0.5, 0.95], 0.01
        )
        assert row.n_markets == pytest.approx(group.market_id.nunique(), rel=0.05)


def test_error_quantiles(spark, data_dir):
    tables = InputTables(spark, data_dir)
    joined_df = join_actuals(tables.forecast_archive, tables.prices)
    errors = joined_df.select(
        "h", relative_error("actual", "pred").alias("error")
    ).toPandas()
    result_rows = track_record.approx_error_quantiles(spark, data_dir).collect()
    assert {row.h: row.n for row in result_rows} == errors.groupby("h").size().to_dict()
    for row in result_rows:
        horizon_errors = errors.error[errors.h == row.h]
        assert_quantiles(
            [row.p50, row.p90, row.p99], horizon_errors, [0.5, 0.9, 0.99], 0.001
        )
