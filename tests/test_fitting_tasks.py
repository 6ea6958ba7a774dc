"""Model-fitting stages group wide rows, so their task count must scale with the row count."""

from __future__ import annotations

from datetime import date

import pytest

from pricewright.models import forecasting
from pricewright.models.fitting import FIT_COST
from pricewright.operators import series
from pricewright.plans.inputs import REFERENCE_DATE, load_inputs
from pricewright.runtime import task_count


@pytest.fixture
def planned_rows(monkeypatch) -> list[int]:
    """Record the row counts used to size fitting stages."""
    row_counts = []

    def spy_task_count(spark, n_rows: int, cost: float = 1.0) -> int:
        if cost >= FIT_COST:
            row_counts.append(n_rows)
        return task_count(spark, n_rows, cost)

    monkeypatch.setattr(series, "task_count", spy_task_count)
    return row_counts


@pytest.mark.parametrize("n_rows", [10**8, 10**11])
def test_fitting_tasks_are_small_enough_to_sort_in_memory(spark, n_rows):
    assert n_rows / task_count(spark, n_rows, FIT_COST) <= 200_000


def test_task_sizing_scales_with_replayed_months(spark, tiny_dir, planned_rows):
    inputs = load_inputs(spark, tiny_dir, REFERENCE_DATE)
    for months in ([12], [10, 11, 12]):
        forecasting.replay_forecasts(inputs, [date(2024, month, 1) for month in months])
    assert planned_rows[1] == 3 * planned_rows[0] > 0
