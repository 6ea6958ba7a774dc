"""Normal prediction intervals based on the standard deviation across ensemble members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, when

# Two-sided normal quantiles for 90% and 95% coverage.
Z_90 = 1.645
Z_95 = 1.96

INTERVAL_COLUMNS = ("lower_90", "upper_90", "lower_95", "upper_95")


def prediction_intervals(center: Column, sigma: Column) -> dict[str, Column]:
    """Return the 90% and 95% interval bounds around ``center``. Bounds may be negative."""
    return {
        "lower_90": center - Z_90 * sigma,
        "upper_90": center + Z_90 * sigma,
        "lower_95": center - Z_95 * sigma,
        "upper_95": center + Z_95 * sigma,
    }


def forecast_interval(pred: Column, sigma: Column) -> dict[str, Column]:
    """Return the published 90% interval, with its lower bound floored at 0; null if sigma is."""
    return {
        "pred_min": when(sigma.isNotNull(), greatest(pred - Z_90 * sigma, lit(0.0))),
        "pred_max": pred + Z_90 * sigma,
    }
