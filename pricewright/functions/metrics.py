"""Forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Minimum denominator for relative errors, so a zero actual gives a huge error instead of failing.
MACHINE_EPSILON = 2.0**-52


def relative_error(actual: str, predicted: str) -> Column:
    """Return each row's absolute error as a fraction of its actual value."""
    return F.abs(col(actual) - col(predicted)) / greatest(
        F.abs(actual), lit(MACHINE_EPSILON)
    )


def mape(actual: str = "label", predicted: str = "pred") -> Column:
    """Return an aggregate expression for the mean absolute percentage error, as a fraction."""
    return avg(relative_error(actual, predicted))


def error_metrics(actual: str = "label", predicted: str = "pred") -> list[Column]:
    """Return aggregate expressions for ``mape_pct``, ``rmse``, ``nrmse``, ``mae`` and ``r2``.

    ``nrmse`` is null if the actuals are constant. ``r2`` is null for a single row; for constant
    actuals it is 1 if the fit is perfect and 0 otherwise.
    """
    error = col(actual) - col(predicted)
    mse = avg(error * error)
    actual_range = F.max(actual) - F.min(actual)
    r2 = when(actual_range > 0, 1 - try_divide(mse, var_pop(actual))).when(
        count(actual) > 1, (mse == 0).cast("double")
    )
    return [
        (100 * mape(actual, predicted)).alias("mape_pct"),
        sqrt(mse).alias("rmse"),
        try_divide(sqrt(mse), actual_range).alias("nrmse"),
        avg(F.abs(error)).alias("mae"),
        r2.alias("r2"),
    ]
