"""Statistics of a short array of doubles: a row's earlier prices, or a model's members.

Lambdas over arrays are interpreted, not compiled, so these take plain column names and do as
little as possible per element.
"""

from __future__ import annotations


def array_mean(values: str) -> str:
    """SQL for the mean of the array ``values``: null if it is empty, exact for equal values."""
    mean = (
        f"try_divide(aggregate({values}, 0D, (total, x) -> total + x), size({values}))"
    )
    return f"greatest(array_min({values}), least(array_max({values}), {mean}))"


def array_stddev(values: str, mean: str, *, sample: bool) -> str:
    """SQL for the sample or population deviation of ``values`` about their :func:`array_mean`.

    It is exactly 0 for equal values, and null if there are too few.
    """
    squares = f"aggregate({values}, 0D, (total, x) -> total + pow(x - {mean}, 2D))"
    freedom = f"size({values}) - {int(sample)}"
    return f"IF({freedom} > 0, sqrt({squares} / ({freedom})), NULL)"
