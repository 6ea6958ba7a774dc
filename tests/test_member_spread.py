"""Computing the standard deviation across ensemble members must not take quadratic time."""

from __future__ import annotations

import numpy as np
import pytest

from pricewright.models.reports import with_member_stats


def test_mean_is_not_recomputed_per_member(spark, capsys):
    df = spark.range(1).selectExpr(
        "transform(sequence(id, 99), n -> n * n / 7) AS members"
    )
    sigma_df = with_member_stats(df).select("sigma")
    sigma_df.explain("formatted")
    _, per_member_expr = capsys.readouterr().out.split("pow(")
    assert "aggregate(" not in per_member_expr
    assert sigma_df.first().sigma == pytest.approx(
        np.std(np.arange(100) ** 2 / 7), rel=1e-14
    )
