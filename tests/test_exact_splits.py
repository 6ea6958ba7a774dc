"""Tests for the distributed exact split search."""

from __future__ import annotations

from pricewright.models.exact_splits import SplitCriterion, best_splits


def test_second_pass_reads_only_features_with_candidate_buckets(spark, capsys):
    df = spark.range(2_000).selectExpr(
        "id % 2 AS node_no",
        "array(double(id % 7), 1e6 + id, nullif(double(-id), -3)) AS features",
        "IF(id < 700 + id % 2 * 1290, -1D, 1D) AS target",
    )
    splits_df = best_splits(df, ["node_no"], SplitCriterion(0.0, 1, 1e-9))
    splits_df.explain()
    assert "posexplode" not in capsys.readouterr().out
    assert sorted(map(tuple, splits_df.collect())) == [
        (0, 1, 1e6 + 698, 1e6 + 700, True),
        (1, 1, 1e6 + 1989, 1e6 + 1991, True),
    ]
