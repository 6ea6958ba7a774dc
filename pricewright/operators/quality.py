"""Data quality checks for price history: coverage, conflicting records and invalid bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
)

from pricewright.functions.dates import to_month_index, months_until
from pricewright.operators.history import deduplicate_bars, drop_null_keys
from pricewright.operators.series import SeriesFrame
from pricewright.sources import schemas

# Violation predicate for each rule. A predicate that evaluates to null is not a violation.
BAR_RULES = {
    "missing_key": "grain_id IS NULL OR dt IS NULL",
    "not_month_start": "day(dt) != 1",
    "missing_mean": "v_mean IS NULL",
    "nonpositive_mean": "v_mean <= 0",
    "bad_count": "v_count IS NULL OR v_count < 1",
    "missing_std": "v_std IS NULL AND v_count > 1",
    "mean_out_of_range": "v_low - v_mean > 1e-6 OR v_mean - v_high > 1e-6",
    "sum_mismatch": "abs(v_sum - v_mean * v_count) > 1e-6 * greatest(1D, abs(v_sum))",
}


def coverage(prices: DataFrame, series_spec: DataFrame, month: date) -> DataFrame:
    """Report date range, gaps and staleness for each series with settings or bars before ``month``."""
    monthly_stats = (
        deduplicate_bars(prices, month)
        .rows.groupBy("grain_id", to_month_index(col("dt")).alias("month_no"))
        .agg(
            count("*").alias("n"), F.min("dt").alias("first"), F.max("dt").alias("last")
        )
    )
    prev_month = lag("month_no").over(
        Window.partitionBy("grain_id").orderBy("month_no")
    )
    series_stats = (
        monthly_stats.withColumn(
            "gap", coalesce(col("month_no") - prev_month - 1, lit(0))
        )
        .groupBy("grain_id")
        .agg(
            F.sum("n").alias("n_bars"),
            expr("int(count(*)) AS n_months"),
            F.min("first").alias("first_dt"),
            F.max("last").alias("last_dt"),
            expr("int(sum(gap)) AS missing_months"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn("stale_months", months_until(col("last_dt"), month) - 1)
    )
    configured_series = series_spec.selectExpr("grain_id", "true AS configured")
    return configured_series.join(series_stats, "grain_id", "full").fillna(
        {"configured": False, "n_bars": 0, "n_months": 0}
    )


def find_conflicts(prices: DataFrame) -> DataFrame:
    """Find (series, date) keys with conflicting bars and list the columns that differ."""
    value_cols = [name for name in schemas.BARS if name not in ("grain_id", "dt")]
    mismatch_checks = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in value_cols
    )
    return (
        SeriesFrame.split(drop_null_keys(prices))
        .colocated()
        .rows.groupBy(*schemas.BARS)
        .agg(count("*").alias("copies"))
        .groupBy("grain_id", "dt")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("v_mean").alias("min_mean"),
            F.max("v_mean").alias("max_mean"),
            expr(f"concat_ws(',', {mismatch_checks}) AS differing"),
        )
        .where("n_versions > 1")
    )


def offending_bars(prices: DataFrame) -> DataFrame:
    """Return rows that fail validation, listing every violated rule in ``broken_rules``."""
    checks = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in BAR_RULES.items()
    )
    has_violation = " OR ".join(f"({predicate})" for predicate in BAR_RULES.values())
    return prices.where(has_violation).selectExpr(
        "*", f"array_compact(array({checks})) AS broken_rules"
    )


def count_violations_per_rule(invalid_bars: DataFrame) -> DataFrame:
    """Count the rows and series that violate each rule, including rules with no violations."""
    violations = invalid_bars.selectExpr(
        "explode(broken_rules) AS rule_name", "grain_id", "1L AS n"
    )
    all_rules = invalid_bars.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(BAR_RULES))).alias("rule_name"), lit(0).alias("n")
    )
    return (
        violations.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(F.sum("n").alias("n_rows"), count_distinct("grain_id").alias("n_series"))
    )
