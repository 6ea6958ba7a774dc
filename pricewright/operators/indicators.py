"""Align economic and weather indicators by month and join them to price bars with a lag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, explode, expr, lit

from pricewright.functions.dates import month_range
from pricewright.functions.values import finite_or_null_sql, quote_identifier
from pricewright.operators.ranking import top_n_per_group
from pricewright.runtime import materialize

FIRST_INDICATOR_MONTH = date(2000, 1, 1)

# IDs of the economic statistics used as model features.
STATISTIC_NUMBERS = (*range(22, 35), 56, 77, *range(87, 111))
STAT_INDICATORS = tuple(f"stat{number:03d}" for number in STATISTIC_NUMBERS)
WEATHER_INDICATORS = (
    "temp_mean",
    "temp_mean_high",
    "temp_mean_low",
    "temp_highest",
    "temp_lowest",
    "sea_pressure",
    "vapour_pressure",
    "humidity",
    "rainfall",
    "wind_mean",
    "wind_max",
    "cloud_cover",
    "sunshine_rate",
    "solar_radiation",
    "grass_min_temp",
    "ground_temp",
)
MODEL_INDICATORS = STAT_INDICATORS + WEATHER_INDICATORS


@dataclass(frozen=True)
class IndicatorSpine:
    """A date spine of month starts from ``first`` to ``last``, with the indicators in ``names``.

    ``months`` has exactly one row per month, so it is safe to broadcast.
    """

    months: DataFrame
    names: tuple[str, ...]
    first: date
    last: date

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        tables: Sequence[DataFrame],
        end_date: date,
        start_date: date = FIRST_INDICATOR_MONTH,
        names: Sequence[str] = MODEL_INDICATORS,
    ) -> IndicatorSpine:
        """Join tables with one row per ``dt`` onto the spine. Gaps stay null (no forward fill)."""
        available_cols = {name for table in tables for name in table.columns}
        missing_cols = [name for name in names if name not in available_cols]
        if missing_cols:
            raise ValueError(
                f"no indicator file has the columns: {', '.join(missing_cols)}"
            )
        months = month_calendar(spark, start_date, end_date)
        for table in tables:
            indicator_exprs = [
                finite_or_null_sql(name) for name in table.columns if name in names
            ]
            months = _join_months(
                months, table.selectExpr("dt", *indicator_exprs), start_date, end_date
            )
        return cls(
            months.selectExpr("dt", *map(quote_identifier, names)),
            tuple(names),
            start_date,
            end_date,
        )

    @classmethod
    def of_all_months(
        cls, spark: SparkSession, tables: Sequence[DataFrame], names: Sequence[str]
    ) -> IndicatorSpine:
        """Build a spine over the tables' full date range and materialize it for reuse."""
        dates = reduce(DataFrame.union, (table.select("dt") for table in tables))
        date_range = dates.agg(F.min("dt"), F.max("dt")).first()
        start_date, end_date = (bound or FIRST_INDICATOR_MONTH for bound in date_range)
        spine = cls.build(spark, tables, end_date, start_date, names)
        return replace(spine, months=materialize(spine.months))

    def covers(self, lag: str = "0") -> Column:
        """Return a predicate that checks whether ``dt`` minus ``lag`` months is in the spine."""
        months = month_range(self.first, self.last)
        month_indices = [month.year * 12 + month.month for month in months] or [1, 0]
        lagged_index = f"year(dt) * 12 + month(dt) - {lag}"
        return expr(
            f"day(dt) = 1 AND {lagged_index} BETWEEN {month_indices[0]} AND {month_indices[-1]}"
        )

    def vectors(self) -> DataFrame:
        """Return each month's ``source_dt`` and its values as an ``indicators`` array."""
        columns_sql = ", ".join(map(quote_identifier, self.names))
        return self.months.selectExpr(
            "dt AS source_dt",
            f"CAST(array({columns_sql}) AS array<double>) AS indicators",
        )

    def attach(self, df: DataFrame, lag: Column | int, how: str = "inner") -> DataFrame:
        """Join the ``indicators`` from exactly ``lag`` calendar months before each row's ``dt``."""
        lagged = df.withColumn("source_dt", add_months("dt", -lag))
        return lagged.join(broadcast(self.vectors()), "source_dt", how)

    def as_columns(self) -> Column:
        """Return an expression that expands the ``indicators`` array into one column per indicator.

        The lambda keeps this wide projection out of the join's whole-stage codegen method. The JVM
        takes seconds to JIT-compile such a large method and runs it very slowly until then.
        """
        fields = ", ".join(
            f"v[{index}] AS {quote_identifier(name)}"
            for index, name in enumerate(self.names)
        )
        return expr(f"inline(transform(array(indicators), v -> struct({fields})))")


def month_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one ``dt`` row per month start from ``start_date`` to ``end_date``, inclusive."""
    month_starts = month_range(start_date, end_date)
    first_month = month_starts[0] if month_starts else start_date
    return spark.range(0, len(month_starts), numPartitions=1).selectExpr(
        f"add_months(DATE '{first_month}', int(id)) AS dt"
    )


def monthly_readings(
    spark: SparkSession, tables: Sequence[DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Unpivot all tables to long format, with one ``reading`` per month and ``indicator``."""
    calendar = month_calendar(spark, start_date, end_date)

    def unpivot_table(table: DataFrame) -> DataFrame:
        indicator_cols = [name for name in table.columns if name != "dt"]
        cleaned = table.selectExpr("dt", *map(finite_or_null_sql, indicator_cols))
        return _join_months(calendar, cleaned, start_date, end_date).unpivot(
            "dt", None, "indicator", "reading"
        )

    unpivoted_tables = [
        unpivot_table(table) for table in tables if len(table.columns) > 1
    ]
    if not unpivoted_tables:
        return spark.createDataFrame([], "dt date, indicator string, reading double")
    return reduce(DataFrame.unionByName, unpivoted_tables)


def strongest_correlations(
    bars: DataFrame,
    spine: IndicatorSpine,
    lags: Sequence[int],
    min_pairs: int,
    keep: int,
) -> DataFrame:
    """Return the top ``keep`` indicators by absolute price correlation, per series and monthly lag.

    Constant prices and indicators are excluded because their correlation is undefined. The
    price-indicator pairs are aggregated map-side and never shuffled.
    """
    lagged = bars.where("v_mean IS NOT NULL").select(
        "grain_id", "dt", "v_mean", explode(lit(list(lags))).alias("lag_months")
    )
    pairs = (
        spine.attach(lagged, col("lag_months"))
        .selectExpr(
            "grain_id",
            "lag_months",
            "v_mean",
            "posexplode(indicators) AS (slot, reading)",
        )
        .where("reading IS NOT NULL")
    )
    stddev_product = "stddev_pop(v_mean) * stddev_pop(reading)"
    correlations = (
        pairs.groupBy("grain_id", "lag_months", "slot")
        .agg(
            expr("int(count(*)) AS n"),
            expr(
                f"try_divide(covar_pop(v_mean, reading), {stddev_product}) AS correlation"
            ),
            expr(
                "min(v_mean) < max(v_mean) AND min(reading) < max(reading) AS both_vary"
            ),
        )
        .where(f"n >= {min_pairs} AND both_vary")
        .withColumn("indicator", lit(list(spine.names))[col("slot")])
    )
    order_cols = [F.round(F.abs("correlation"), 9).desc(), "indicator"]
    return top_n_per_group(
        correlations, ["grain_id", "lag_months"], order_cols, keep
    ).select("grain_id", "lag_months", "place", "indicator", "n", "correlation")


def _join_months(
    calendar: DataFrame, table: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Left join the in-range month starts of ``table`` onto ``calendar``. Dates must be unique."""
    monthly_rows = table.where(
        f"day(dt) = 1 AND dt BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    return calendar.join(broadcast(monthly_rows), "dt", "left")
