"""Streaming jobs that aggregate quotes into monthly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    expr,
    make_interval,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pricewright.operators import bars
from pricewright.sources import schemas
from pricewright.sources.keyed_table import KeyedTable
from pricewright.streaming.landing import (
    build_append_writer,
    build_foreach_batch_writer,
)

GRACE_DAYS = 5

# Event time truncated to whole days, independent of time zone. Days are counted from year 1
# because watermarks start at zero.
_EVENT_TIME_SQL = (
    "timestamp_seconds((datediff(date(received_at), DATE '0001-01-01') + 1) * 86400L)"
)


class RunningBarsJob:
    """Upsert monthly bars from deduplicated quotes, accepting arbitrarily late data.

    There is no watermark, so quote IDs are never evicted from state. If the state is too large
    even for disk, use :class:`ClosedMonthBarsJob`, whose state is bounded.
    """

    source_schema = schemas.QUOTES

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/bars", schemas.BARS, bars.BAR_KEY)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        valid_quotes = stream.where(bars.is_usable()).drop(
            "remark", "market_id", "received_at"
        )
        quotes = valid_quotes.dropDuplicates(["quote_id"]).withColumn(
            "dt", bars.observed_month()
        )
        updated_bars = bars.to_bars(bars.summarise(quotes))
        return [
            build_foreach_batch_writer(
                updated_bars, self.folder, self.table.replace, "update"
            )
        ]

    def result(self) -> DataFrame:
        return self.table.read()


class ClosedMonthBarsJob:
    """Emit each bar once, when its month closes, and route late quotes to ``late_quotes``.

    Quotes must arrive ordered by ``received_at``, which defines event time. A month closes when
    its grace period ends, and its state is evicted when its bars are emitted.
    """

    source_schema = schemas.QUOTES

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        close_date = date_add(add_months(bars.observed_month(), 1), GRACE_DAYS)
        quotes = stream.withColumns(
            {
                "day": expr(_EVENT_TIME_SQL),
                "days_left": datediff(close_date, col("received_at").cast("date")),
            }
        )
        late_quotes = self._once(quotes.where("days_left <= 0")).select(*schemas.QUOTES)
        return [
            build_append_writer(self._closed_bars(quotes), self.folder, "bars"),
            build_append_writer(late_quotes, self.folder, "late_quotes"),
        ]

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.BARS)).parquet(
            f"{self.folder}/bars"
        )

    def _closed_bars(self, quotes: DataFrame) -> DataFrame:
        """Aggregate quotes into bars using session windows that end when the month closes.

        Months vary in length, so each quote gets a dynamic gap. All sessions for a bar end at the
        same time and merge. Late and invalid quotes get no session, but are not filtered out first
        because they also advance the watermark. Sessions end two hours early so that the
        watermark, which lags by one hour, passes them on the closing day.
        """
        gap_hours = when(bars.is_usable(), col("days_left") * 24 - 2).otherwise(0)
        session_window = F.session_window("day", make_interval(hours=col("hours_left")))
        with_gap = quotes.withColumns(
            {"hours_left": gap_hours, "dt": bars.observed_month()}
        )
        projected = with_gap.drop("remark", "market_id", "received_at", "days_left")
        return bars.to_bars(bars.summarise(self._once(projected), session_window))

    @staticmethod
    def _once(quotes: DataFrame) -> DataFrame:
        """Deduplicate quotes. Duplicates share a ``day``, so state is only needed for that day."""
        return quotes.withWatermark("day", "1 hour").dropDuplicates(["quote_id", "day"])
