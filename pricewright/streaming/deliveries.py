"""Streaming jobs that derive price history, features, forecasts and alerts from bar deliveries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, size
from pyspark.sql.streaming import DataStreamWriter

from pricewright.models.store import forecast_with_stored
from pricewright.operators.archive import find_band_breaches, published_bands
from pricewright.operators.calendar import with_calendar_counts
from pricewright.operators.deliveries import accepted_bars
from pricewright.operators.features import ForecastInputs
from pricewright.operators.history_store import DeliveredHistory
from pricewright.operators.indicators import IndicatorSpine
from pricewright.operators.lags import latest_features
from pricewright.runtime import new_temp_path
from pricewright.sources import schemas
from pricewright.sources.files import save_table
from pricewright.sources.keyed_table import KeyedTable
from pricewright.streaming.landing import (
    build_append_writer,
    build_foreach_batch_writer,
)

# Derives per-series rows from prices for the given series, or for all series if None.
DerivationFn = Callable[[DataFrame, DataFrame | None], DataFrame]


class HistoryUpsertJob:
    """Upsert deliveries into the price history. Older deliveries never overwrite newer ones."""

    source_schema = schemas.DELIVERIES

    def __init__(self, prices: DataFrame, folder: str):
        self.folder = folder
        self.history = DeliveredHistory(prices.sparkSession, folder)
        self.history.start_from(prices)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [build_foreach_batch_writer(stream, self.folder, self.apply)]

    def apply(self, batch: DataFrame) -> None:
        self.history.merge(batch)

    def result(self) -> DataFrame:
        return self.history.read()


class IncrementalSeriesJob(HistoryUpsertJob):
    """Maintain a table derived from the price history, recomputing only the series in each batch.

    Only the history buckets of the affected series are read, and the derived table has the same
    bucket count as the history. Affected series come from the batch rather than from the rows the
    merge changed, so a batch replayed after a failure between the two writes still updates the
    derived table.
    """

    def __init__(self, prices: DataFrame, folder: str, name: str, derive: DerivationFn):
        super().__init__(prices, folder)
        self.derive = derive
        initial_df = derive(self.history.prices(), None)
        schema = dict(initial_df.dtypes)
        self.table = KeyedTable(
            prices.sparkSession, f"{folder}/{name}", schema, ["grain_id"]
        )
        self.table.create(initial_df, prices.count())

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        grain_ids = accepted_bars(batch).select("grain_id").distinct()
        self.table.replace(
            self.derive(self.history.prices(touching=grain_ids), grain_ids), grain_ids
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class DeliveryAppendJob:
    """Deduplicate accepted deliveries, apply ``transform`` and append the result to a table.

    A delivery can be resent at any time, so every delivery ID is kept in state indefinitely.
    """

    source_schema: ClassVar[schemas.Schema] = schemas.DELIVERIES

    spark: SparkSession
    folder: str
    name: str
    transform: Callable[[DataFrame], DataFrame]

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [build_append_writer(self._rows(stream), self.folder, self.name)]

    def result(self) -> DataFrame:
        empty_deliveries = self.spark.createDataFrame(
            [], schemas.to_ddl(self.source_schema)
        )
        reader = self.spark.read.schema(self._rows(empty_deliveries).schema)
        return reader.parquet(f"{self.folder}/{self.name}")

    def _rows(self, deliveries: DataFrame) -> DataFrame:
        bars = accepted_bars(deliveries).select(
            "delivery_id", "grain_id", "dt", "v_mean"
        )
        return self.transform(bars.dropDuplicates(["delivery_id"]))


def build_features_job(prices: DataFrame, folder: str) -> IncrementalSeriesJob:
    """Build a job that maintains the latest lag and rolling features for each series."""

    def derive(history: DataFrame, grain_ids: DataFrame | None) -> DataFrame:
        affected = (
            history
            if grain_ids is None
            else history.join(grain_ids, "grain_id", "left_semi")
        )
        return latest_features(affected, ["grain_id"])

    return IncrementalSeriesJob(prices, folder, "features", derive)


def build_forecasts_job(
    inputs: ForecastInputs, models: DataFrame, folder: str
) -> IncrementalSeriesJob:
    """Build a job that rescores a series with its stored models whenever it receives a bar.

    On each startup, the models are copied to a table bucketed by series, so a batch reads only the
    models for the affected series. Bucket size is measured in tree nodes.
    """
    spark = models.sparkSession
    model_table = KeyedTable(
        spark, new_temp_path(spark, "live-models"), dict(models.dtypes), ["grain_id"]
    )
    model_table.create(models, models.agg(F.sum(size("nodes.node_no"))).first()[0] or 0)

    def derive(history: DataFrame, grain_ids: DataFrame | None) -> DataFrame:
        affected = inputs if grain_ids is None else inputs.only(grain_ids)
        return forecast_with_stored(
            replace(affected, prices=history), model_table.read(touching=grain_ids)
        )

    return IncrementalSeriesJob(inputs.prices, folder, "forecasts", derive)


def build_enrichment_job(
    series_spec: DataFrame, holidays: DataFrame, spine: IndicatorSpine, folder: str
) -> DeliveryAppendJob:
    """Build a job that enriches bars with product, calendar counts and prior-month indicators."""

    def enrich(bars: DataFrame) -> DataFrame:
        with_product = bars.join(
            series_spec.select("grain_id", "product"), "grain_id", "left"
        )
        null_indicators = expr(f"array_repeat(double(NULL), {len(spine.names)})")
        return spine.attach(
            with_calendar_counts(with_product, holidays), 1, "left"
        ).select(
            *bars.columns,
            "product",
            "holidays",
            "weekends",
            coalesce("indicators", null_indicators).alias("indicators"),
        )

    return DeliveryAppendJob(holidays.sparkSession, folder, "enriched_bars", enrich)


def build_breach_alerts_job(archive: DataFrame, folder: str) -> DeliveryAppendJob:
    """Build a job that records prices outside a prediction band published for their month."""
    spark = archive.sparkSession
    bands = save_table(published_bands(archive), new_temp_path(spark, "bands"))
    return DeliveryAppendJob(
        spark, folder, "alerts", lambda bars: find_band_breaches(bars, bands)
    )
