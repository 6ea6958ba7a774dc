"""Job input tables, loaded from a data folder or from user-supplied files and configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.operators.features import BOOTSTRAP_RESAMPLES, HOLDOUT_ROWS
from pricewright.operators.indicators import MODEL_INDICATORS
from pricewright.operators.specs import HORIZONS, plan_models
from pricewright.runtime import run_concurrently
from pricewright.sources import schemas
from pricewright.sources.readers import read_indicator_files, read_prices, read_table
from pricewright.sources.schemas import EXCLUDED_FEATURES
from pricewright.sources.storage import StoragePath

_MAX_HOLDOUT_ROWS = 1_000


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast configuration: series and horizon specs, holiday calendar and indicators.

    ``horizons`` restricts the models to the given horizons; None selects all configured horizons.
    Features in ``excluded`` are dropped from every model, while ``excluded_features`` lists
    per-model exclusions. Each model's last ``holdout_rows`` rows are held out from training.
    Prediction bands for boosted models are estimated from ``resamples`` bootstrap refits.
    """

    series_spec: DataFrame
    horizon_spec: DataFrame
    holidays: DataFrame
    indicator_names: Sequence[str] = MODEL_INDICATORS
    horizons: Sequence[int] | None = None
    excluded: Sequence[str] = ()
    holdout_rows: int = HOLDOUT_ROWS
    resamples: int = BOOTSTRAP_RESAMPLES
    excluded_features: DataFrame | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.holdout_rows <= _MAX_HOLDOUT_ROWS:
            raise ValueError(f"holdout_rows must be from 1 to {_MAX_HOLDOUT_ROWS}")
        if self.resamples < 1:
            raise ValueError("resamples must be at least 1")

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, **settings: object
    ) -> ForecastConfig:
        """Load the specs, holiday calendar and optional feature exclusions from ``folder``."""
        tables = InputTables(spark, folder)
        if StoragePath.of(spark, path := tables.path("excluded_features")).exists():
            settings.setdefault(
                "excluded_features", read_table(spark, path, EXCLUDED_FEATURES)
            )
        loaders = (
            lambda: tables.series_spec,
            lambda: tables.horizon_spec,
            lambda: tables.holidays,
        )
        return cls(*run_concurrently(spark, *loaders), **settings)

    def plan(self) -> DataFrame:
        """Return the validated model plan, with one row per series and selected horizon."""
        plan = plan_models(self.series_spec, self.horizon_spec, self.indicator_names)
        return (
            plan
            if self.horizons is None
            else plan.where(col("horizon").isin(*self.horizons))
        )


@dataclass(frozen=True)
class FileSource:
    """User-supplied files and configuration, accepted by any job in place of a data folder.

    ``indicator_paths`` may be a comma-separated string. Additional tables, such as quotes or
    stored models, are read from ``folder``.
    """

    price_path: str
    indicator_paths: str | Sequence[str]
    config: ForecastConfig
    folder: str | None = None


Source = str | FileSource


@dataclass(frozen=True)
class InputTables:
    """Input tables for a ``source``, each read and validated on first access.

    A data folder contains one ``<table>.parquet`` per table.
    """

    spark: SparkSession
    source: Source

    @property
    def own(self) -> FileSource | None:
        return self.source if isinstance(self.source, FileSource) else None

    @property
    def folder(self) -> str | None:
        return self.own.folder if self.own else self.source

    def path(self, table: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"this job reads {table}; give OwnFiles the folder that holds it"
            )
        return f"{self.folder}/{table}.parquet"

    @property
    def price_path(self) -> str:
        return self.own.price_path if self.own else self.path("price_history")

    @property
    def indicator_paths(self) -> str | Sequence[str]:
        if self.own:
            return self.own.indicator_paths
        return [self.path("stat_indicators"), self.path("weather_indicators")]

    @property
    def indicator_names(self) -> Sequence[str]:
        return self.own.config.indicator_names if self.own else MODEL_INDICATORS

    @property
    def horizons(self) -> Sequence[int]:
        """Horizons used by jobs that process all series, including unconfigured ones."""
        return self.own and self.own.config.horizons or HORIZONS

    @cached_property
    def config(self) -> ForecastConfig:
        return (
            self.own.config
            if self.own
            else ForecastConfig.read(self.spark, self.folder)
        )

    @cached_property
    def prices(self) -> DataFrame:
        return read_prices(self.spark, self.price_path)

    @cached_property
    def indicators(self) -> list[DataFrame]:
        return read_indicator_files(self.spark, self.indicator_paths)

    @cached_property
    def quotes(self) -> DataFrame:
        return self._read("price_quotes", schemas.QUOTES)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("bar_deliveries", schemas.DELIVERIES)

    @cached_property
    def holidays(self) -> DataFrame:
        if self.own:
            return self.config.holidays
        return self._read("holiday_calendar", schemas.HOLIDAYS)

    @cached_property
    def series_spec(self) -> DataFrame:
        if self.own:
            return self.config.series_spec
        return self._read("series_spec", schemas.SERIES_SPEC)

    @cached_property
    def horizon_spec(self) -> DataFrame:
        if self.own:
            return self.config.horizon_spec
        return self._read("horizon_spec", schemas.HORIZON_SPEC)

    @cached_property
    def stored_models(self) -> DataFrame:
        return self._read("stored_models", schemas.MODELS)

    @cached_property
    def forecast_archive(self) -> DataFrame:
        return self._read("forecast_archive", schemas.FORECASTS)

    def plan(self) -> DataFrame:
        """Return the model plan without loading the holiday calendar."""
        return (
            self.config.plan()
            if self.own
            else plan_models(self.series_spec, self.horizon_spec)
        )

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)
