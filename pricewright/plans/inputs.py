"""Load and validate job inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from pricewright.functions.dates import parse_month_param
from pricewright.operators.features import ForecastInputs
from pricewright.operators.history import ordered_bars
from pricewright.operators.indicators import IndicatorSpine
from pricewright.operators.panel import Panel
from pricewright.operators.series import SeriesFrame
from pricewright.runtime import run_concurrently
from pricewright.sources.tables import Source, InputTables

Day = date | str

# Default cutoff: jobs only read bars dated before this month.
REFERENCE_DATE = date(2024, 12, 1)


def load_inputs(
    spark: SparkSession, source: Source, reference_date: Day
) -> ForecastInputs:
    """Load and validate the prices and indicators, and plan the configured models."""
    tables = InputTables(spark, source)
    month = parse_month_param(reference_date)
    prices, plan, spine = run_concurrently(
        spark,
        lambda: tables.prices,
        lambda: tables.config.plan(),
        lambda: load_spine(spark, source, month),
    )
    config = tables.config
    inputs = ForecastInputs(
        month,
        prices,
        plan,
        config.holidays,
        spine,
        config.holdout_rows,
        config.resamples,
    ).excluding(config.excluded)
    model_exclusions = config.excluded_features
    return (
        inputs
        if model_exclusions is None
        else inputs.excluding_per_model(model_exclusions)
    )


def load_bars(spark: SparkSession, source: Source, reference_date: Day) -> SeriesFrame:
    """Load the deduplicated, ordered bars of all series before the reference month."""
    return ordered_bars(
        InputTables(spark, source).prices, parse_month_param(reference_date)
    )


def load_spine(
    spark: SparkSession, source: Source, reference_date: Day
) -> IndicatorSpine:
    """Load the model indicators on a monthly date spine up to the reference month."""
    tables = InputTables(spark, source)
    month = parse_month_param(reference_date)
    return IndicatorSpine.build(
        spark, tables.indicators, month, names=tables.indicator_names
    )


def load_panel(
    spark: SparkSession,
    source: Source,
    reference_date: Day,
    horizons: Sequence[int] = (),
) -> Panel:
    """Load the panel for pooled models, covering both configured and unconfigured series."""
    tables = InputTables(spark, source)
    horizons = horizons or tables.horizons
    bars, holidays, spine = run_concurrently(
        spark,
        lambda: ordered_bars(
            tables.prices, parse_month_param(reference_date), fan_out=len(horizons)
        ),
        lambda: tables.holidays,
        lambda: load_spine(spark, source, reference_date),
    )
    return Panel(bars, holidays, spine, horizons)
