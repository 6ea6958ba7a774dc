"""Detect price outliers and seasonality across all series before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.functions.dates import parse_month_param
from pricewright.operators import screening
from pricewright.operators.history import BAR_ORDER, deduplicate_bars
from pricewright.plans.inputs import REFERENCE_DATE, Day
from pricewright.runtime import materialize, new_temp_path
from pricewright.sources import schemas
from pricewright.sources.files import save_table, save_tables_atomically
from pricewright.sources.tables import Source, InputTables


def price_spike_screen(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    neighbours: int = 6,
    factor: float = 5.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each bar's rolling median and status, e.g. ``high`` for a price in the wrong unit.

    Non-positive prices and high or low outliers are written to ``quarantine``. The remaining bars
    are written to ``price_history.parquet``, which the monthly run can read. No price is modified.
    """
    bars = deduplicate_bars(
        InputTables(spark, source).prices, parse_month_param(reference_date)
    )
    tiebreakers = [
        name for name in schemas.BARS if name not in ("grain_id", *BAR_ORDER)
    ]
    ordered = bars.numbered([*BAR_ORDER, *tiebreakers])
    screened = materialize(screening.screen_spikes(ordered, neighbours, factor))
    is_rejected = col("status").isin(*screening.REJECTED_STATUSES)
    history = screened.where(~is_rejected).select(*schemas.BARS)
    output_path = output_dir or new_temp_path(spark, "screened-prices")
    outputs = {
        "price_history.parquet": history,
        "quarantine": screened.where(is_rejected),
    }
    save_tables_atomically(spark, output_path, outputs)
    return screened.select("grain_id", "seq", "dt", "v_mean", "usual_price", "status")


def season_settings(
    spark: SparkSession,
    source: Source,
    reference_date: Day = REFERENCE_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Derive one-hot months and a season anchor for each series that trades only part of the year.

    The settings are written with the column names and types of ``series_spec``.
    """
    bars = deduplicate_bars(
        InputTables(spark, source).prices, parse_month_param(reference_date)
    )
    seasons = materialize(screening.detect_seasons(bars))
    save_table(
        seasons.drop("break_months"),
        output_dir or new_temp_path(spark, "season-settings"),
    )
    return seasons
