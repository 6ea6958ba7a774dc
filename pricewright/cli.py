"""Command-line entry point for the monthly forecast run."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pricewright.functions.dates import parse_date_param
from pricewright.operators.features import BOOTSTRAP_RESAMPLES, HOLDOUT_ROWS
from pricewright.plans.publishing import monthly_forecast_run
from pricewright.plans.single_fit import train_once_run
from pricewright.presets import korean_market
from pricewright.session import session_builder
from pricewright.sources import schemas
from pricewright.sources.readers import read_table
from pricewright.sources.tables import ForecastConfig, FileSource


def main(arguments: Sequence[str] | None = None) -> None:
    """Train every configured model and publish its forecast with a 90 percent band as CSV."""
    parser = argparse.ArgumentParser(prog="pricewright", description=main.__doc__)
    parser.add_argument("date", help="any day of the reference month, yyyy-MM-dd")
    parser.add_argument("prices", help="Parquet table of monthly bars")
    parser.add_argument(
        "indicators", help="Parquet tables of indicators, separated by commas"
    )
    parser.add_argument(
        "output", help="where the CSV goes, in place of an earlier run's"
    )
    config_group = parser.add_mutually_exclusive_group(required=True)
    config_group.add_argument(
        "--config", metavar="FOLDER", help="folder with specs and holidays"
    )
    config_group.add_argument(
        "--korea", metavar="HOLIDAYS", help="use the preset, with these holidays"
    )
    parser.add_argument(
        "--exclude", nargs="+", default=(), metavar="FEATURE", help="leave out"
    )
    parser.add_argument(
        "--horizons", nargs="+", type=int, metavar="MONTHS", help="only these"
    )
    parser.add_argument(
        "--holdout-rows", type=int, default=HOLDOUT_ROWS, help="kept from training"
    )
    parser.add_argument(
        "--resamples", type=int, default=BOOTSTRAP_RESAMPLES, help="boosted refits"
    )
    parser.add_argument(
        "--tune",
        choices=("none", "missing", "all"),
        default="missing",
        help="models to tune first",
    )
    parser.add_argument(
        "--explain", action="store_true", help="export attributions beside it"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--single-file", action="store_true", help="implied by an output in .csv"
    )
    output_group.add_argument(
        "--full",
        action="store_true",
        help="also write models, backtest and attributions",
    )
    args = parser.parse_args(arguments)
    try:
        ref_date = parse_date_param(args.date)
    except ValueError as error:
        parser.error(str(error))

    spark = session_builder().getOrCreate()
    if args.config:
        config = ForecastConfig.read(spark, args.config)
    else:
        config = korean_market(read_table(spark, args.korea, schemas.HOLIDAYS))
    overrides = {
        name: getattr(args, name) for name in ("horizons", "holdout_rows", "resamples")
    }
    config = replace(config, excluded=args.exclude, **overrides)
    source = FileSource(args.prices, args.indicators, config)
    if args.full:
        forecasts_df = train_once_run(
            spark, source, ref_date, date.today(), args.output, args.tune
        )
    else:
        forecasts_df = monthly_forecast_run(
            spark,
            source,
            ref_date,
            args.output,
            tune=args.tune,
            single_file=args.single_file or args.output.endswith(".csv"),
            explain_on=date.today() if args.explain else None,
        )
    print(f"{forecasts_df.count()} forecasts written to {args.output}")
