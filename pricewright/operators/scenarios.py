"""What-if scenarios: copies of feature rows with adjusted or missing indicator values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from pricewright.operators.indicators import STAT_INDICATORS, WEATHER_INDICATORS


class IndicatorChange(NamedTuple):
    """An indicator adjustment: ``value * factor + shift``, or null if ``blank`` is set."""

    shift: float = 0.0
    factor: float = 1.0
    blank: bool = False


Scenarios = Mapping[str, Mapping[str, IndicatorChange]]

STANDARD_SCENARIOS: Scenarios = {
    "warm": {
        name: IndicatorChange(shift=2) for name in WEATHER_INDICATORS if "temp" in name
    },
    "dry": {"rainfall": IndicatorChange(factor=0.5)},
    "stats_up": dict.fromkeys(STAT_INDICATORS, IndicatorChange(factor=1.1)),
    "stats_late": dict.fromkeys(STAT_INDICATORS, IndicatorChange(blank=True)),
}


def apply_scenarios(
    df: DataFrame, indicators: Sequence[str], scenarios: Scenarios
) -> DataFrame:
    """Expand each row into a baseline row (null ``scenario``) and one row per named scenario.

    The ``features`` array must end with the ``indicators``. Null indicators stay null. ``changed``
    lists the indicators whose values differ from the baseline.
    """
    for name, changes in scenarios.items():
        if unknown := sorted(changes.keys() - set(indicators)):
            raise ValueError(
                f"scenario {name!r} lists unknown indicators: {', '.join(unknown)}"
            )

    def build_scenario_struct(
        name: str | None, changes: Mapping[str, IndicatorChange]
    ) -> Column:
        ordered_changes = [
            changes.get(indicator, IndicatorChange()) for indicator in indicators
        ]
        factors = ", ".join(
            "NULL" if change.blank else f"{change.factor}D"
            for change in ordered_changes
        )
        shifts = ", ".join(f"{change.shift}D" for change in ordered_changes)
        return struct(
            lit(name).cast("string").alias("scenario"),
            expr(f"CAST(array({factors}) AS array<double>) AS factors"),
            expr(f"CAST(array({shifts}) AS array<double>) AS shifts"),
        )

    scenario_structs = array(
        *(build_scenario_struct(*item) for item in {None: {}, **scenarios}.items())
    )
    n_base_features = f"size(features) - {len(indicators)}"
    changed_names = expr("filter(names, (name, k) -> NOT before[k] <=> after[k])")
    return (
        df.select("*", inline(scenario_structs))
        .withColumn("names", lit(list(indicators)).cast("array<string>"))
        .selectExpr(
            "*", f"slice(features, {n_base_features} + 1, {len(indicators)}) AS before"
        )
        .selectExpr(
            "*",
            "transform(before, (value, k) -> value * factors[k] + shifts[k]) AS after",
        )
        .withColumn(
            "features", expr(f"concat(slice(features, 1, {n_base_features}), after)")
        )
        .select(*df.columns, "scenario", changed_names.alias("changed"))
    )
