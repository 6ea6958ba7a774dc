"""Trees make up most of a fit result, so outputs that do not need them must not read them."""

from __future__ import annotations

import re
from dataclasses import replace

from pricewright.models import forecasting
from pricewright.models.fitting import SCORING_FILTER
from pricewright.plans.inputs import REFERENCE_DATE, load_inputs


def test_forecasts_and_attributions_prune_tree_columns(spark, odd_dir, capsys):
    inputs = replace(load_inputs(spark, odd_dir, REFERENCE_DATE), resamples=3)
    fitted_models = forecasting.FittedModels.of(inputs, explained=SCORING_FILTER)
    for output_df in (
        fitted_models.predictions(SCORING_FILTER),
        fitted_models.exported_attributions(),
    ):
        output_df.explain("formatted")
        plan = capsys.readouterr().out
        assert "details#" in plan and not re.search(r"\bnodes\b", plan)
