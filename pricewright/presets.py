"""Preset configuration for five Korean price series: four crops and wholesale electricity (SMP)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.operators.indicators import STATISTIC_NUMBERS
from pricewright.sources import schemas
from pricewright.sources.tables import ForecastConfig

# Hyperparameter search grid for each learner type.
_PARAM_GRIDS = {
    "boosted": {
        "grid_trees": [100, 200, 300],
        "grid_depths": [3, 5, 7],
        "grid_rates": [0.01, 0.1, 0.2, 0.3],
        "grid_subsamples": [0.8, 0.9, 1.0],
    },
    "forest": {"grid_trees": [100, 200, 300, 350], "grid_depths": [5, 10, 15, 20, 25]},
}

# Series ID, learner and enabled feature engineering steps for each product.
_PRODUCTS = {
    "cabbage": ("_21100:FD", "boosted", ("bar_lags", "holidays")),
    "strawberry": ("_22600:FD", "forest", ("bar_lags",)),
    "tomato": ("_22500:FD", "boosted", ("weekends",)),
    "SMP": (
        "_SMP:FD",
        "boosted",
        ("fix_single_std", "bar_lags", "holidays", "weekends"),
    ),
    "rice": ("_111EE:FD", "forest", ()),
}
_RECIPE_STEPS = ("fix_single_std", "bar_lags", "holidays", "weekends")

# Strawberries are traded from November to May, and each season starts from a placeholder price.
_SEASONAL_SETTINGS = {
    "strawberry": {
        "scaler": "minmax",
        "onehot_months": [1, 2, 3, 4, 5, 11, 12],
        "anchor_month": 11,
        "anchor_value": 2000.0,
    }
}

# Tuned parameters for horizons 1 to 7: lags, window, trees, depth, learning rate and subsample.
_TUNED_PARAMS = {
    "cabbage": (
        ([1, 3, 8, 9], 11, 100, 3, 0.2, 0.9),
        ([2, 3, 6], 8, 100, 3, 0.2, 0.9),
        ([3, 4, 9, 11], 11, 100, 3, 0.2, 0.8),
        ([4, 5, 6, 9, 11, 12], 14, 200, 3, 0.2, 0.9),
        ([5, 6, 7], 12, 300, 3, 0.01, 1.0),
        ([6, 11, 12, 13], 13, 100, 3, 0.3, 0.8),
        ([7, 8, 10, 12, 13, 15], 17, 100, 3, 0.3, 0.8),
    ),
    "strawberry": (
        ([1, 2], 7, 100, 5),
        ([2, 3, 4, 7, 8, 10], 9, 300, 10),
        ([3, 5, 7, 8, 9, 10, 11], 6, 300, 10),
        ([4, 6, 7, 8], 9, 100, 5),
        ([5, 7, 8, 13], 10, 100, 5),
        ([6, 7, 8, 9], 13, 100, 5),
        ([7], 11, 200, 10),
    ),
    "tomato": (
        ([1, 3, 7], 8, 300, 3, 0.1, 1.0),
        ([2, 3], 8, 200, 3, 0.3, 1.0),
        ([3, 4, 5, 8], 11, 200, 3, 0.3, 0.8),
        ([4, 6, 8, 10, 11], 14, 100, 3, 0.2, 0.8),
        ([5, 8, 9, 12], 16, 100, 3, 0.3, 0.8),
        ([6, 7, 8, 9, 11, 12, 13], 17, 300, 3, 0.2, 0.9),
        ([7, 8, 10, 11, 12, 14], 19, 200, 3, 0.1, 0.9),
    ),
    "SMP": (
        ([1, 2], 9, 200, 10, 0.1, 0.8),
        ([2, 3, 4], 11, 100, 5, 0.2, 0.8),
        ([3, 4, 5, 6], 13, 100, 10, 0.2, 1.0),
        ([4, 5], 16, 300, 5, 0.05, 0.8),
        ([5, 6, 7], 17, 200, 10, 0.01, 0.9),
        ([6, 7, 11, 13], 14, 200, 7, 0.1, 0.8),
        ([7, 8, 9, 11], 15, 300, 3, 0.2, 0.9),
    ),
    "rice": (
        ([1, 2, 3, 7, 9], 13, 300, 10),
        ([2, 4, 6, 7, 8, 9, 10], 12, 350, 10),
        ([3, 4, 5, 7, 8, 9], 12, 100, 20),
        ([4, 5, 7, 12], 10, 100, 15),
        ([5, 12, 13], 13, 100, 15),
        ([6, 8, 11, 12, 13, 14], 17, 200, 20),
        ([7, 8, 9, 10, 15], 16, 300, 10),
    ),
}

# Column headers of the national statistics and weather files, in the order of MODEL_INDICATORS.
KOREAN_INDICATORS = (
    *(f"KOSIS{number:03d}" for number in STATISTIC_NUMBERS),
    "평균기온(°C)",
    "평균최고기온(°C)",
    "평균최저기온(°C)",
    "최고기온(°C)",
    "최저기온(°C)",
    "평균해면기압(hPa)",
    "평균수증기압(hPa)",
    "평균상대습도(%)",
    "월합강수량(00~24h만)(mm)",
    "평균풍속(m/s)",
    "최대풍속(m/s)",
    "평균운량(1/10)",
    "일조율(%)",
    "합계 일사량(MJ/m2)",
    "평균 최저초상온도(°C)",
    "평균지면온도(°C)",
)


def korean_market(holidays_df: DataFrame) -> ForecastConfig:
    """Build the config for five products with seven tuned horizons each.

    ``holidays_df`` must have a ``holiday_date`` column.
    """
    series_specs, horizon_specs = [], []
    for product, (grain_id, learner, steps) in _PRODUCTS.items():
        base_spec = {"grain_id": grain_id, "product": product, "learner": learner}
        recipe = {
            "scaler": "standard",
            **{step: step in steps for step in _RECIPE_STEPS},
        }
        series_specs.append(
            base_spec
            | recipe
            | _PARAM_GRIDS[learner]
            | _SEASONAL_SETTINGS.get(product, {})
        )
        for horizon, params in enumerate(_TUNED_PARAMS[product], start=1):
            horizon_specs.append(
                dict(zip(schemas.HORIZON_SPEC, (grain_id, horizon, *params)))
            )
    spark = holidays_df.sparkSession
    return ForecastConfig(
        spark.createDataFrame(series_specs, schemas.to_ddl(schemas.SERIES_SPEC)),
        spark.createDataFrame(horizon_specs, schemas.to_ddl(schemas.HORIZON_SPEC)),
        holidays_df,
        KOREAN_INDICATORS,
    )
