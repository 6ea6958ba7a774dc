"""Schemas of the input and output tables."""

from __future__ import annotations

Schema = dict[str, str]

PRICE_MEASURES = ("v_open", "v_close", "v_sum", "v_mean", "v_low", "v_high", "v_std")

BARS: Schema = {
    "grain_id": "string",
    "dt": "date",
    "source_freq": "string",
    **dict.fromkeys(PRICE_MEASURES, "double"),
    "v_count": "bigint",
}

QUOTES: Schema = {
    "quote_id": "bigint",
    "grain_id": "string",
    "market_id": "bigint",
    "source_freq": "string",
    "observed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "price": "double",
    "remark": "string",
}

DELIVERIES: Schema = {
    "delivery_id": "bigint",
    "delivered_at": "timestamp_ntz",
    **BARS,
    "dt": "string",
}

HOLIDAYS: Schema = {"holiday_date": "date"}

SERIES_SPEC: Schema = {
    "grain_id": "string",
    "product": "string",
    "learner": "string",
    "scaler": "string",
    "fix_single_std": "boolean",
    "bar_lags": "boolean",
    "holidays": "boolean",
    "weekends": "boolean",
    "onehot_months": "array<int>",
    "anchor_month": "int",
    "anchor_value": "double",
    "grid_trees": "array<int>",
    "grid_depths": "array<int>",
    "grid_rates": "array<double>",
    "grid_subsamples": "array<double>",
}

HORIZON_SPEC: Schema = {
    "grain_id": "string",
    "horizon": "int",
    "lags": "array<int>",
    "window_rows": "int",
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "subsample": "double",
}

EXCLUDED_FEATURES: Schema = {
    "grain_id": "string",
    "horizon": "int",
    "excluded": "array<string>",
}

MODELS: Schema = {
    "grain_id": "string",
    "horizon": "int",
    "learner": "string",
    "trained_for": "date",
    "base_value": "double",
    "scaler": "array<struct<feature:string,center:double,spread:double>>",
    "nodes": (
        "array<struct<tree_no:int,node_no:int,feature:string,threshold:double,"
        "missing_left:boolean,left_no:int,right_no:int,leaf_value:double,cover:int>>"
    ),
}

FORECAST_PRICES = ("pred", "pred_min", "pred_max")

FORECASTS: Schema = {
    "snapshot_dt": "date",
    "grain_id": "string",
    "h": "int",
    **dict.fromkeys(FORECAST_PRICES, "double"),
}

ATTRIBUTIONS: Schema = {
    "feature": "string",
    "shap_value_mean_abs": "double",
    "month": "string",
    "product": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
