"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from pricewright.operators.indicators import MODEL_INDICATORS
from pricewright.plans.inputs_sql import (
    INDICATORS,
    calendar_counts,
    select_finite,
    plus_months,
)
from pricewright.plans.intake_sql import (
    CLASSIFIED_DELIVERIES,
    MONTHLY_BARS,
    aggregate_quotes,
)
from pricewright.plans.stored_sql import stored_forecasts
from pricewright.plans.updates_sql import HISTORY_UPSERT, latest_features

STREAM_MONTHLY_BARS = MONTHLY_BARS

STREAM_CLOSED_MONTH_BARS = f"""
WITH timed AS (
    SELECT *, date_trunc('month', observed_at) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes
    FROM price_quotes
),
on_time AS (
    FROM timed WHERE received_at < closes AND closes <= (SELECT max(received_at) FROM timed)
){aggregate_quotes("on_time")}"""

STREAM_HISTORY_UPSERT = HISTORY_UPSERT

STREAM_BAR_ENRICHMENT = f"""
SELECT delivery_id, grain_id, bar_month AS dt, v_mean, product, {calendar_counts("bar_month")},
       [{INDICATORS}] AS indicators
FROM ({CLASSIFIED_DELIVERIES}) LEFT JOIN series_spec USING (grain_id)
LEFT JOIN (SELECT dt AS source_dt, {select_finite(*MODEL_INDICATORS)}
           FROM stat_indicators FULL JOIN weather_indicators USING (dt))
       ON source_dt = {plus_months("bar_month", -1)}
WHERE status = 'ok'"""

STREAM_LATEST_FEATURES = latest_features(HISTORY_UPSERT)

STREAM_STORED_MODEL_FORECASTS = stored_forecasts("DATE '2025-10-01'", HISTORY_UPSERT)

STREAM_BAND_BREACHES = f"""
SELECT *, if(actual < pred_min, 'below', 'above') AS side,
       if(actual < pred_min, pred_min - actual, actual - pred_max) AS excess
FROM (SELECT delivery_id, snapshot_dt, grain_id, h, bar_month AS target_dt, v_mean AS actual,
             min(pred_min) AS pred_min, max(pred_max) AS pred_max
      FROM ({CLASSIFIED_DELIVERIES}) JOIN forecast_archive USING (grain_id)
      WHERE status = 'ok' AND bar_month = {plus_months("snapshot_dt", "h")} GROUP BY ALL)
WHERE actual < pred_min OR actual > pred_max"""
