"""DuckDB SQL equivalents of the forecast archive jobs."""

from pricewright.plans.inputs_sql import (
    HORIZONS,
    ordered_bars,
    plus_months,
    relative_error,
)
from pricewright.plans.stored_sql import stored_forecasts

_WITH_ACTUALS = f"""
WITH actuals AS (
    SELECT grain_id, dt, avg(DISTINCT v_mean) AS actual
    FROM price_history WHERE isfinite(v_mean) GROUP BY ALL
),
settled AS (
    SELECT f.*, actual FROM (SELECT DISTINCT * FROM forecast_archive) f
    JOIN actuals a ON a.grain_id = f.grain_id AND a.dt = {plus_months("snapshot_dt", "h")}
)"""

FORECAST_CSV_EXPORT = r"""
SELECT snapshot_dt AS folder_dt,
       printf('%s,%s,%d,%.2f,%.2f,%.2f', snapshot_dt::VARCHAR,
              if(regexp_matches(grain_id, '[,"\r\n]'), '"' || replace(grain_id, '"', '""') || '"',
                 grain_id),
              h, pred + 0.0, pred_min + 0.0, pred_max + 0.0) AS csv_line
FROM (SELECT DISTINCT * FROM forecast_archive)"""

FORECAST_ARCHIVE_UPSERT = f"""
WITH runs AS (FROM ({stored_forecasts("DATE '2024-11-01'")}) UNION ALL FROM ({stored_forecasts()}))
SELECT * EXCLUDE (target_dt), 'new' AS origin FROM runs
UNION ALL
SELECT DISTINCT *, 'archive' FROM forecast_archive ANTI JOIN runs USING (snapshot_dt, grain_id)"""

PUBLISHED_FORECAST_ACCURACY = f"""{_WITH_ACTUALS}
SELECT grain_id, h, count(*) AS n, 100 * avg({relative_error("actual", "pred")}) AS mape_pct,
       sqrt(avg((actual - pred) ** 2)) AS rmse,
       rmse / nullif(max(actual) - min(actual), 0) AS nrmse, avg(abs(actual - pred)) AS mae,
       CASE WHEN n = 1 THEN NULL WHEN max(actual) = min(actual) THEN (rmse = 0)::DOUBLE
            ELSE 1 - rmse ** 2 / var_pop(actual) END AS r2
FROM settled GROUP BY grain_id, h"""

PUBLISHED_BAND_COVERAGE = f"""{_WITH_ACTUALS}
SELECT snapshot_dt, h, count(*) AS n, count(*) FILTER (side = 'below') AS n_below,
       count(*) FILTER (side = 'inside') AS n_inside, count(*) FILTER (side = 'above') AS n_above,
       count(*) FILTER (pred_min = 0) AS n_floored, n_inside / n AS coverage,
       avg((pred_max - pred_min) / pred) FILTER (pred > 0) AS mean_rel_width
FROM (SELECT *, if(actual < pred_min, 'below', if(actual > pred_max, 'above', 'inside')) AS side
      FROM settled)
GROUP BY snapshot_dt, h"""

BAND_CALIBRATION = f"""{_WITH_ACTUALS}
SELECT h, len(scores) AS n,
       scores[(n * 90 + 99) // 100] AS z_90, scores[(n * 95 + 99) // 100] AS z_95
FROM (SELECT h, list_sort(list(abs(actual - pred) / ((pred_max - pred) / 1.645))) AS scores
      FROM settled WHERE pred_max > pred GROUP BY h)"""

FORECAST_SKILL_VS_NAIVE = f"""{_WITH_ACTUALS}
SELECT s.grain_id, h, count(*) AS n, avg(abs(s.actual - pred)) AS mae,
       avg(abs(s.actual - a.actual)) AS naive_mae, 1 - mae / nullif(naive_mae, 0) AS skill,
       count(*) FILTER (abs(s.actual - a.actual) - abs(s.actual - pred) > 1e-6) AS n_wins
FROM settled s ASOF JOIN actuals a ON a.grain_id = s.grain_id AND s.snapshot_dt > a.dt
GROUP BY s.grain_id, h"""

FORECAST_REVISIONS = f"""
SELECT *, pred - prev_pred AS revision, revision / nullif(abs(prev_pred), 0) AS rel_revision
FROM (SELECT *, lag(snapshot_dt) OVER w AS prev_snapshot_dt, lag(pred) OVER w AS prev_pred
      FROM (SELECT grain_id, {plus_months("snapshot_dt", "h")} AS target_dt, snapshot_dt, h,
                   avg(DISTINCT pred) AS pred
            FROM forecast_archive GROUP BY ALL)
      WINDOW w AS (PARTITION BY grain_id, target_dt ORDER BY snapshot_dt))"""

WORST_FORECAST_SERIES = f"""{_WITH_ACTUALS}
SELECT snapshot_dt,
       row_number() OVER (PARTITION BY snapshot_dt ORDER BY mape DESC, grain_id)::INT AS place,
       grain_id, product, n, mape
FROM (SELECT snapshot_dt, grain_id, count(*) AS n, avg({relative_error("actual", "pred")}) AS mape
      FROM settled GROUP BY ALL)
LEFT JOIN series_spec USING (grain_id) QUALIFY place <= 10"""

NAIVE_BASELINE_ERRORS = f"""
WITH priced AS (
    SELECT *, row_number() OVER (PARTITION BY grain_id ORDER BY seq DESC) AS from_end
    FROM ({ordered_bars()}) WHERE v_mean IS NOT NULL
),
tests AS (
    SELECT t.*, horizon,
           (SELECT v_mean FROM priced
            WHERE grain_id = t.grain_id AND from_end = t.from_end + horizon) AS last_known,
           (SELECT arg_max(v_mean, seq) FROM priced
            WHERE grain_id = t.grain_id AND dt = {plus_months("t.dt", -12)}) AS year_ago
    FROM priced t, {HORIZONS} WHERE from_end <= 6
)
SELECT grain_id, horizon,
       count(last_known)::INT AS n_last, avg({relative_error("v_mean", "last_known")}) AS mape_last,
       count(year_ago)::INT AS n_year, avg({relative_error("v_mean", "year_ago")}) AS mape_year
FROM tests GROUP BY ALL"""
