"""DuckDB SQL equivalents of the forecast release check and interval calibration jobs."""

from pricewright.plans.inputs_sql import plus_months
from pricewright.plans.model_features_sql import PLAN

FORECAST_RELEASE_CHECK = f"""WITH {PLAN},
held AS (
    SELECT snapshot_dt, grain_id, h, count(*) AS n, min(pred) AS one_pred,
           bool_or(pred_min < 0 OR pred < pred_min OR pred > pred_max) AS has_bad_band
    FROM (SELECT DISTINCT * FROM forecast_archive) GROUP BY ALL
),
wanted AS (
    SELECT snapshot_dt, grain_id, horizon - 1 AS h, true AS is_planned
    FROM planned, (SELECT DISTINCT snapshot_dt FROM forecast_archive)
),
bars AS (
    SELECT grain_id, dt AS last_dt, max(v_mean) AS last_price
    FROM price_history WHERE isfinite(v_mean) AND v_mean > 0 GROUP BY ALL
)
SELECT snapshot_dt, p.grain_id, h, coalesce(n, 0) AS n_versions, if(n = 1, one_pred, NULL) AS pred,
       last_dt, last_price,
       CASE WHEN n IS NULL THEN 'missing' WHEN is_planned IS NULL THEN 'unplanned'
            WHEN n > 1 THEN 'conflicting' WHEN has_bad_band THEN 'bad_band'
            WHEN date_diff('month', last_dt, snapshot_dt) IS DISTINCT FROM 1 THEN 'stale'
            WHEN one_pred > 5 * last_price OR 5 * one_pred < last_price THEN 'implausible'
            ELSE 'ok' END AS status
FROM (FROM held FULL JOIN wanted USING (snapshot_dt, grain_id, h)) p
ASOF LEFT JOIN bars ON bars.grain_id = p.grain_id AND snapshot_dt > last_dt"""

CALIBRATED_FORECAST_BANDS = f"""
WITH forecasts AS (
    SELECT *, (pred_max - pred) / 1.645 AS sigma,
           (SELECT avg(DISTINCT v_mean) FROM price_history
            WHERE grain_id = f.grain_id AND dt = f.target_dt AND isfinite(v_mean)) AS actual
    FROM (SELECT DISTINCT *, {plus_months("snapshot_dt", "h")} AS target_dt FROM forecast_archive) f
),
evidence AS (
    SELECT run.snapshot_dt, run.h, list_sort(list(abs(actual - pred) / sigma)) AS scores
    FROM (SELECT DISTINCT snapshot_dt, h FROM forecasts) run JOIN forecasts f
    ON f.h = run.h AND f.snapshot_dt < run.snapshot_dt AND f.target_dt < run.snapshot_dt
    WHERE actual IS NOT NULL AND sigma > 0 GROUP BY ALL
)
SELECT snapshot_dt, grain_id, h, pred, pred_min, pred_max, coalesce(len(scores), 0) AS n_scores,
       coalesce(scores[(n_scores * 9 + 9) // 10], 1.645) AS z,
       greatest(pred - z * greatest(sigma, 0), 0) AS new_min,
       pred + z * greatest(sigma, 0) AS new_max,
       actual, actual BETWEEN new_min - 1e-6 AND new_max + 1e-6 AS inside
FROM forecasts LEFT JOIN evidence USING (snapshot_dt, h)"""
