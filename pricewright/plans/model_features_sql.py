"""DuckDB SQL equivalents of the model plan, feature, split and scaler jobs."""

from pricewright.operators.indicators import WEATHER_INDICATORS
from pricewright.plans.inputs_sql import (
    DISTINCT_PRICES,
    INDICATOR_NAMES,
    INDICATORS,
    MONTH,
    calendar_counts,
    ordered_bars,
    plus_months,
    spine,
)

PLAN = f"""
checked AS (
    SELECT *,
           CASE WHEN product IS NULL THEN 'no_series'
                WHEN list_count(lags) < greatest(len(lags), 1) OR window_rows < 2 THEN 'bad_spec'
                WHEN list_min(lags) < horizon THEN 'leaks'
                WHEN n_estimators + max_depth IS NULL THEN 'no_settings' ELSE 'ok' END AS status,
           flatten([
               if(bar_lags, [stem || horizon FOR stem IN ['v_low_', 'v_high_', 'v_std_']], []),
               if(holidays, ['holidays'], []),
               if(weekends, ['weekends'], []),
               ['month_' || m FOR m IN range(1, 13) IF list_contains(onehot_months, m)],
               ['v_prev_' || n FOR n IN lags],
               if(lags = [1], [],
                  ['v_mw_' || s || list_max(lags) FOR s IN ['mean_', 'std_', 'min_', 'max_']]),
               if(window_rows IS NULL, [], ['v_mw_' || s || window_rows FOR s IN ['mean_', 'std_']])
           ]) AS listed
    FROM horizon_spec LEFT JOIN series_spec USING (grain_id)
),
model_plan AS (
    SELECT *, list_filter(listed, lambda n, i: list_position(listed, n) = i) AS own_names,
           if(status = 'ok', own_names || {INDICATOR_NAMES}, NULL) AS feature_names
    FROM checked
),
planned AS (FROM model_plan WHERE status = 'ok')"""

# Compute each feature from its name; the suffix ``n`` is a lag, a window size or a month.
_VALUE_BY_NAME = """
    CASE WHEN name = 'holidays' THEN holidays WHEN name = 'weekends' THEN weekends
         WHEN name ^@ 'v_low' THEN low_lag WHEN name ^@ 'v_high' THEN high_lag
         WHEN name ^@ 'v_std' THEN std_lag WHEN name ^@ 'month' THEN (month(dt) = n)::INT
         WHEN name ^@ 'v_prev' THEN earlier[n]
         WHEN list_count(frame) < n THEN NULL
         WHEN name ^@ 'v_mw_mean' THEN list_avg(frame)
         WHEN name ^@ 'v_mw_min' THEN list_min(frame) WHEN name ^@ 'v_mw_max' THEN list_max(frame)
         WHEN n > 1 AND list_min(frame) = list_max(frame) THEN 0
         ELSE list_stddev_samp(frame) END"""


def feature_ctes(month: str = MONTH, prices: str = DISTINCT_PRICES) -> str:
    """Build the CTEs from the model plan through ``training``, ``scoring`` and ``split``."""
    return f"""{PLAN},
bars AS ({ordered_bars(month, prices)}),
spans AS (SELECT grain_id, min(dt) AS first_dt, max(dt) AS last_dt FROM bars GROUP BY 1),
anchor_dates AS (
    SELECT *, make_date(unnest(range(year(first_dt), year(last_dt) + 1)), anchor_month, 1) AS dt
    FROM planned JOIN spans USING (grain_id)
    WHERE anchor_month IS NOT NULL AND anchor_value IS NOT NULL
),
extended AS (
    SELECT grain_id, horizon, dt, seq, 'bar' AS row_kind, v_mean, v_low, v_high,
           if(fix_single_std AND v_count = 1, 0, v_std) AS v_std
    FROM planned JOIN bars USING (grain_id)
    UNION ALL
    SELECT grain_id, horizon, dt, 0, 'anchor', anchor_value, 0, 0, 0
    FROM anchor_dates ANTI JOIN bars USING (grain_id, dt) WHERE dt <= last_dt
    UNION ALL
    SELECT grain_id, horizon, {plus_months("last_dt", "unnest(range(1, horizon + 1))")}, 0,
           'future', NULL, NULL, NULL, NULL
    FROM planned JOIN spans USING (grain_id)
),
lagged AS (
    SELECT grain_id, horizon, row_number() OVER w AS seq, dt, row_kind, bar_lags,
           if(bar_lags, trunc(v_mean), v_mean) AS label,
           if(bar_lags, lag(v_low, horizon) OVER w, NULL) AS low_lag,
           if(bar_lags, lag(v_high, horizon) OVER w, NULL) AS high_lag,
           if(bar_lags, lag(v_std, horizon) OVER w, NULL) AS std_lag
    FROM extended JOIN planned USING (grain_id, horizon)
    WINDOW w AS (PARTITION BY grain_id, horizon ORDER BY dt, extended.seq)
),
recipe AS (
    SELECT * EXCLUDE (bar_lags)
             REPLACE (row_number() OVER (PARTITION BY grain_id, horizon ORDER BY seq)::INT AS seq)
    FROM lagged
    WHERE NOT bar_lags OR (low_lag + high_lag + std_lag IS NOT NULL
                           AND (label IS NOT NULL OR row_kind = 'future'))
),
remembered AS (
    SELECT *, {calendar_counts("dt")},
           list_reverse(list(label) OVER (PARTITION BY grain_id, horizon ORDER BY seq
                                          ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM recipe
),
named AS (
    SELECT *, try_cast(split_part(name, '_', -1) AS BIGINT) AS n,
           earlier[shift:shift + n - 1] AS frame
    FROM (SELECT r.*, lags[1] AS shift, unnest(own_names) AS name,
                 generate_subscripts(own_names, 1) AS place
          FROM remembered r JOIN planned USING (grain_id, horizon))
),
valued AS (
    SELECT grain_id, horizon, seq, dt, row_kind, label, shift,
           list(({_VALUE_BY_NAME})::DOUBLE ORDER BY place) AS own
    FROM named GROUP BY ALL
),
complete AS MATERIALIZED (
    SELECT grain_id, horizon, seq, v.dt, label, own || [{INDICATORS}] AS features
    FROM valued v JOIN ({spine(month)}) s ON s.dt = {plus_months("v.dt", "-shift")}
    WHERE list_count(own) = len(own) AND (label IS NOT NULL OR row_kind = 'future')
),
training AS (FROM complete WHERE label IS NOT NULL),
scoring AS (FROM complete QUALIFY seq = max(seq) OVER (PARTITION BY grain_id, horizon)),
split AS (
    SELECT *, if(row_number() OVER (PARTITION BY grain_id, horizon ORDER BY seq DESC) <= 6,
                 'holdout', 'train') AS split_role
    FROM training QUALIFY count(*) OVER (PARTITION BY grain_id, horizon) > 6
)"""


def unnest_features(table: str) -> str:
    """Build a subquery that unnests ``table`` into ``feature`` and ``feature_value`` rows."""
    return f"""(
    SELECT r.* EXCLUDE (features), unnest(feature_names) AS feature,
           generate_subscripts(feature_names, 1)::INT AS feature_no,
           unnest(features) AS feature_value
    FROM {table} r JOIN planned USING (grain_id, horizon))"""


_WITH_FEATURES = f"WITH {feature_ctes()}"

MODEL_PLAN = f"""WITH {PLAN}
SELECT grain_id, horizon, product, learner, status, feature_names FROM model_plan"""

RECIPE_ROWS = f"{_WITH_FEATURES} FROM recipe WHERE row_kind <> 'future'"

TRAINING_FEATURES = f"{_WITH_FEATURES} FROM training"

SCORING_FEATURES = f"""{_WITH_FEATURES}
SELECT grain_id, horizon, feature, feature_no, dt AS target_dt, feature_value
FROM {unnest_features("scoring")}"""

DESIGN_MATRIX = f"""{_WITH_FEATURES}
SELECT grain_id, horizon, seq, label, list(feature_value ORDER BY feature_no) AS features,
       count(*)::INT AS n_features, (count(*) - count(feature_value))::INT AS n_missing
FROM {unnest_features("training")}
WHERE feature NOT IN {("holidays", "stat056", "stat077", *WEATHER_INDICATORS)}
GROUP BY ALL"""

HOLDOUT_SPLIT = f"{_WITH_FEATURES} SELECT * EXCLUDE (features) FROM split"

SKIPPED_MODELS = f"""{_WITH_FEATURES},
counted AS (
    SELECT grain_id, horizon, status,
           (SELECT count(*) FROM bars WHERE grain_id = p.grain_id) AS n_bars,
           (SELECT count(*) FROM training
            WHERE grain_id = p.grain_id AND horizon = p.horizon) AS n_rows
    FROM model_plan p
)
SELECT grain_id, horizon,
       if(status <> 'ok', status, if(n_bars = 0, 'no_history', 'too_short')) AS reason,
       n_bars, n_rows
FROM counted ANTI JOIN split USING (grain_id, horizon)"""

CV_FOLDS = f"""{_WITH_FEATURES}
SELECT grain_id, horizon, fold, count(*)::INT AS n_valid, (max(n) - count(*))::INT AS n_fit,
       min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(dt, seq) AS first_dt, arg_max(dt, seq) AS last_dt
FROM (SELECT *, ntile(5) OVER (PARTITION BY grain_id, horizon ORDER BY seq)::INT AS fold,
             count(*) OVER (PARTITION BY grain_id, horizon) AS n
      FROM split WHERE split_role = 'train')
WHERE n >= 5 GROUP BY ALL"""

_WITH_SCALERS = f"""{_WITH_FEATURES},
trained AS (
    SELECT grain_id, horizon, feature, count(*) AS n_rows, count(feature_value)::INT AS n_values,
           avg(feature_value) AS mean, stddev_pop(feature_value) AS deviation,
           min(feature_value) AS train_min, max(feature_value) AS train_max
    FROM {unnest_features("split")} WHERE split_role = 'train' GROUP BY ALL
),
scalers AS (
    SELECT grain_id, horizon, feature, if(scaler = 'standard', 'standard', 'minmax') AS kind,
           n_values, if(kind = 'standard', mean, train_min) AS center,
           if(train_max - train_min <= 1e-12 * greatest(abs(train_min), abs(train_max)), 1,
              if(kind = 'standard', deviation, train_max - train_min)) AS spread
    FROM trained JOIN series_spec USING (grain_id)
)"""

SCALER_PARAMETERS = f"{_WITH_SCALERS} FROM scalers"

SCALED_FEATURES = f"""{_WITH_SCALERS}
SELECT grain_id, horizon, seq, split_role, label,
       list((feature_value - center) / spread ORDER BY feature_no) AS scaled
FROM {unnest_features("split")} JOIN scalers USING (grain_id, horizon, feature) GROUP BY ALL"""

SCORING_FEATURE_DRIFT = f"""{_WITH_SCALERS}
SELECT grain_id, horizon, feature,
       CASE WHEN feature_value IS NULL THEN if(n_values = n_rows, 'now_missing', NULL)
            WHEN n_values = 0 THEN 'never_seen'
            WHEN train_min - feature_value > 1e-9 * greatest(1, abs(feature_value)) THEN 'below'
            WHEN feature_value - train_max > 1e-9 * greatest(1, abs(feature_value)) THEN 'above'
       END AS finding,
       feature_value, train_min, train_max
FROM {unnest_features("scoring")} JOIN trained USING (grain_id, horizon, feature)
WHERE finding IS NOT NULL"""
