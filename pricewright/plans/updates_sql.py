"""DuckDB SQL equivalents of the price history update jobs."""

from pricewright.plans.inputs_sql import BAR_COLUMNS, DISTINCT_PRICES, select_finite
from pricewright.plans.intake_sql import CLASSIFIED_DELIVERIES, MONTHLY_BARS
from pricewright.sources.schemas import PRICE_MEASURES


def merged_history(delivery_filter: str = "true") -> str:
    """Build SQL for the history after upserting the deliveries that match ``delivery_filter``."""
    return f"""
WITH winners AS (
    SELECT grain_id, bar_month AS dt, source_freq, {select_finite(*PRICE_MEASURES)}, v_count, delivery_id
    FROM ({CLASSIFIED_DELIVERIES}) WHERE status = 'ok' AND {delivery_filter}
    QUALIFY row_number() OVER (PARTITION BY grain_id, bar_month
                               ORDER BY delivered_at DESC, delivery_id DESC) = 1
)
FROM winners
UNION ALL
SELECT {BAR_COLUMNS}, NULL FROM ({DISTINCT_PRICES}) ANTI JOIN winners USING (grain_id, dt)"""


def latest_features(bars_sql: str) -> str:
    """Build SQL for the features of the month following each series' latest bar."""
    return f"""
SELECT grain_id, last_dt, len(recent)::INT AS n_bars,
       recent[1] AS v_prev_1, recent[3] AS v_prev_3, recent[8] AS v_prev_8, recent[9] AS v_prev_9,
       list_avg(nine) AS v_mw_mean_9, list_stddev_samp(nine) AS v_mw_std_9,
       list_min(nine) AS v_mw_min_9, list_max(nine) AS v_mw_max_9,
       list_avg(eleven) AS v_mw_mean_11, list_stddev_samp(eleven) AS v_mw_std_11
FROM (SELECT grain_id, max(dt) AS last_dt, list(v_mean ORDER BY dt DESC, v_mean DESC) AS recent,
             if(len(recent) >= 9, recent[:9], NULL) AS nine,
             if(len(recent) >= 11, recent[:11], NULL) AS eleven
      FROM ({bars_sql}) WHERE v_mean IS NOT NULL GROUP BY grain_id)"""


def _features_as_of(as_of_date: str) -> str:
    snapshot_sql = f"FROM ({merged_history(f'delivered_at < {as_of_date}')}) WHERE dt < {as_of_date}"
    return (
        f"SELECT {as_of_date} AS snapshot_dt, * FROM ({latest_features(snapshot_sql)})"
    )


HISTORY_UPSERT = merged_history()

QUOTES_INTO_HISTORY = f"""
WITH quoted AS ({MONTHLY_BARS})
SELECT *, 'quotes' AS origin FROM quoted
UNION ALL
SELECT *, 'history' FROM ({DISTINCT_PRICES}) ANTI JOIN quoted USING (grain_id, dt)"""

POINT_IN_TIME_FEATURES = " UNION ALL ".join(
    _features_as_of(f"DATE '2025-{month:02d}-01'") for month in range(7, 12)
)
