"""DuckDB SQL equivalents of the ingestion jobs."""

from pricewright.plans.inputs_sql import PRICES, deviation, ordered_bars
from pricewright.sources.schemas import PRICE_MEASURES

CLEAN_HISTORY = ordered_bars()


def aggregate_quotes(quotes_table: str) -> str:
    """Build a query that deduplicates ``quotes_table`` and aggregates it into monthly bars."""
    return f"""
SELECT grain_id, date_trunc('month', observed_at)::DATE AS dt,
       list(source_freq ORDER BY observed_at, quote_id)[1] AS source_freq,
       list(price ORDER BY observed_at, quote_id)[1] AS v_open,
       list(price ORDER BY observed_at, quote_id)[-1] AS v_close,
       sum(price) AS v_sum, avg(price) AS v_mean, min(price) AS v_low, max(price) AS v_high,
       {deviation("price")} AS v_std, count(*) AS v_count
FROM (SELECT DISTINCT ON (quote_id) * FROM {quotes_table})
WHERE grain_id IS NOT NULL AND observed_at IS NOT NULL AND isfinite(price)
GROUP BY 1, 2"""


MONTHLY_BARS = aggregate_quotes("price_quotes")

CLASSIFIED_DELIVERIES = """
SELECT *, CASE WHEN grain_id IS NULL THEN 'no_series' WHEN bar_month IS NULL THEN 'bad_date'
               WHEN isfinite(v_mean) THEN 'ok' ELSE 'no_price' END AS status
FROM (
    SELECT DISTINCT ON (delivery_id) *,
           CASE WHEN regexp_full_match(
                         trim(dt, ' '),
                         '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                     AND trim(dt, ' ') >= '0001'
                THEN date_trunc('month', try_cast(trim(dt, ' ')[:10] AS DATE))::DATE
           END AS bar_month
    FROM bar_deliveries)"""

DELIVERY_INTAKE = f"""
SELECT delivery_id, grain_id, dt AS raw_dt, bar_month, status FROM ({CLASSIFIED_DELIVERIES})"""

SERIES_COVERAGE = f"""
WITH steps AS (
    SELECT *, date_diff('month', lag(dt) OVER (PARTITION BY grain_id ORDER BY seq), dt) AS step
    FROM ({CLEAN_HISTORY})
),
series AS (
    SELECT grain_id, count(*) AS bars, count(DISTINCT date_trunc('month', dt)) AS months,
           min(dt) AS first_dt, max(dt) AS last_dt, greatest(max(step) - 1, 0) AS longest_gap
    FROM steps GROUP BY 1
)
SELECT grain_id, product IS NOT NULL AS configured, coalesce(bars, 0) AS n_bars,
       coalesce(months, 0)::INT AS n_months, first_dt, last_dt,
       (date_diff('month', first_dt, last_dt) + 1 - months)::INT AS missing_months,
       longest_gap::INT AS longest_gap,
       date_diff('month', last_dt, DATE '2024-11-01')::INT AS stale_months
FROM series FULL JOIN series_spec USING (grain_id)"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ("source_freq", *PRICE_MEASURES, "v_count")
)
CONFLICTING_BARS = f"""
SELECT grain_id, dt, count(*) AS n_rows, count(DISTINCT bar) AS n_versions,
       min(v_mean) AS min_mean, max(v_mean) AS max_mean, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
FROM ({PRICES}) bar WHERE grain_id IS NOT NULL AND dt IS NOT NULL
GROUP BY 1, 2 HAVING n_versions > 1"""

BAR_QUALITY_CHECKS = f"""
WITH checked AS (
    SELECT grain_id,
           grain_id IS NULL OR dt IS NULL AS missing_key,
           dt <> date_trunc('month', dt) AS not_month_start,
           v_mean IS NULL AS missing_mean,
           v_mean <= 0 AS nonpositive_mean,
           coalesce(v_count, 0) < 1 AS bad_count,
           v_std IS NULL AND v_count > 1 AS missing_std,
           greatest(v_low - v_mean, v_mean - v_high) > 1e-6 AS mean_out_of_range,
           abs(v_sum - v_mean * v_count) > 1e-6 * greatest(1, abs(v_sum)) AS sum_mismatch
    FROM ({PRICES})
)
SELECT rule_name, count(*) FILTER (broken) AS n_rows,
       count(DISTINCT grain_id) FILTER (broken) AS n_series
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (grain_id))))
GROUP BY 1"""
