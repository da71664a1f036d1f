"""DuckDB SQL equivalents of the dashboard queries."""

from viewmill.operators.sql import ALL_HISTORY_GOLD, SILVER, gold, to_utc
from viewmill.plans.sql import incremental_loop_ctes

SERVED_GOLD = f"SELECT * FROM {ALL_HISTORY_GOLD}"

SEGMENT_REACH = f"""
SELECT rfm_segment, count(*) AS customers, count(*) FILTER (device_count > 1) AS multi_device_customers,
       sum(total_duration_sec)::BIGINT AS total_duration_sec,
       sum(total_duration_sec) / (SELECT sum(total_duration_sec) FROM silver_events) AS watch_share
FROM {ALL_HISTORY_GOLD} GROUP BY rfm_segment"""

TOTAL_CUSTOMERS = (
    "SELECT count(DISTINCT contract) AS total_customers FROM silver_events"
)

SEGMENT_DISTRIBUTION = (
    f"SELECT rfm_segment, count(*) AS customers FROM {ALL_HISTORY_GOLD} GROUP BY ALL"
)

WATCH_TIME_BY_REGION = f"""
SELECT region, sum(total_duration_sec)::BIGINT AS total_duration_sec FROM {ALL_HISTORY_GOLD} GROUP BY ALL"""

ALL_PAGES = f"""
SELECT row_no, (row_no + 49) // 50 AS page_no, contract, region, rfm_segment, frequency, avg_duration_min,
       device_count, active_days, recency_days, last_seen
FROM (SELECT *, row_number() OVER (ORDER BY frequency DESC, contract, region NULLS FIRST) AS row_no
      FROM {ALL_HISTORY_GOLD})"""

FIRST_PAGE = f"SELECT * EXCLUDE (page_no) FROM ({ALL_PAGES}) WHERE page_no = 1"

CHURN_RISK_CUSTOMERS = f"""
WITH gold AS {ALL_HISTORY_GOLD}
SELECT contract, region, rfm_segment, recency_days, frequency, total_duration_sec, last_seen,
       contract IN (SELECT contract FROM gold WHERE recency_days < 14) AS active_elsewhere
FROM gold WHERE rfm_segment IN ('At Risk', 'Lost')"""

SEGMENT_REGION_TOTALS = f"""
SELECT CASE grouping(rfm_segment, region)
           WHEN 0 THEN 'segment_region' WHEN 1 THEN 'segment' WHEN 2 THEN 'region' ELSE 'total' END AS level,
       rfm_segment, region, count(*) AS gold_rows, count(DISTINCT contract) AS customers,
       sum(frequency)::BIGINT AS events, sum(total_duration_sec)::BIGINT AS total_duration_sec
FROM {ALL_HISTORY_GOLD} GROUP BY CUBE (rfm_segment, region) HAVING count(*) > 0"""

TOP_CUSTOMERS_PER_REGION = """
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY total_duration_sec DESC, contract))::INT AS rank_no,
       contract, frequency, total_duration_sec,
       total_duration_sec / sum(total_duration_sec) OVER (PARTITION BY region) AS region_share
FROM (SELECT region, contract, count(*) AS frequency, sum(total_duration_sec)::BIGINT AS total_duration_sec
      FROM silver_events WHERE date_partition >= DATE '2025-08-25' GROUP BY ALL)
QUALIFY rank_no <= 10"""


def _top_value_sql(alias: str, dim: str, weight_expr: str) -> str:
    return f"""(
    SELECT contract, {dim} AS {alias} FROM {SILVER} WHERE {dim} IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY {weight_expr} DESC, {alias}) = 1)"""


CUSTOMER_PROFILE = f"""
SELECT * FROM (
    SELECT contract, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS frequency,
           sum(total_duration_sec)::BIGINT AS total_duration_sec,
           count(DISTINCT region) AS region_count, count(DISTINCT mac) AS device_count
    FROM {SILVER} GROUP BY contract)
LEFT JOIN {_top_value_sql("home_region", "region", "count(*)")} USING (contract)
LEFT JOIN {_top_value_sql("main_mac", "mac", "count(*)")} USING (contract)
LEFT JOIN {_top_value_sql("favourite_app", "app_name", "sum(total_duration_sec)")} USING (contract)
LEFT JOIN {_top_value_sql("usual_hour", "hour(event_time)::INTEGER", "count(*)")} USING (contract)"""


def _score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


QUINTILE_SCORES = f"""
SELECT contract, region, recency_days, frequency, total_duration_sec,
       {_score("recency_days DESC")} AS r_score,
       {_score("frequency")} AS f_score,
       {_score("total_duration_sec")} AS m_score
FROM {ALL_HISTORY_GOLD} WHERE last_seen IS NOT NULL"""

_REFRESH_TIMES = ("2025-09-04 19:57:00", "2025-09-04 20:02:00", "2025-09-10 23:59:00")


def _refresh_sql(run_number: int, now: str) -> str:
    """Build CTEs for gold and its watermark after one refresh, a no-op unless silver has events past the watermark."""
    prev_watermark = f"(FROM reached_{run_number - 1})"
    return f"""
newer_{run_number} AS MATERIALIZED (
    FROM silver_{run_number} WHERE event_time > coalesce({prev_watermark}, TIMESTAMP '{now}' - INTERVAL 2 DAY)),
reached_{run_number} AS MATERIALIZED (
    SELECT coalesce(max(least(event_time, TIMESTAMP '{now}')), {prev_watermark}) FROM newer_{run_number}),
gold_{run_number} AS MATERIALIZED (
    FROM {gold(f"silver_{run_number}", now[:10])} WHERE EXISTS (FROM newer_{run_number})
    UNION ALL FROM gold_{run_number - 1} WHERE NOT EXISTS (FROM newer_{run_number}))"""


def _live_totals_sql(run_number: int, now: str) -> str:
    return f"""
SELECT TIMESTAMP '{now}' AS run_at, region, rfm_segment, count(*) AS customers, sum(frequency)::BIGINT AS events,
       sum(total_duration_sec)::BIGINT AS total_duration_sec, max(last_seen) AS last_seen,
       (SELECT count(DISTINCT contract) FROM gold_{run_number}) AS total_customers
FROM gold_{run_number} GROUP BY region, rfm_segment"""


LIVE_READINGS = f"""
WITH {incremental_loop_ctes(_REFRESH_TIMES)},
gold_0 AS MATERIALIZED {ALL_HISTORY_GOLD},
reached_0 AS (SELECT {to_utc("last_processed")} FROM job_markers WHERE job_name = 'silver_to_gold'),
{",".join(_refresh_sql(run_number, now) for run_number, now in enumerate(_REFRESH_TIMES, 1))}
{" UNION ALL ".join(_live_totals_sql(run_number, now) for run_number, now in enumerate(("2025-08-31 23:59:00", *_REFRESH_TIMES)))}"""
