"""DuckDB reference queries for the exact (non-approximate) analyses."""

from viewmill.operators.sql import (
    ALL_HISTORY_GOLD,
    EVENT_COLUMNS,
    HAS_DEVICE,
    LOGGED_EVENTS,
    LOGGED_DAYS,
    SEGMENT_EXPR,
    SILVER,
    days,
)

_ACTIVE_DAYS = f"(SELECT DISTINCT contract, day FROM {LOGGED_EVENTS})"
_ACTIVE_WEEKS = f"(SELECT DISTINCT contract, date_trunc('week', day)::DATE AS week_start FROM {LOGGED_EVENTS})"
_MONDAYS = days("2025-06-02", "2025-08-25", step=7)
_DEDUPLICATED_EVENTS = f"(SELECT DISTINCT {EVENT_COLUMNS} FROM {SILVER})"

ROLLING_WEEK_ACTIVITY = f"""
SELECT active.contract, active.day, count(*) AS frequency_7d,
       sum(total_duration_sec)::BIGINT AS duration_7d_sec,
       count(DISTINCT mac) AS devices_7d, count(DISTINCT logged.day) AS active_days_7d
FROM {_ACTIVE_DAYS} AS active JOIN {LOGGED_EVENTS} AS logged
  ON active.contract = logged.contract AND logged.day BETWEEN active.day - 6 AND active.day
GROUP BY ALL"""

ACTIVE_CUSTOMERS_DAILY = f"""
SELECT *, active_1d / nullif(active_30d, 0) AS stickiness FROM (
    SELECT calendar.day, count(DISTINCT contract) FILTER (active.day = calendar.day) AS active_1d,
           count(DISTINCT contract) FILTER (active.day > calendar.day - 7) AS active_7d,
           count(DISTINCT contract) AS active_30d
    FROM {LOGGED_DAYS} AS calendar
    LEFT JOIN {_ACTIVE_DAYS} AS active ON active.day BETWEEN calendar.day - 29 AND calendar.day
    GROUP BY calendar.day)"""

COHORT_RETENTION = f"""
WITH active AS (SELECT *, min(week_start) OVER (PARTITION BY contract) AS cohort_week FROM {_ACTIVE_WEEKS})
SELECT *, retained / cohort_size AS retention FROM (
    SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_no,
           count(DISTINCT contract) AS cohort_size, count(*) FILTER (week_start = day) AS retained
    FROM active JOIN {_MONDAYS} ON day >= cohort_week GROUP BY cohort_week, day)"""

WEEKLY_CUSTOMER_FLOW = f"""
SELECT day AS week_start, count(*) FILTER (this_week) AS active,
       count(*) FILTER (this_week AND NOT ever_before) AS new_customers,
       count(*) FILTER (this_week AND last_week) AS retained,
       count(*) FILTER (this_week AND ever_before AND NOT last_week) AS returned,
       count(*) FILTER (last_week AND NOT this_week) AS lapsed
FROM (SELECT day, contract, bool_or(week_start = day) AS this_week,
             bool_or(week_start = day - 7) AS last_week, bool_or(week_start < day) AS ever_before
      FROM {_MONDAYS} LEFT JOIN {_ACTIVE_WEEKS} ON week_start <= day GROUP BY day, contract)
GROUP BY day"""

WATCH_TIME_DECLINE = f"""
SELECT *, (prior_sec - recent_sec) / prior_sec AS drop_share FROM (
    SELECT contract,
           sum(if(event_time < DATE '2025-08-04', total_duration_sec, 0))::BIGINT AS prior_sec,
           sum(if(event_time < DATE '2025-08-04', 0, total_duration_sec))::BIGINT AS recent_sec
    FROM {_DEDUPLICATED_EVENTS} WHERE event_time::DATE BETWEEN DATE '2025-07-07' AND DATE '2025-08-31'
    GROUP BY contract)
WHERE prior_sec > 0 AND 2 * recent_sec <= prior_sec"""

SURVIVAL_CURVE = f"""
WITH tenures AS (
    SELECT (max(day) - min(day))::INTEGER AS tenure_days, DATE '2025-08-31' - max(day) > 30 AS is_lost
    FROM {LOGGED_EVENTS} GROUP BY contract)
SELECT *, product(1 - lost / at_risk) OVER (ORDER BY tenure_days) AS survival FROM (
    SELECT tenure_days,
           (SELECT count(*) FROM tenures AS longer WHERE longer.tenure_days >= this.tenure_days) AS at_risk,
           count(*) FILTER (is_lost) AS lost, count(*) FILTER (NOT is_lost) AS censored
    FROM tenures AS this GROUP BY tenure_days)"""

REGION_HISTORY = f"""
WITH daily AS (
    SELECT contract, day, region FROM {LOGGED_EVENTS} WHERE region IS NOT NULL GROUP BY contract, day, region
    QUALIFY row_number() OVER (PARTITION BY contract, day ORDER BY count(*) DESC, region) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY contract ORDER BY day)
            - row_number() OVER (PARTITION BY contract, region ORDER BY day) AS run
    FROM daily)
SELECT contract, region, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY contract ORDER BY min(day)) AS valid_to, count(*) AS active_days
FROM runs GROUP BY contract, region, run"""

ACTIVITY_STREAKS = f"""
WITH gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY contract ORDER BY day) - 1 AS idle FROM {_ACTIVE_DAYS}),
runs AS (
    SELECT *, day - began + 1 AS streak FROM (
        SELECT *, max(day) FILTER (idle IS DISTINCT FROM 0) OVER (PARTITION BY contract ORDER BY day) AS began
        FROM gaps))
SELECT contract, count(*) AS active_days, max(streak)::INTEGER AS longest_streak,
       first(began ORDER BY streak DESC, began) AS longest_start,
       max(if(day = DATE '2025-08-31', streak, 0))::INTEGER AS current_streak,
       coalesce(max(idle), 0)::INTEGER AS longest_break
FROM runs GROUP BY contract"""


def _segments_sql(calendar: str) -> str:
    return f"""(
    SELECT day, contract, region, {SEGMENT_EXPR} AS rfm_segment FROM (
        SELECT day, contract, region, count(*) AS frequency, day - max(event_time)::DATE AS recency_days
        FROM {calendar} JOIN {SILVER} ON event_time::DATE <= day GROUP BY day, contract, region))"""


def _transitions_sql(step_days: int) -> str:
    return f"""(
    SELECT later.day, earlier.rfm_segment AS from_segment, later.rfm_segment AS to_segment
    FROM segments AS later LEFT JOIN segments AS earlier
      ON earlier.day + {step_days} = later.day AND earlier.contract = later.contract
     AND earlier.region IS NOT DISTINCT FROM later.region)"""


SEGMENT_TRANSITIONS = f"""
WITH segments AS {_segments_sql(days("2025-07-31", "2025-08-31", step=31))}
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM (
    SELECT coalesce(from_segment, 'None') AS from_segment, to_segment, count(*) AS customers
    FROM {_transitions_sql(31)} WHERE day = DATE '2025-08-31' GROUP BY ALL)"""

SEGMENT_DAILY_HISTORY = f"""
SELECT day, rfm_segment, count(*) AS customers FROM {_segments_sql(LOGGED_DAYS)} GROUP BY ALL"""

SEGMENT_MIX_PROJECTION = f"""
WITH RECURSIVE segments AS MATERIALIZED {_segments_sql(days("2025-07-06", "2025-08-31", step=7))},
labels AS (
    SELECT unnest(['Champions', 'Loyal', 'New User', 'Potential', 'At Risk', 'Lost', 'Casual']) AS rfm_segment),
observed AS (
    SELECT from_segment, to_segment, count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
    FROM {_transitions_sql(7)} WHERE from_segment IS NOT NULL GROUP BY from_segment, to_segment),
shares AS MATERIALIZED (
    FROM observed UNION ALL
    SELECT rfm_segment, rfm_segment, if(rfm_segment IN (SELECT from_segment FROM observed), 0, 1) FROM labels),
mix AS (
    SELECT 0 AS week_no, rfm_segment, count(day)::DOUBLE AS expected_customers
    FROM labels LEFT JOIN (FROM segments WHERE day = DATE '2025-08-31') USING (rfm_segment) GROUP BY ALL
    UNION ALL
    SELECT week_no + 1, to_segment, sum(expected_customers * share)
    FROM mix JOIN shares ON rfm_segment = from_segment WHERE week_no < 12 GROUP BY ALL)
FROM mix"""

_VIEWINGS = f"""(
    SELECT *, event_time AS began, event_time + to_seconds(total_duration_sec) AS ended
    FROM {_DEDUPLICATED_EVENTS} WHERE event_time IS NOT NULL AND total_duration_sec > 0)"""


def _sessions_sql(viewings: str, partition_keys: str, gap_minutes: int) -> str:
    """Build a subquery that sessionizes viewings, starting a new session after a gap longer than `gap_minutes`."""
    return f"""(
    SELECT *, count(*) FILTER (began > reach + INTERVAL {gap_minutes} MINUTE)
                  OVER (PARTITION BY {partition_keys} ORDER BY began) AS session
    FROM (SELECT *, max(ended) OVER (PARTITION BY {partition_keys} ORDER BY began
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
          FROM {viewings}))"""


def _concurrency_sql(spans: str, partition_keys: str) -> str:
    """Build a subquery that counts the concurrent spans as of each start or end timestamp."""
    return f"""(
    SELECT {partition_keys}, instant, (sum(sum(step)) OVER (PARTITION BY {partition_keys} ORDER BY instant))::BIGINT AS playing
    FROM (SELECT {partition_keys}, unnest([began, ended]) AS instant, unnest([1, -1]) AS step FROM {spans})
    GROUP BY {partition_keys}, instant)"""


VIEWING_SESSIONS = f"""
SELECT contract, mac, min(began) AS session_start, max(ended) AS session_end, count(*) AS viewings,
       sum(total_duration_sec)::BIGINT AS watch_sec, count(DISTINCT app_name) AS app_count
FROM {_sessions_sql(_VIEWINGS, "contract, mac", 30)} GROUP BY contract, mac, session"""

SESSION_APP_FLOWS = f"""
WITH placed AS (
    SELECT contract, app_name, lead(app_name) OVER path AS next_app,
           lag(began) OVER path IS NULL AS is_first, lead(began) OVER path IS NULL AS is_last
    FROM {_sessions_sql(_VIEWINGS, "contract, mac", 30)}
    WINDOW path AS (PARTITION BY contract, mac, session ORDER BY began, ended, app_name NULLS FIRST)),
moves AS (
    SELECT contract, 'entry' AS kind, NULL AS from_app, app_name AS to_app FROM placed WHERE is_first
    UNION ALL SELECT contract, if(is_last, 'exit', 'next'), app_name, next_app FROM placed)
SELECT kind, from_app, to_app, count(*) AS moves, count(DISTINCT contract) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY kind = 'entry', from_app) AS share
FROM moves GROUP BY kind, from_app, to_app"""

HOURLY_WATCH_LOAD = f"""
SELECT region, hour_start, count(*) AS viewings,
       sum(epoch_us(least(ended, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(began, hour_start)))
           / 1e6 AS watch_sec
FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-09-01', INTERVAL 1 HOUR) AS clock(hour_start)
JOIN {_VIEWINGS} ON began < hour_start + INTERVAL 1 HOUR AND ended > hour_start
GROUP BY region, hour_start"""

PEAK_CONCURRENT_DEVICES = f"""
WITH spans AS (
    SELECT region, min(began) AS began, max(ended) AS ended
    FROM {_sessions_sql(_VIEWINGS, "region, contract, mac", 0)} GROUP BY region, contract, mac, session),
daily AS (
    SELECT region, day, greatest(began, day::TIMESTAMP) AS began, least(ended, (day + 1)::TIMESTAMP) AS ended
    FROM spans JOIN {LOGGED_DAYS} ON began < (day + 1)::TIMESTAMP AND ended > day::TIMESTAMP)
SELECT region, day, playing AS peak_devices, instant AS peak_at FROM {_concurrency_sql("daily", "region, day")}
QUALIFY row_number() OVER (PARTITION BY region, day ORDER BY playing DESC, instant) = 1"""

SIMULTANEOUS_DEVICE_USE = f"""
WITH spans AS (
    SELECT contract, min(began) AS began, max(ended) AS ended
    FROM {_sessions_sql(f"{_VIEWINGS} WHERE {HAS_DEVICE}", "contract, mac", 0)} GROUP BY contract, mac, session)
SELECT contract, max(playing) AS peak_devices,
       sum(epoch_us(next_instant) - epoch_us(instant)) / 1e6 AS overlap_sec, min(instant) AS first_overlap
FROM (SELECT *, lead(instant) OVER (PARTITION BY contract ORDER BY instant) AS next_instant
      FROM {_concurrency_sql("spans", "contract")})
WHERE playing > 1 GROUP BY contract"""

PEAK_HOUR_PROFILE = f"""
SELECT region, isodow(day)::INTEGER AS weekday, hour(event_time)::INTEGER AS hour_of_day, count(*) AS events,
       count(DISTINCT contract) AS customers, avg(total_duration_sec) AS avg_duration_sec,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM {LOGGED_EVENTS} GROUP BY 1, 2, 3"""

APP_SHARE_BY_SEGMENT = f"""
SELECT *, total_duration_sec / sum(total_duration_sec) OVER (PARTITION BY rfm_segment) AS watch_share FROM (
    SELECT rfm_segment, app_name, count(*) AS events, count(DISTINCT silver.contract) AS customers,
           sum(silver.total_duration_sec)::BIGINT AS total_duration_sec
    FROM silver_events AS silver JOIN {ALL_HISTORY_GOLD} AS gold
      ON silver.contract = gold.contract AND silver.region IS NOT DISTINCT FROM gold.region
    GROUP BY ALL)"""

DURATION_PERCENTILES = """
SELECT * EXCLUDE (lengths, beyond), len(beyond) AS outliers, coalesce(list_sum(beyond), 0)::BIGINT AS outlier_sec
FROM (
    SELECT *, [seconds FOR seconds IN lengths IF seconds > p75_sec + 3 * (p75_sec::BIGINT - p25_sec)] AS beyond
    FROM (
        SELECT *, lengths[(25 * events + 99) // 100] AS p25_sec, lengths[(50 * events + 99) // 100] AS p50_sec,
               lengths[(75 * events + 99) // 100] AS p75_sec, lengths[(99 * events + 99) // 100] AS p99_sec,
               lengths[events] AS max_sec
        FROM (SELECT app_name, count(*) AS events, list_sort(list(total_duration_sec)) AS lengths
              FROM silver_events GROUP BY app_name)))"""

WATCH_TIME_CONCENTRATION = """
SELECT decile::INTEGER AS decile, count(*) AS customers, min(watched)::BIGINT AS min_duration_sec,
       sum(watched)::BIGINT AS total_duration_sec,
       sum(sum(watched)) OVER (ORDER BY decile) / sum(sum(watched)) OVER () AS cumulative_share
FROM (SELECT watched, 1 + 10 * (row_number() OVER (ORDER BY watched DESC) - 1) // count(*) OVER () AS decile
      FROM (SELECT sum(total_duration_sec) AS watched FROM silver_events GROUP BY contract))
GROUP BY decile"""

_DEVICE_GRAPH = f"""
uses AS MATERIALIZED (SELECT DISTINCT contract, mac FROM silver_events WHERE {HAS_DEVICE}),
links AS MATERIALIZED (
    SELECT DISTINCT a.contract, b.contract AS partner FROM uses AS a JOIN uses AS b USING (mac)),
reachable AS (
    SELECT DISTINCT contract AS origin, contract FROM silver_events
    UNION SELECT origin, partner FROM reachable JOIN links USING (contract)),
members AS (SELECT contract, min(origin) AS household, count(*) AS size FROM reachable GROUP BY contract)"""

HOUSEHOLDS = f"""
WITH RECURSIVE {_DEVICE_GRAPH}
SELECT contract, household, size AS household_contracts, household_devices
FROM members JOIN (
    SELECT household, count(DISTINCT mac) AS household_devices
    FROM members LEFT JOIN uses USING (contract) GROUP BY household) USING (household)"""

HOUSEHOLD_RFM = f"""
WITH RECURSIVE {_DEVICE_GRAPH}
SELECT *, {SEGMENT_EXPR} AS rfm_segment FROM (
    SELECT household, count(DISTINCT contract) AS contracts, count(*) AS frequency,
           sum(total_duration_sec)::BIGINT AS total_duration_sec,
           (DATE '2025-08-31' - max(event_time)::DATE)::INTEGER AS recency_days
    FROM {SILVER} JOIN members USING (contract) GROUP BY household)"""

SHARING_RING_DISTANCE = f"""
WITH RECURSIVE {_DEVICE_GRAPH},
walks AS (
    SELECT contract, 0 AS hops, contract AS nearest_flagged FROM uses GROUP BY contract HAVING count(*) >= 10
    UNION
    SELECT partner, hops + 1, nearest_flagged
    FROM walks JOIN links USING (contract) JOIN members USING (contract) WHERE hops < size)
FROM walks QUALIFY row_number() OVER (PARTITION BY contract ORDER BY hops, nearest_flagged) = 1"""
