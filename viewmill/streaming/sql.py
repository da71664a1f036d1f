"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from viewmill.operators.sql import (
    ALL_HISTORY_GOLD,
    EVENT_COLUMNS,
    HAS_DEVICE,
    LIVE_LINES,
    LOGGED_EVENTS,
    SILVER,
    VERSION_ORDER,
    gold,
    marker,
    deduplicate_by_event_id,
)

_FIRST_LANDED = deduplicate_by_event_id(LIVE_LINES, f"landed_at, {VERSION_ORDER}")

FIRST_LANDED_EVENTS = f"SELECT {EVENT_COLUMNS} FROM {_FIRST_LANDED}"

LATE_LINES = f"""
SELECT line_id, event_id, contract, event_time, landed_at,
       max(event_time) OVER (ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS marker
FROM {LIVE_LINES} QUALIFY event_time <= marker - INTERVAL 10 MINUTE"""

_ON_TIME_LINES = f"""(
    FROM {LIVE_LINES} QUALIFY event_time + INTERVAL 10 MINUTE > greatest(
        {marker("bronze_to_silver", "2025-09-10 23:59:00")},
        max(event_time) OVER (ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)))"""

ON_TIME_EVENTS = f"""
SELECT {EVENT_COLUMNS} FROM {deduplicate_by_event_id(_ON_TIME_LINES, f"landed_at, {VERSION_ORDER}")}
ANTI JOIN silver_events USING (event_id)"""

CURRENT_GOLD = f"SELECT * FROM {ALL_HISTORY_GOLD}"

DASHBOARD_TOTALS = f"""
SELECT region, rfm_segment, count(*) AS customers, sum(frequency)::BIGINT AS events,
       sum(total_duration_sec)::BIGINT AS total_duration_sec
FROM {gold(_FIRST_LANDED, "2025-09-10")} GROUP BY ALL"""

REGION_WINDOWS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, region, count(*) AS events,
       count(DISTINCT contract) AS customers, sum(total_duration_sec)::BIGINT AS total_duration_sec
FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM {LIVE_LINES}) GROUP BY ALL"""

SLIDING_WEEK = f"""
SELECT last_day, region, count(*) AS events, sum(total_duration_sec)::BIGINT AS total_duration_sec,
       avg(total_duration_sec) AS avg_duration_sec
FROM (SELECT *, event_time::DATE + unnest(range(7))::INTEGER AS last_day
      FROM {SILVER} WHERE event_time <= ingested_at)
GROUP BY last_day, region"""

CUSTOMER_VISITS = f"""
SELECT contract, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT event_id) AS events, count(DISTINCT mac) AS devices
FROM (SELECT *, count(*) FILTER (event_time > previous + INTERVAL 60 MINUTE)
                    OVER (PARTITION BY contract ORDER BY event_time) AS visit
      FROM (SELECT *, lag(event_time) OVER (PARTITION BY contract ORDER BY event_time) AS previous
            FROM {LIVE_LINES}))
GROUP BY contract, visit"""

NEW_DEVICES = f"""
SELECT contract, mac, min(ingested_at) AS seen_at,
       rank() OVER (PARTITION BY contract ORDER BY min(ingested_at)) - 1 AS known_devices
FROM {SILVER} WHERE {HAS_DEVICE} GROUP BY contract, mac QUALIFY known_devices > 0"""

INACTIVITY_ALERTS = f"""
SELECT contract, last_active, silent_days, last_active + silent_days AS alert_day, returned_on
FROM (SELECT *, unnest([14, 31]) AS silent_days FROM (
    SELECT contract, day AS last_active, lead(day) OVER (PARTITION BY contract ORDER BY day) AS returned_on
    FROM {LOGGED_EVENTS} GROUP BY contract, day))
WHERE alert_day <= DATE '2025-08-31' AND (returned_on IS NULL OR returned_on > alert_day)"""

WIN_BACKS = f"""
SELECT gold.contract, gold.region, rfm_segment, last_seen, min(event_time) AS returned_at,
       (min(event_time)::DATE - last_seen::DATE)::INTEGER AS days_away, count(DISTINCT event_id) AS events
FROM {LIVE_LINES} AS live JOIN {ALL_HISTORY_GOLD} AS gold
  ON live.contract = gold.contract AND live.region IS NOT DISTINCT FROM gold.region
WHERE rfm_segment IN ('At Risk', 'Lost') AND event_time >= TIMESTAMP '2025-09-01'
GROUP BY gold.contract, gold.region, rfm_segment, last_seen"""
