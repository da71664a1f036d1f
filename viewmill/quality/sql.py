"""DuckDB SQL equivalents of the data quality queries."""

from viewmill.operators.sql import (
    ALL_HISTORY_GOLD,
    IS_BLANK,
    CLEAN_BACKFILL,
    DOCUMENTS,
    EVENT_COLUMNS,
    HAS_DEVICE,
    LINES,
    LOGGED_EVENTS,
    LOGGED_DAYS,
    SEGMENT_EXPR,
    SILVER,
    IS_VALID,
    gold,
    marker,
    deduplicate_by_event_id,
)

_NOW = "2025-09-10 23:59:00"


def _backlog_query(
    job: str, source: str, arrival_column: str, overlap_minutes: int
) -> str:
    marker_expr = marker(job, _NOW)
    threshold = f"{marker_expr} - INTERVAL {overlap_minutes} MINUTE"
    return f"""
SELECT '{job}' AS job_name, {marker_expr} AS marker,
       floor((epoch_us(TIMESTAMP '{_NOW}') - epoch_us({marker_expr})) / 1e6)::BIGINT AS lag_sec,
       count(*) FILTER (event_time > {threshold}) AS pending_rows,
       count(*) FILTER (event_time > TIMESTAMP '{_NOW}') AS future_rows,
       count(*) FILTER ({arrival_column} > {marker_expr} AND event_time <= {threshold}) AS hidden_rows
FROM {source}"""


MARKER_BACKLOG = f"""
{_backlog_query("bronze_to_silver", f"{LINES} WHERE {IS_VALID}", "landed_at", 10)}
UNION ALL {_backlog_query("silver_to_gold", SILVER, "ingested_at", 0)}"""

INVALID_LINES = f"""
SELECT line_id, day_folder, file_name,
       CASE WHEN {IS_BLANK} THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(replace(contract, ' ', ''), '') = '' THEN 'no_contract'
            WHEN coalesce(total_duration_sec, 0) <= 0 THEN 'bad_duration'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN event_time > landed_at THEN 'future_time'
            WHEN event_id IS NULL THEN 'no_id' END AS reason,
       raw_line
FROM {LINES} WHERE reason IS NOT NULL"""

STAGE_COUNTS = f"""
SELECT day_folder, count(DISTINCT file_name) AS files,
       count(*) FILTER ({IS_BLANK}) AS blank_lines,
       count(*) FILTER (NOT {IS_BLANK}) AS raw_lines,
       count(*) FILTER (NOT {IS_BLANK} AND doc IS NULL) AS malformed_lines,
       count(*) FILTER (doc IS NOT NULL AND NOT {IS_VALID}) AS invalid_lines,
       count(*) FILTER ({IS_VALID}) - count(DISTINCT [event_id]) FILTER ({IS_VALID}) AS duplicate_lines,
       count(DISTINCT [event_id]) FILTER ({IS_VALID}) AS clean_rows
FROM {LINES} GROUP BY day_folder"""

SCHEMA_DRIFT = rf"""
WITH RECURSIVE fields AS (
    SELECT line_id, day_folder, NULL::VARCHAR AS field_path, doc::JSON AS content
    FROM {LINES} WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, day_folder, concat_ws('.', field_path, member.key), member.value
    FROM (FROM fields WHERE json_type(content) = 'OBJECT'), json_each(content) AS member)
SELECT field_path,
       CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
            WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(content), 'null')) END AS json_type,
       count(DISTINCT line_id) AS line_count, min(day_folder) AS first_folder, max(day_folder) AS last_folder,
       regexp_full_match(field_path,
           '_index|_type|_id|_score|_source(\.(Contract|Mac|TotalDuration|AppName|EventTime|Region))?'
       ) AS declared
FROM fields WHERE field_path IS NOT NULL GROUP BY ALL"""

LATENESS_PROFILE = f"""
SELECT day_folder,
       CASE WHEN event_time IS NULL THEN 'unknown'
            WHEN landed_at < event_time THEN 'future'
            WHEN landed_at < event_time + INTERVAL 10 MINUTE THEN 'on_time'
            WHEN landed_at < event_time + INTERVAL 1 HOUR THEN 'within_hour'
            WHEN landed_at < event_time + INTERVAL 24 HOUR THEN 'within_day' ELSE 'older' END AS band,
       count(*) AS line_count, sum(total_duration_sec)::BIGINT AS total_duration_sec,
       count(*) / sum(count(*)) OVER (PARTITION BY day_folder) AS share
FROM {LINES} WHERE {IS_VALID} GROUP BY day_folder, band"""

BATCH_COVERAGE = f"""
WITH slots AS (
    SELECT slot_start, count(batch_time) AS docs, count(*) FILTER ({IS_VALID}) AS valid_docs
    FROM range(TIMESTAMP '2025-08-18', TIMESTAMP '2025-09-01', INTERVAL 20 MINUTE) AS grid(slot_start)
    LEFT JOIN {DOCUMENTS} ON batch_time >= slot_start AND batch_time < slot_start + INTERVAL 20 MINUTE
    GROUP BY slot_start),
edges AS (
    SELECT slot_start AS edge FROM slots WHERE docs > 0
    UNION ALL VALUES (TIMESTAMP '2025-08-17 23:40:00'), (TIMESTAMP '2025-09-01 00:00:00'))
SELECT *, CASE WHEN docs > 0 THEN 0 ELSE date_diff('minute',
              (SELECT max(edge) FROM edges WHERE edge < slot_start),
              (SELECT min(edge) FROM edges WHERE edge > slot_start)) // 20 - 1 END::INTEGER AS gap_slots
FROM slots"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN exported.{name} IS DISTINCT FROM held.{name} THEN '{name}' END"
    for name in (
        "event_time",
        "total_duration_sec",
        "contract",
        "mac",
        "app_name",
        "region",
    )
)

MISMATCHED_EVENTS = f"""
SELECT event_id, status, CASE WHEN status = 'differs' THEN differing END AS differing_columns FROM (
    SELECT event_id, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing, held.date_partition,
           CASE WHEN held.event_id IS NULL THEN 'only_backfill'
                WHEN exported.event_id IS NULL THEN 'only_silver' ELSE 'differs' END AS status
    FROM {CLEAN_BACKFILL} AS exported
    FULL JOIN {deduplicate_by_event_id(f"{SILVER} WHERE event_id IS NOT NULL")} AS held USING (event_id))
WHERE differing <> ''
  AND (status <> 'only_silver' OR date_partition BETWEEN DATE '2025-08-18' AND DATE '2025-08-31')"""

PARTITION_PROFILE = """
SELECT date_partition, count(*) AS row_count, count(*) - count(event_id) AS null_ids,
       count(event_id) - count(DISTINCT event_id) AS repeated_rows, count(*) - count(region) AS null_regions,
       count(*) FILTER (mac IS NULL OR mac = '000000000000' OR NOT regexp_full_match(mac, '[0-9A-F]{12}'))
           AS odd_macs,
       count(*) FILTER (total_duration_sec > 86400) AS overlong_rows,
       count(*) FILTER (event_time > ingested_at) AS future_rows,
       count(DISTINCT contract) AS contracts, max(contract_rows) / count(*) AS top_contract_share
FROM (SELECT *, count(*) OVER (PARTITION BY date_partition, contract) AS contract_rows FROM silver_events)
GROUP BY date_partition"""

DUPLICATE_INFLATION = f"""
SELECT counted.contract, counted.region, counted.frequency, coalesce(once.frequency, 0) AS true_frequency,
       counted.total_duration_sec, coalesce(once.total_duration_sec, 0) AS true_duration_sec,
       counted.rfm_segment, once.rfm_segment AS true_segment
FROM {ALL_HISTORY_GOLD} AS counted LEFT JOIN {gold(deduplicate_by_event_id(SILVER), "2025-08-31")} AS once
  ON counted.contract = once.contract AND counted.region IS NOT DISTINCT FROM once.region
WHERE true_frequency < counted.frequency"""

VOLUME_ANOMALIES = f"""
WITH logged AS MATERIALIZED {LOGGED_EVENTS},
volumes AS (
    SELECT grid.region, grid.day, count(logged.day) AS events
    FROM (SELECT region, unnest((SELECT list(day) FROM {LOGGED_DAYS})) AS day
          FROM (SELECT DISTINCT region FROM logged)) AS grid
    LEFT JOIN logged ON grid.day = logged.day AND grid.region IS NOT DISTINCT FROM logged.region
    GROUP BY ALL)
SELECT *, CASE WHEN baseline = 0 THEN 'no_baseline' WHEN events > 2 * baseline THEN 'spike'
               WHEN events < baseline / 2 THEN 'drop' ELSE 'normal' END AS flag
FROM (SELECT this.region, this.day, this.events, median(earlier.events)::DOUBLE AS baseline
      FROM volumes AS this JOIN volumes AS earlier
        ON this.region IS NOT DISTINCT FROM earlier.region AND this.day - earlier.day IN (7, 14, 21, 28)
      WHERE this.day >= DATE '2025-06-30' GROUP BY ALL)"""

CONTRACT_SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT upper(regexp_replace(contract, '^ +| +$', '', 'g')) AS plain, contract AS spelling,
           count(*) AS frequency, DATE '2025-08-31' - max(event_time)::DATE AS recency_days
    FROM {SILVER} GROUP BY contract),
main AS (
    SELECT plain, spelling, frequency AS main_rows, {SEGMENT_EXPR} AS main_segment FROM spellings
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY frequency DESC, spelling) = 1),
merged AS (
    SELECT plain, count(*) AS spellings, sum(frequency)::BIGINT AS frequency, min(recency_days) AS recency_days
    FROM spellings GROUP BY plain HAVING count(*) > 1)
SELECT plain AS contract, merged.spellings, spelling AS main_spelling, frequency AS row_count,
       frequency - main_rows AS stray_rows, main_segment, {SEGMENT_EXPR} AS merged_segment
FROM merged JOIN main USING (plain)"""

FAULTY_CLOCKS = f"""
WITH timed AS (
    SELECT mac, ingested_at, event_time > ingested_at AS ahead, event_time < ingested_at - INTERVAL 30 DAY AS behind,
           ingested_at = max(ingested_at) OVER (PARTITION BY mac) AS latest
    FROM {SILVER} WHERE {HAS_DEVICE} AND event_time IS NOT NULL)
SELECT mac, count(*) AS timed_rows, count(*) FILTER (ahead) AS ahead_rows, count(*) FILTER (behind) AS behind_rows,
       max(ingested_at) FILTER (ahead OR behind) AS last_fault_at, bool_or(latest AND (ahead OR behind)) AS still_faulty
FROM timed GROUP BY mac HAVING bool_or(ahead OR behind)"""

REPLAYED_LINES = rf"""
WITH typed AS MATERIALIZED {LINES},
faulty AS MATERIALIZED (SELECT line_id, reason FROM ({INVALID_LINES})),
owners AS (
    SELECT mac, min(contract) AS sole_contract FROM silver_events WHERE {HAS_DEVICE}
    GROUP BY mac HAVING count(DISTINCT contract) = 1),
mended AS (
    SELECT * REPLACE (
        if(replace(contract, ' ', '') <> '', contract, sole_contract) AS contract,
        least(landed_at, coalesce(event_time, if(regexp_full_match(time_text, '\d\d/\d\d/\d\d\d\d \d\d:\d\d'),
                                                 try_strptime(time_text, '%d/%m/%Y %H:%M'), NULL))) AS event_time)
    FROM typed JOIN faulty USING (line_id) LEFT JOIN owners USING (mac)),
repaired AS MATERIALIZED (
    SELECT * REPLACE (event_time::DATE AS date_partition) FROM mended WHERE {IS_VALID} AND event_id IS NOT NULL),
known AS (SELECT event_id FROM silver_events UNION SELECT event_id FROM typed ANTI JOIN faulty USING (line_id)),
loaded AS (FROM {deduplicate_by_event_id("repaired", "landed_at, line_id")} ANTI JOIN known USING (event_id))
SELECT line_id, faulty.reason,
       CASE WHEN event_id IS NOT NULL THEN 'loaded'
            WHEN line_id IN (SELECT line_id FROM repaired) THEN 'duplicate' ELSE 'unrepairable' END AS outcome,
       {EVENT_COLUMNS}
FROM faulty LEFT JOIN loaded USING (line_id)"""
