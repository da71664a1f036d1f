"""DuckDB SQL queries that reproduce the output of the batch jobs."""

from itertools import pairwise

from viewmill.operators.sql import (
    ALL_HISTORY_GOLD,
    IS_BLANK,
    CLEAN_BACKFILL,
    EVENT_COLUMNS,
    LINES,
    SILVER,
    IS_VALID,
    VERSION_ORDER,
    gold,
    marker,
    deduplicate_by_event_id,
    to_utc,
)

_NOW = "2025-09-10 23:59:00"
_SILVER_MARKER = marker("bronze_to_silver", _NOW)
_GOLD_MARKER = marker("silver_to_gold", _NOW)
_AUGUST_GOLD_MARKER = marker("silver_to_gold", "2025-08-31 23:59:00")
_RUN_TIMES = (
    "2025-09-01 06:02:00",
    "2025-09-04 19:57:00",
    "2025-09-04 20:02:00",
    "2025-09-06 12:02:00",
    "2025-09-06 12:07:00",
    _NOW,
)


def _clean_events_after(start: str) -> str:
    cutoff = f"({start} - INTERVAL 10 MINUTE)"
    folder_filter = f"day_folder BETWEEN strftime({cutoff}, '%Y%m%d') AND '20250910'"
    return deduplicate_by_event_id(
        f"{LINES} WHERE {IS_VALID} AND {folder_filter} AND event_time > {cutoff}"
    )


def _exclude_existing_events(incoming: str, existing: str = "silver_events") -> str:
    return f"""(SELECT fresh.* FROM {incoming} AS fresh
        ANTI JOIN {existing} AS held ON fresh.event_id IS NOT DISTINCT FROM held.event_id)"""


def _gold_if_new_events(events: str, today: str, cutoff: str) -> str:
    return f"SELECT * FROM {gold(events, today)} WHERE (SELECT max(event_time) FROM {events}) > {cutoff}"


def _incremental_run_ctes(run: int, now: str) -> str:
    """Build the CTEs for one incremental load on top of the previous run's CTEs."""
    stored_marker = f"(SELECT saved FROM run_{run - 1})"
    start_marker = f"coalesce({stored_marker}, TIMESTAMP '{now}' - INTERVAL 2 DAY)"
    cutoff = f"({start_marker} - INTERVAL 10 MINUTE)"
    new_marker = f"greatest({start_marker}, (SELECT max(least(event_time, TIMESTAMP '{now}')) FROM clean_{run}))"
    return f"""
visible_{run} AS MATERIALIZED (
    SELECT *, event_time > {cutoff} AS recent FROM typed
    WHERE landed_at <= TIMESTAMP '{now}' AND NOT {IS_BLANK}
      AND strptime(day_folder, '%Y%m%d')::DATE BETWEEN {cutoff}::DATE AND TIMESTAMP '{now}'::DATE),
clean_{run} AS MATERIALIZED {deduplicate_by_event_id(f"visible_{run} WHERE recent AND {IS_VALID}")},
ids_{run} AS MATERIALIZED (FROM ids_{run - 1} UNION SELECT event_id FROM clean_{run}),
run_{run} AS MATERIALIZED (
    SELECT TIMESTAMP '{now}' AS run_at, {cutoff} AS cutoff,
           (SELECT count(*) FROM visible_{run}) AS raw_lines,
           (SELECT count(*) FROM visible_{run} WHERE recent) AS after_cutoff,
           (SELECT count(*) FROM clean_{run}) AS clean_rows,
           (SELECT count(*) FROM {_exclude_existing_events(f"clean_{run}", f"ids_{run - 1}")}) AS appended_rows,
           {new_marker} AS marker, if(EXISTS (FROM clean_{run}), {new_marker}, {stored_marker}) AS saved)"""


def incremental_loop_ctes(
    run_times: tuple[str, ...], kept_days: int = 1_000_000
) -> str:
    """Build CTEs `bronze_N` and `silver_N`: each layer's contents after the Nth load and its retention purge."""
    ctes = [
        f"typed AS MATERIALIZED {LINES}",
        "bronze_0 AS (FROM typed LIMIT 0)",
        f"silver_0 AS MATERIALIZED (SELECT {EVENT_COLUMNS} FROM {SILVER})",
        f"saved_0 AS (SELECT {to_utc('last_processed')} FROM job_markers WHERE job_name = 'bronze_to_silver')",
    ]
    for run, (previous_run_time, run_time) in enumerate(
        pairwise(("-infinity", *run_times)), 1
    ):
        now = f"TIMESTAMP '{run_time}'"
        stored_marker = f"(FROM saved_{run - 1})"
        start_marker = f"coalesce({stored_marker}, {now} - INTERVAL 2 DAY)"
        cutoff = f"({start_marker} - INTERVAL 10 MINUTE)"
        upload_date = "strptime(day_folder, '%Y%m%d')::DATE"
        event_filter = f"{IS_VALID} AND event_time > {cutoff} AND {upload_date} BETWEEN {cutoff}::DATE AND {now}::DATE"
        new_events = f"SELECT {EVENT_COLUMNS} FROM {_exclude_existing_events(f'clean_{run}', f'silver_{run - 1}')}"
        ctes.append(f"""
landed_{run} AS MATERIALIZED (
    FROM bronze_{run - 1} UNION ALL FROM typed WHERE landed_at > TIMESTAMP '{previous_run_time}' AND landed_at <= {now}),
clean_{run} AS MATERIALIZED {deduplicate_by_event_id(f"landed_{run} WHERE {event_filter}")},
saved_{run} AS MATERIALIZED (
    SELECT if(count(*) > 0, greatest({start_marker}, max(least(event_time, {now}))), {stored_marker}) FROM clean_{run}),
bronze_{run} AS MATERIALIZED (FROM landed_{run} WHERE {now}::DATE - {upload_date} < {kept_days}),
silver_{run} AS MATERIALIZED (
    FROM (FROM silver_{run - 1} UNION ALL {new_events})
    WHERE date_partition IS NULL OR {now}::DATE - date_partition < {kept_days})""")
    return ",\n".join(ctes)


_WINDOW_SILVER = deduplicate_by_event_id(
    f"{LINES} WHERE {IS_VALID} AND day_folder BETWEEN '20250904' AND '20250910'"
)

WINDOW_SILVER = f"SELECT {EVENT_COLUMNS} FROM {_WINDOW_SILVER}"

APPENDED_EVENTS = f"SELECT {EVENT_COLUMNS} FROM {_exclude_existing_events(_clean_events_after(_SILVER_MARKER))}"

_SILVER_AFTER_APPEND_CTE = f"grown AS MATERIALIZED (SELECT {EVENT_COLUMNS} FROM {SILVER} UNION ALL {APPENDED_EVENTS})"

WINDOW_GOLD = "SELECT * FROM " + gold(
    f"{SILVER} WHERE date_partition >= DATE '2025-08-25'", "2025-08-31"
)

GOLD_IF_NEW = _gold_if_new_events(SILVER, "2025-08-31", _AUGUST_GOLD_MARKER)

GOLD_FROM_WINDOW_OF_LOGS = "SELECT * FROM " + gold(
    f"{_WINDOW_SILVER} WHERE date_partition >= DATE '2025-09-04'", "2025-09-10"
)

GOLD_AFTER_INCREMENT = f"WITH {_SILVER_AFTER_APPEND_CTE} {_gold_if_new_events('grown', '2025-09-10', _GOLD_MARKER)}"

_FIRST_MARKER = "TIMESTAMP '2025-09-08 23:59:00'"

GOLD_AFTER_FIRST_RUN = _gold_if_new_events(
    _clean_events_after(_FIRST_MARKER), "2025-09-10", _FIRST_MARKER
)

STATE_AFTER_INCREMENT = f"""
WITH {_SILVER_AFTER_APPEND_CTE},
chosen AS (SELECT max(least(event_time, TIMESTAMP '{_NOW}')) AS reached FROM {_clean_events_after(_SILVER_MARKER)}),
newer AS (SELECT max(least(event_time, TIMESTAMP '{_NOW}')) AS reached FROM grown
          WHERE event_time > {_GOLD_MARKER}),
markers AS (SELECT job_name, {to_utc("last_processed")} AS reached FROM job_markers)
SELECT date_partition, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       sum(total_duration_sec)::BIGINT AS total_duration_sec,
       coalesce((SELECT greatest(reached, {_SILVER_MARKER}) FROM chosen WHERE reached IS NOT NULL),
                (SELECT reached FROM markers WHERE job_name = 'bronze_to_silver')) AS silver_marker,
       coalesce((SELECT reached FROM newer),
                (SELECT reached FROM markers WHERE job_name = 'silver_to_gold')) AS gold_marker,
       (SELECT (SELECT count(*) FROM grown) FROM newer WHERE reached IS NOT NULL) AS gold_frequency
FROM grown GROUP BY date_partition"""

RUN_LOG = f"""
WITH typed AS MATERIALIZED {LINES},
ids_0 AS (SELECT event_id FROM silver_events),
run_0 AS (SELECT {to_utc("last_processed")} AS saved FROM job_markers WHERE job_name = 'bronze_to_silver'),
{",".join(_incremental_run_ctes(run, now) for run, now in enumerate(_RUN_TIMES, 1))}
SELECT * EXCLUDE (saved)
FROM ({" UNION ALL ".join(f"FROM run_{run}" for run, _ in enumerate(_RUN_TIMES, 1))})"""

_LAST_14_DAYS_EVENTS = deduplicate_by_event_id(
    f"{LINES} WHERE {IS_VALID} AND day_folder BETWEEN '20250828' AND '20250910'"
)

SWEPT_EVENTS = f"WITH {_SILVER_AFTER_APPEND_CTE} SELECT {EVENT_COLUMNS} FROM {_exclude_existing_events(_LAST_14_DAYS_EVENTS, 'grown')}"

LANDED_DOCUMENTS = f"""
SELECT strftime({to_utc("batch_time")}, '%Y%m%d') AS day_folder,
       _id AS doc_id, _index AS doc_index, _type AS doc_type, _score AS doc_score,
       _source.Contract AS contract, _source.Mac AS mac, _source.TotalDuration AS total_duration,
       _source.AppName AS app_name, _source.EventTime AS event_time_raw, _source.Region AS region
FROM backfill_docs"""

SILVER_WITH_BACKFILL = f"""
WITH merged AS {CLEAN_BACKFILL}
SELECT {EVENT_COLUMNS}, 'updated' AS action FROM merged SEMI JOIN silver_events USING (event_id)
UNION ALL SELECT {EVENT_COLUMNS}, 'inserted' FROM merged ANTI JOIN silver_events USING (event_id)
UNION ALL SELECT {EVENT_COLUMNS}, 'kept' FROM {SILVER} ANTI JOIN merged USING (event_id)"""

COMPACTED_SILVER = (
    f"SELECT {EVENT_COLUMNS}, ingested_at, copies FROM "
    + deduplicate_by_event_id(
        f"(SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM {SILVER})",
        f"{VERSION_ORDER}, ingested_at",
    )
)

ROWS_AROUND_PURGE = """
SELECT date_partition, count(*) AS rows_before, count(*) FILTER (NOT purged) AS rows_after, purged
FROM (SELECT *, coalesce(date_partition < DATE '2025-08-25', false) AS purged FROM silver_events)
GROUP BY date_partition, purged"""

_EXPIRY_TIMES = ("2025-09-03 23:59:00", "2025-09-07 23:59:00", _NOW)


def _inventory(run: int, now: str) -> str:
    today = f"TIMESTAMP '{now}'::DATE"
    return f"""
SELECT TIMESTAMP '{now}' AS run_at, layer, day, count(*) AS row_count FROM (
    SELECT 'bronze' AS layer, strptime(day_folder, '%Y%m%d')::DATE AS day FROM bronze_{run} WHERE NOT {IS_BLANK}
    UNION ALL SELECT 'silver', date_partition FROM silver_{run}
    UNION ALL SELECT 'gold', {today} FROM silver_{run} WHERE date_partition > {today} - 7 GROUP BY contract, region)
GROUP BY layer, day"""


STORAGE_AFTER_EXPIRY = (
    f"WITH {incremental_loop_ctes(_EXPIRY_TIMES, kept_days=7)}"
    + " UNION ALL ".join(
        _inventory(run, now) for run, now in enumerate(_EXPIRY_TIMES, 1)
    )
)

GOLD_DURING_MAINTENANCE = f"""
WITH exported AS MATERIALIZED {CLEAN_BACKFILL},
merged AS MATERIALIZED (
    SELECT {EVENT_COLUMNS} FROM exported UNION ALL BY NAME FROM {SILVER} ANTI JOIN exported USING (event_id)),
compacted AS MATERIALIZED {deduplicate_by_event_id("merged", f"{VERSION_ORDER}, ingested_at")},
purged AS (FROM compacted WHERE date_partition IS NULL OR date_partition >= DATE '2025-08-25')
SELECT 'merge' AS step, * FROM {gold("merged", "2025-08-31")}
UNION ALL SELECT 'compact', * FROM {gold("compacted", "2025-08-31")}
UNION ALL SELECT 'purge', * FROM {gold("purged", "2025-08-31")}"""

ERASED_CONTRACTS = f"""
SELECT contract, count(*) AS erased_rows, count(DISTINCT [date_partition]) AS days
FROM {SILVER} GROUP BY contract
HAVING DATE '2025-08-31' - max(coalesce(ingested_at, event_time))::DATE > 60"""

_WITH_PLAYER_FIELDS = deduplicate_by_event_id(
    f"""(SELECT *, doc ->> '$._source.Firmware' AS firmware,
                TRY_CAST(trunc(TRY_CAST(doc ->> '$._source.Player.Stalls' AS DOUBLE)) AS BIGINT) AS stalls
         FROM {LINES} WHERE {IS_VALID})""",
    f"{VERSION_ORDER}, firmware DESC NULLS LAST, stalls DESC NULLS LAST",
)

TOTALS_BY_FIRMWARE = f"""
SELECT date_partition, firmware, count(*) AS row_count,
       sum(total_duration_sec)::BIGINT AS total_duration_sec, sum(stalls)::BIGINT AS stalls
FROM (FROM {SILVER} UNION ALL BY NAME FROM {_exclude_existing_events(_WITH_PLAYER_FIELDS)})
GROUP BY date_partition, firmware"""

UPSERTED_GOLD = f"""
SELECT gold.*, CASE WHEN first_load > {_AUGUST_GOLD_MARKER} THEN 'inserted'
                    WHEN last_load > {_AUGUST_GOLD_MARKER} THEN 'updated' ELSE 'kept' END AS change
FROM {ALL_HISTORY_GOLD} AS gold
JOIN (SELECT contract, region, min(ingested_at) AS first_load, max(ingested_at) AS last_load
      FROM {SILVER} GROUP BY contract, region) AS loads
  ON gold.contract = loads.contract AND gold.region IS NOT DISTINCT FROM loads.region"""

AGED_GOLD = f"""
SELECT later.contract, later.region, later.frequency, earlier.rfm_segment AS old_segment,
       later.recency_days, later.rfm_segment
FROM {ALL_HISTORY_GOLD} AS earlier JOIN {gold(SILVER, "2025-09-07")} AS later
  ON earlier.contract = later.contract AND earlier.region IS NOT DISTINCT FROM later.region"""

_LAST_WEEKS_GOLD = gold(
    f"{SILVER} WHERE date_partition >= DATE '2025-08-18' AND ingested_at < TIMESTAMP '2025-08-25'",
    "2025-08-24",
)

GOLD_CHANGES = f"""
SELECT coalesce(a.contract, b.contract) AS contract, coalesce(a.region, b.region) AS region,
       CASE WHEN a.contract IS NULL THEN 'added' WHEN b.contract IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.frequency AS old_frequency, b.frequency AS new_frequency,
       a.total_duration_sec AS old_duration_sec, b.total_duration_sec AS new_duration_sec,
       a.rfm_segment AS old_segment, b.rfm_segment AS new_segment
FROM {_LAST_WEEKS_GOLD} AS a FULL JOIN ({WINDOW_GOLD}) AS b
  ON a.contract = b.contract AND a.region IS NOT DISTINCT FROM b.region
WHERE a.frequency IS DISTINCT FROM b.frequency
   OR a.total_duration_sec <> b.total_duration_sec OR a.rfm_segment <> b.rfm_segment"""

GOLD_BY_WINDOW = " UNION ALL ".join(
    f"SELECT {window_days} AS window_days, * FROM "
    + gold(
        f"{SILVER} WHERE date_partition > DATE '2025-08-31' - {window_days}",
        "2025-08-31",
    )
    for window_days in (7, 30, 90)
)
