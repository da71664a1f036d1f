"""Reference implementation of the shared business rules in DuckDB SQL.

Each package has a `sql` module that defines the expected results of its queries, favouring clarity over
scalability. The tests compare the Spark jobs against these queries, which read exported tables by name and
return times as timezone-naive UTC timestamps.
"""

EVENT_COLUMNS = "event_id, contract, mac, total_duration_sec, app_name, region, event_time, date_partition"

IS_VALID = (
    "coalesce(replace(contract, ' ', '') <> '' AND total_duration_sec > 0, false)"
)

IS_BLANK = r"regexp_full_match(raw_line, '\s*')"

HAS_DEVICE = "mac NOT IN ('', '000000000000')"

VERSION_ORDER = """event_time DESC NULLS LAST, total_duration_sec DESC, contract DESC,
    mac DESC NULLS LAST, app_name DESC NULLS LAST, region DESC NULLS LAST"""

# Tiebreaker for versions that differ only by a missing date.
DATED_FIRST = "date_partition DESC NULLS LAST"

SEGMENT_EXPR = """CASE
    WHEN frequency >= 20 AND recency_days <= 3 THEN 'Champions'
    WHEN frequency >= 10 AND recency_days <= 7 THEN 'Loyal'
    WHEN recency_days <= 3 THEN 'New User'
    WHEN frequency >= 5 AND recency_days <= 14 THEN 'Potential'
    WHEN recency_days BETWEEN 14 AND 30 THEN 'At Risk'
    WHEN recency_days > 30 THEN 'Lost'
    ELSE 'Casual' END"""


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def days(start_date: str, end_date: str, step: int = 1) -> str:
    """Return a subquery that generates a date series in a `day` column."""
    series = (
        f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL {step} DAY)"
    )
    return f"(SELECT moment::DATE AS day FROM {series} AS series(moment))"


def marker(job: str, now: str) -> str:
    """Return SQL for a job's progress marker, defaulting to two days before `now`."""
    marker_query = f"SELECT max({to_utc('last_processed')}) FROM job_markers WHERE job_name = '{job}'"
    return f"coalesce(({marker_query}), TIMESTAMP '{now}' - INTERVAL 2 DAY)"


def deduplicate_by_event_id(relation: str, order: str = VERSION_ORDER) -> str:
    """Return a subquery that keeps the first row per `event_id`, sorted by `order`."""
    window_spec = f"PARTITION BY event_id ORDER BY {order}, {DATED_FIRST}"
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER ({window_spec}) = 1)"


def gold(relation: str, today: str) -> str:
    """Return a subquery that aggregates the silver rows in `relation` into gold as of `today`."""
    return f"""(
    SELECT *, {SEGMENT_EXPR} AS rfm_segment FROM (
        SELECT contract, region, max(event_time) AS last_seen, min(event_time) AS first_seen,
               count(*) AS frequency, count(DISTINCT mac) AS device_count,
               sum(total_duration_sec)::BIGINT AS total_duration_sec,
               sum(total_duration_sec)::DOUBLE / count(*) AS avg_duration_sec,
               count(DISTINCT date_partition) AS active_days,
               (DATE '{today}' - max(event_time)::DATE)::INTEGER AS recency_days,
               ((sum(total_duration_sec) + 3 * count(*)) // (6 * count(*)))::DOUBLE / 10 AS avg_duration_min
        FROM {relation} GROUP BY contract, region))"""


def _cast_event_columns(relation: str) -> str:
    naive_timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    timestamp_expr = rf"""TRY_CAST(CASE
        WHEN regexp_full_match(time_text, '{naive_timestamp_pattern}') THEN time_text || 'Z'
        WHEN regexp_full_match(time_text, '{naive_timestamp_pattern}(Z|[+-]\d\d:\d\d)') THEN time_text END AS TIMESTAMPTZ)"""
    return f"""(
    SELECT *, event_time::DATE AS date_partition FROM (
        SELECT *, TRY_CAST(trunc(TRY_CAST(duration_text AS DOUBLE)) AS INTEGER) AS total_duration_sec,
               {to_utc(timestamp_expr)} AS event_time
        FROM {relation}))"""


SILVER = f"""(
    SELECT * REPLACE ({to_utc("event_time")} AS event_time, {to_utc("ingested_at")} AS ingested_at)
    FROM silver_events)"""

LOGGED_EVENTS = f"""(
    SELECT *, event_time::DATE AS day FROM {SILVER}
    WHERE event_time::DATE BETWEEN DATE '2025-06-02' AND DATE '2025-08-31')"""

LOGGED_DAYS = days("2025-06-02", "2025-08-31")

ALL_HISTORY_GOLD = gold(SILVER, "2025-08-31")

LINES = _cast_event_columns(f"""(
    SELECT line_id, day_folder, file_name, {to_utc("landed_at")} AS landed_at, raw_line, doc,
           doc ->> '$._id' AS event_id,
           doc ->> '$._source.Contract' AS contract,
           doc ->> '$._source.Mac' AS mac,
           doc ->> '$._source.TotalDuration' AS duration_text,
           doc ->> '$._source.AppName' AS app_name,
           doc ->> '$._source.Region' AS region,
           doc ->> '$._source.EventTime' AS time_text
    FROM (SELECT *, CASE WHEN json_valid(raw_line) AND ltrim(raw_line) LIKE '{{%' THEN raw_line END AS doc
          FROM bronze_lines))""")

LIVE_LINES = f"(SELECT * FROM {LINES} WHERE {IS_VALID} AND event_id IS NOT NULL AND event_time <= landed_at)"

DOCUMENTS = _cast_event_columns(f"""(
    SELECT _id AS event_id, _source.Contract AS contract, _source.Mac AS mac,
           _source.TotalDuration AS duration_text, _source.AppName AS app_name, _source.Region AS region,
           _source.EventTime AS time_text, {to_utc("batch_time")} AS batch_time
    FROM backfill_docs)""")

CLEAN_BACKFILL = deduplicate_by_event_id(
    f"{DOCUMENTS} WHERE {IS_VALID} AND event_id IS NOT NULL"
)
