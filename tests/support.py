"""Test data builders and result comparison helpers. All IDs, contracts and addresses are synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from viewmill import schemas

TABLES = {
    "silver_events": schemas.SILVER,
    "bronze_lines": schemas.LINE,
    "backfill_docs": schemas.BATCHED_DOCUMENT,
    "job_markers": schemas.record(
        job_name=schemas.TEXT, last_processed=schemas.TIMESTAMP
    ),
}

_id_counter = count(1)


def parse_utc(value):
    """Parse an ISO string as a UTC datetime. Datetimes and None are returned unchanged."""
    return (
        datetime.fromisoformat(value).replace(tzinfo=UTC)
        if isinstance(value, str)
        else value
    )


def event(time="2025-08-30 12:00", **fields):
    """Build a silver row, defaulting to a unique ID and an ingestion time five minutes after the event time."""
    time = parse_utc(time)
    defaults = {
        "event_id": f"e{next(_id_counter)}",
        "contract": "C1",
        "mac": "0A0000000001",
        "total_duration_sec": 60,
        "app_name": "LIVE",
        "region": "VRN",
        "event_time": time,
        "ingested_at": (time or parse_utc("2025-08-30")) + timedelta(minutes=5),
        "date_partition": time and time.date(),
    }
    return defaults | fields


def document(event_id, time="2025-09-10T12:00:00", **members):
    """Build a nested document in the format sent by a set-top box."""
    viewing = {
        "Contract": "C1",
        "Mac": "0A0000000001",
        "TotalDuration": 60,
        "AppName": "LIVE",
        "EventTime": time,
        "Region": "VRN",
    }
    return {
        "_index": "viewlog",
        "_type": "play",
        "_id": event_id,
        "_score": 0,
        "_source": viewing | members,
    }


def line(content, landed="2025-09-10 23:00"):
    """Build a raw feed row from a document or a raw text line."""
    landed = parse_utc(landed)
    return {
        "line_id": next(_id_counter),
        "day_folder": f"{landed:%Y%m%d}",
        "file_name": f"{landed:%H%M%S}.json",
        "landed_at": landed,
        "raw_line": _serialize_content(content),
    }


def upload_to_bronze(lake, relative_path, *contents):
    """Simulate an upload by writing a file of documents or raw lines to the bronze layer."""
    path = Path(lake.bronze.folder.path) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(_serialize_content, contents)))


def _serialize_content(content):
    return content if isinstance(content, str) else json.dumps(content)


def create_df(spark, schema, records):
    """Create a DataFrame with the given schema from dictionaries."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def silver(spark, events):
    """Create a silver DataFrame from `event` rows."""
    return create_df(spark, schemas.SILVER, events)


def feed(spark, lines):
    """Create a raw feed DataFrame from `line` rows."""
    return create_df(spark, schemas.LINE, lines)


def write_export(output_dir, **tables):
    """Write each export table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against an export and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values, strict=True), key=_sort_key)


def sorted_column_values(result, column):
    """Return the sorted values of one column."""
    return [value for (value,) in rows(result, column)]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row):
    return [(value is not None, value) for value in row]


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns and rows, ignoring row order, within a float tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_concurrently(func, values):
    """Run `func` on each value in a thread pool and return the completed futures, keyed by value.

    Running small Spark jobs sequentially would leave most cores idle.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {value: pool.submit(func, value) for value in values}


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_parquet_mtimes(folder):
    """Map each Parquet file under a folder to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*.parquet")
    }
