"""Explicit schemas for the bronze, silver and gold layers. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _viewing_schema(duration: DataType) -> StructType:
    return record(
        Contract=TEXT,
        Mac=TEXT,
        TotalDuration=duration,
        AppName=TEXT,
        EventTime=TEXT,
        Region=TEXT,
    )


# Devices also send quoted or fractional durations, so the live feed's durations are read as strings and cast later.
LOGGED_VIEWING = _viewing_schema(duration=TEXT)

DOCUMENT = record(
    _index=TEXT,
    _type=TEXT,
    _id=TEXT,
    _score=BIGINT,
    _source=_viewing_schema(duration=BIGINT),
)

BATCHED_DOCUMENT = record(DOCUMENT, batch_time=TIMESTAMP)

LINE = record(
    line_id=BIGINT, day_folder=TEXT, file_name=TEXT, landed_at=TIMESTAMP, raw_line=TEXT
)

EVENT = record(
    event_id=TEXT,
    contract=TEXT,
    mac=TEXT,
    total_duration_sec=INT,
    app_name=TEXT,
    region=TEXT,
    event_time=TIMESTAMP,
)

SILVER = record(EVENT, ingested_at=TIMESTAMP, date_partition=DATE)

CUSTOMER = record(contract=TEXT, region=TEXT)

# Customer metrics that don't depend on the current date.
MEASURES = record(
    CUSTOMER,
    last_seen=TIMESTAMP,
    first_seen=TIMESTAMP,
    frequency=BIGINT,
    device_count=BIGINT,
    total_duration_sec=BIGINT,
    active_days=BIGINT,
)

GOLD = record(
    CUSTOMER,
    last_seen=TIMESTAMP,
    first_seen=TIMESTAMP,
    frequency=BIGINT,
    device_count=BIGINT,
    total_duration_sec=BIGINT,
    avg_duration_sec=DOUBLE,
    active_days=BIGINT,
    recency_days=INT,
    avg_duration_min=DOUBLE,
    rfm_segment=TEXT,
)

DAILY_SUMMARY = record(
    CUSTOMER,
    mac=TEXT,
    last_seen=TIMESTAMP,
    first_seen=TIMESTAMP,
    frequency=BIGINT,
    total_duration_sec=BIGINT,
    date_partition=DATE,
)

DAILY_REACH = record(region=TEXT, contracts=BinaryType(), date_partition=DATE)
