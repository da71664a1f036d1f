"""Parse raw lines and nested documents into typed events."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get_json_object,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DataType, StructType

from viewmill.functions.clock import as_utc, null_if_out_of_range, utc_date
from viewmill.functions.conditions import is_valid
from viewmill.functions.parsing import (
    parse_json_with_sentinel,
    parse_iso_timestamp,
    extract_single_document,
    parse_integer,
)
from viewmill.schemas import BIGINT, LOGGED_VIEWING, TEXT, record


@dataclass(frozen=True)
class ExtraField:
    """A column outside the standard schema: its `_source` field, data type and conversion from string."""

    member: str
    data_type: DataType = TEXT
    convert: Callable[[Column], Column] = lambda text: text


# Fields that newer boxes send in addition to the declared schema.
PLAYER_FIELDS = {
    "firmware": ExtraField("Firmware"),
    "stalls": ExtraField(
        "Player",
        BIGINT,
        lambda text: parse_integer(get_json_object(text, "$.Stalls"), "bigint"),
    ),
}


def get_extra_fields(schema: StructType) -> dict[str, ExtraField]:
    """Return the extra fields present in a table's schema. Loads into that table must populate them."""
    return {
        name: field for name, field in PLAYER_FIELDS.items() if name in schema.names
    }


def with_parsed_document(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `raw_line` with `schema` into a `document` column, which is null unless the line is one JSON object."""
    parsed = lines.withColumn(
        "document", parse_json_with_sentinel(col("raw_line"), schema)
    )
    return parsed.withColumn("document", extract_single_document(col("document")))


def parse_lines(
    lines: DataFrame, extras: Mapping[str, ExtraField] | None = None
) -> DataFrame:
    """Parse `raw_line` and add the event columns and a `well_formed` flag. No rows are dropped."""
    extras = extras or {}
    undeclared_fields = {
        field.member: TEXT
        for field in extras.values()
        if field.member not in LOGGED_VIEWING.names
    }
    source_schema = record(LOGGED_VIEWING, **undeclared_fields)
    parsed = with_parsed_document(lines, record(_id=TEXT, _source=source_schema))
    document = col("document")
    extra_cols = [
        field.convert(document["_source"][field.member]).alias(name)
        for name, field in extras.items()
    ]
    well_formed = document.isNotNull().alias("well_formed")
    return _with_event_columns(
        parsed, document["_id"], document["_source"], well_formed, *extra_cols
    ).drop("document")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add the event columns parsed from `_id` and `_source`. No rows are dropped."""
    return _with_event_columns(documents, col("_id"), col("_source"))


def parse_live_events(
    lines: DataFrame, extras: Mapping[str, ExtraField] | None = None
) -> DataFrame:
    """Parse lines for streaming jobs, keeping valid events with an id and an `event_time` no later than `landed_at`."""
    is_plausible = col("event_id").isNotNull() & (col("event_time") <= col("landed_at"))
    return (
        parse_lines(lines, extras)
        .filter(is_valid() & is_plausible)
        .drop("raw_line", "well_formed")
    )


def with_ingested_at(
    events: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the `ingested_at` timestamp for rows written to silver, defaulting to the current time."""
    timestamp = lit(as_utc(ingested_at)) if ingested_at else current_timestamp()
    return events.withColumn("ingested_at", timestamp)


def _with_event_columns(
    df: DataFrame, event_id: Column, source: Column, *extra_cols: Column
) -> DataFrame:
    event = struct(
        event_id.alias("event_id"),
        source["Contract"].alias("contract"),
        source["Mac"].alias("mac"),
        parse_integer(source["TotalDuration"], "int").alias("total_duration_sec"),
        source["AppName"].alias("app_name"),
        source["Region"].alias("region"),
        parse_iso_timestamp(source["EventTime"]).alias("event_time"),
        *extra_cols,
    )
    # Predicate pushdown copies a projection's expressions into filters, which would parse each line once per
    # condition. Filters on a generator's output can't be pushed down, so emit the columns from a single-row generator.
    typed = df.select("*", inline(array(event))).withColumn(
        "event_time", null_if_out_of_range("event_time")
    )
    return typed.withColumn("date_partition", utc_date("event_time"))
