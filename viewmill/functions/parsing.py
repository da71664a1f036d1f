"""Strict parsers for raw log text. Malformed values become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_LINE_SENTINEL = "viewmill:end-of-line"

_DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d*)?"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_DATETIME_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d{2}:\d{2}"
_DATETIME_SECOND_PATTERN = _DATETIME_MINUTE_PATTERN + r":\d{2}(?:[.,]\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"(?U)\S")


def parse_json_with_sentinel(line: Column, schema: StructType) -> Column:
    """Parse a JSON line into an array for `extract_single_document`. `schema` must include an `_id` field.

    Spark stops parsing after the first value, so it would accept a document followed by trailing garbage or
    the start of another document. To detect this, the line is wrapped in an array and followed by a sentinel,
    which parses as the second element only if the line has no trailing content.
    """
    wrapped_json = concat(lit("["), line, lit(f',{{"_id":"{_END_OF_LINE_SENTINEL}"}}]'))
    return from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)


def extract_single_document(parsed: Column) -> Column:
    """Extract the document from `parse_json_with_sentinel` output. Null unless the line was exactly one JSON object."""
    return when(
        (size(parsed) == 2) & (get(parsed, 1)["_id"] == _END_OF_LINE_SENTINEL),
        get(parsed, 0),
    )


def parse_integer(value: Column, sql_type: str) -> Column:
    """Parse a number or numeric string, truncating any fraction. Null if malformed or out of range for `sql_type`."""
    text = trim(value.cast("string"))
    return when(
        _full_match(text, _DECIMAL_PATTERN),
        substring_index(text, ".", 1).try_cast(sql_type),
    ).when(
        _full_match(text, _DECIMAL_PATTERN + r"[eE][+-]?\d+"),
        text.try_cast("double").try_cast(sql_type),
    )


def parse_iso_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp with a `T` or space separator, applying its offset or defaulting to UTC.

    The patterns reject inputs that a plain cast would accept, such as a bare year or time of day.
    """
    text = trim(value)
    with_offset = (
        when(_full_match(text, _DATETIME_SECOND_PATTERN), concat(text, lit("Z")))
        .when(_full_match(text, _DATETIME_SECOND_PATTERN + _OFFSET_PATTERN), text)
        .when(_full_match(text, _DATETIME_MINUTE_PATTERN), concat(text, lit(":00Z")))
        .when(
            _full_match(text, _DATETIME_MINUTE_PATTERN + _OFFSET_PATTERN),
            regexp_replace(text, _DATETIME_MINUTE_PATTERN, "$0:00"),
        )
        .when(_full_match(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return replace(with_offset, lit(","), lit(".")).try_cast("timestamp_ltz")
