"""Schema drift detection: compare the observed schema of the raw logs with the declared schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    lit,
    map_entries,
    regexp_replace,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from viewmill.operators.cleaning import with_parsed_document
from viewmill.schemas import DOCUMENT, TEXT, record
from viewmill.sources.workspace import Workspace

_LEVELS_PER_PASS = 4

# Match tokens in valid JSON: keys (preserved), string values (emptied) and numbers (truncated to one digit).
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_TOKEN_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")|-?(\d)[\d.eE+-]*+'
)


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last day folder for each field path and JSON type, at any depth.

    Values are stripped first, reducing the lines to a few distinct JSON shapes. Only those are flattened.
    """
    objects = with_parsed_document(lines, record(_id=TEXT)).filter(
        col("document").isNotNull()
    )
    json_shape = regexp_replace("raw_line", _JSON_TOKEN_PATTERN, "$1$2$3$4")
    shape_counts = objects.groupBy(json_shape.alias("value")).agg(
        count("*").alias("line_count"),
        F.min("day_folder").alias("first_folder"),
        F.max("day_folder").alias("last_folder"),
    )
    # Deduplicate so that a line with a repeated key is only counted once.
    fields = _flatten_fields(
        shape_counts.withColumn("outline", sha2("value", 256))
    ).distinct()
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_folder").alias("first_folder"),
        F.max("last_folder").alias("last_folder"),
        col("field_path").isin(*_iter_field_paths(DOCUMENT)).alias("declared"),
    )


def _flatten_fields(objects: DataFrame) -> DataFrame:
    """Flatten each JSON object in `value` into one row per field, with `field_path` and `json_type`."""
    workspace = Workspace(objects.sparkSession)
    fields = objects.withColumns(
        {"field_path": lit(None).cast(TEXT), "json_type": lit("object")}
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            fields = _expand_objects(fields)
        fields = workspace.save(fields)
        if fields.filter(col("value").isNotNull()).isEmpty():
            return fields.filter(col("field_path").isNotNull()).drop("value")


def _expand_objects(fields: DataFrame) -> DataFrame:
    """Add a row per child field of each object in `value`. Nested objects stay in `value` for the next call."""

    def to_child_field(entry: Column) -> Column:
        path = concat_ws(".", "field_path", entry["key"])
        return _field_struct(
            path,
            _json_type(entry["value"]),
            when(entry["value"].startswith("{"), entry["value"]),
        )

    parent = array(
        _field_struct(col("field_path"), col("json_type"), lit(None).cast(TEXT))
    )
    children = transform(
        map_entries(from_json("value", "map<string, string>")), to_child_field
    )
    passthrough_columns = [
        name
        for name in fields.columns
        if name not in ("field_path", "json_type", "value")
    ]
    return fields.select(
        *passthrough_columns, inline(coalesce(concat(parent, children), parent))
    )


def _field_struct(path: Column, json_type: Column, value: Column) -> Column:
    return struct(
        path.alias("field_path"), json_type.alias("json_type"), value.alias("value")
    )


def _json_type(value: Column) -> Column:
    """Infer the type of a value in a JSON shape, where all string values have been emptied."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )


def _iter_field_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        yield field.name
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{path}" for path in _iter_field_paths(field.dataType)
            )
