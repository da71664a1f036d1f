"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    from_json,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class."""
    return length(
        array_join(regexp_extract_all(text, lit(f"{character_class}+"), 0), "")
    )


def count_repeats(values: Column) -> Column:
    """Count duplicate array elements, excluding first occurrences."""
    return size(values) - size(array_distinct(values))


def array_sum(values: Column, sql_type: str = "long") -> Column:
    """Sum the elements of an array, returning zero if it is empty."""
    return aggregate(values, lit(0).cast(sql_type), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def large_literal(value: list, schema: str) -> Column:
    """Build a large literal that is sent to the JVM in a single call and constant-folded there."""
    return from_json(lit(json.dumps(value)), schema)


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute.

    Wrapping them in a generator stops Catalyst from inlining the expressions at each use in a downstream filter.
    """
    replaced_names = {name.lower() for name in columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    return df.select(
        *passthrough_cols,
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
