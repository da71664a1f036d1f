"""Join helpers: null-safe joins, Bloom filter joins against history, and salted joins for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 << 20
NUM_SALTS = 1024

# Estimated per-row and per-column overhead in a broadcast hash table, excluding string data.
_ROW_BYTES = 48
_COLUMN_BYTES = 16

# Maximum number of 64-bit words in a Bloom filter that still fits the broadcast limit.
# The false positive rate is about 1% at four million keys.
FILTER_WORDS = BROADCAST_LIMIT_BYTES // (_ROW_BYTES + 2 * _COLUMN_BYTES)

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Reduction = tuple[Callable[[str], Column], str]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in `keys_df`, joining on all of its columns."""
    return join_null_safe(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match in `keys_df`, joining on all of its columns."""
    return join_null_safe(df, keys_df, keys_df.columns, "left_anti")


def approx_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the result of `semi_join` plus possible false positives, without shuffling `df`.

    Used to prefilter the full history by an increment's keys. The keys are hashed into a Bloom filter, three
    bits per key within one word, so the broadcast has at most `FILTER_WORDS` rows regardless of key count.
    More keys only raise the false positive rate. Rows with equal keys are all kept or all dropped.
    """
    return _apply_bloom_filter(df, keys_df, "left_semi")


def transform_matching_rows(
    df: DataFrame, keys_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `step` to rows that may match the materialized `keys_df`, so most other rows bypass its shuffle.

    `step` must leave non-matching rows unchanged. Columns that it adds are null in the rows that bypass it.
    """
    return step(approx_semi_join(df, keys_df)).unionByName(
        _apply_bloom_filter(df, keys_df, "left_anti"), allowMissingColumns=True
    )


def approx_anti_join(df: DataFrame, keys_df: DataFrame, exempt: Column) -> DataFrame:
    """Return the rows that `approx_semi_join` drops, plus the `exempt` ones, preserving partitioning."""
    return (
        _apply_bloom_filter(df, keys_df, "left")
        .filter(exempt | col("_word").isNull())
        .drop("_word", "_bits")
    )


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    hash_expr = f"xxhash64(`{'`, `'.join(keys_df.columns)}`)"
    word_index = expr(f"pmod({hash_expr} >> 18, {FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def unseen(
    increment: DataFrame, history: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `increment` whose keys are not in `history`.

    `increment` should be cached and unique by `keys`. Without `keys`, whole rows are compared and duplicates
    are allowed; the result is the distinct new rows.

    History is scanned without a full shuffle. Candidate matches are compared with the increment in an
    aggregation instead of a join, so a hot key on either side is shuffled only once per task.
    """
    keys = list(keys or increment.columns)
    candidates = approx_semi_join(
        history.select(keys), increment.select(keys)
    ).withColumn("_known", lit(True))
    non_key_aggs = (
        first(name, ignorenulls=True).alias(name)
        for name in increment.columns
        if name not in keys
    )
    return (
        candidates.unionByName(increment, allowMissingColumns=True)
        .groupBy(keys)
        .agg(count("_known").alias("_known"), *non_key_aggs)
        .filter(col("_known") == 0)
        .select(increment.columns)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. It should have a flat schema and be cached or materialized.

    Adaptive query execution (AQE) would only determine this after shuffling both sides of the join.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    overhead_bytes = lit(_ROW_BYTES + _COLUMN_BYTES * len(df.columns))
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_columns),
        overhead_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit. Otherwise joins shuffle it and rely on AQE to handle skew."""
    return broadcast(df) if fits_broadcast(df) else df


def with_group_totals(
    df: DataFrame, key: str, spread_by: str, **aggregations: Reduction
) -> DataFrame:
    """Add group-level aggregates to each row, grouping by a non-null `key`.

    A window or a plain join would send the largest group to a single task. Instead, each group is salted by
    `spread_by` into up to `NUM_SALTS` buckets. Their partial aggregates are merged and joined back per bucket.
    """
    salted = df.withColumn("_salt", _salt(spread_by))
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    key_window = Window.partitionBy(key)
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Inner-join `df` to a cached or materialized `table`, using a broadcast join if it fits or else a salted join."""
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys))
    return salted_lookup(df, table, keys, spread_by)


def salted_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Inner-join `df` to a `table` with few rows per non-null key, salting by `spread_by` to reduce skew.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted = df.withColumn("_salt", _salt(spread_by))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def _salt(column: Column | str) -> Column:
    return pmod(xxhash64(column), lit(NUM_SALTS))
