"""Sweep-line algorithms over time intervals that avoid self-joins and calendar joins.

An interval is a row with `start` (inclusive) and `end` (exclusive) in epoch microseconds.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    stack,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from viewmill.functions.clock import SECOND, Period, floor_div, to_micros
from viewmill.functions.conditions import has_duration
from viewmill.operators.joins import Reduction
from viewmill.operators.running import with_preceding_aggregates
from viewmill.sources.workspace import materialize

# Number of time blocks per shuffle partition, so that even a single key is spread across all tasks.
BLOCKS_PER_TASK = 4

# Number of intervals whose start and end points a task can sort in a few hundred MB.
INTERVALS_PER_TASK = 1_000_000


def to_playback_intervals(events: DataFrame) -> DataFrame:
    """Convert events to playback intervals, dropping those without a timestamp or a duration."""
    start = unix_micros("event_time")
    playbacks = events.filter(col("event_time").isNotNull() & has_duration())
    return playbacks.withColumns(
        {"start": start, "end": start + col("total_duration_sec").cast("long") * SECOND}
    )


def clip_to_period(intervals: DataFrame, period: Period) -> DataFrame:
    """Clip intervals to the period, dropping those that don't overlap it."""
    clipped_bounds = {
        "start": greatest("start", lit(to_micros(period.start))),
        "end": least("end", lit(to_micros(period.end))),
    }
    return intervals.withColumns(clipped_bounds).filter(col("start") < col("end"))


def concurrency(
    intervals: DataFrame,
    group_key: str,
    member_keys: Sequence[str],
    sample_times: Sequence[int] = (),
) -> DataFrame:
    """Count the distinct members of each group that have an open interval, over time.

    Each row holds a `change` at an `instant` and the resulting concurrency `level`. An instant has one row for all its
    ends followed by one for all its starts, so adjacent intervals don't count as overlapping. Every group gets a start
    row at each of `sample_times`, even if its change is zero. Intervals must be at least one second long.

    Only interval endpoints are processed, so cost is independent of interval length. A regular group is shuffled
    once and swept within its partition. A hot group is split into blocks with similar numbers of endpoints, so even
    a single hour is spread across many tasks.
    """
    spans = intervals.select(group_key, *member_keys, "start", "end")
    num_intervals = spans.count()
    num_partitions = max(
        _get_shuffle_partitions(spans), ceil(num_intervals / INTERVALS_PER_TASK)
    )
    rows_per_block = num_intervals / max(1, num_partitions * BLOCKS_PER_TASK)
    regular_groups, hot_groups = _split_hot_keys(spans, [group_key], rows_per_block)

    # All subsequent windows are partitioned by the group key, so they reuse this shuffle.
    disjoint = _make_disjoint(
        regular_groups.repartition(num_partitions, group_key), [group_key, *member_keys]
    )
    levels = _concurrency_levels(
        _build_sweep_points(disjoint, regular_groups, group_key, sample_times),
        group_key,
    )
    if hot_groups is None:
        return levels

    regular_members, hot_members = _split_hot_keys(
        hot_groups, [group_key, *member_keys], rows_per_block
    )
    disjoint = _make_disjoint(
        regular_members.repartition(num_partitions, group_key, *member_keys),
        [group_key, *member_keys],
    )
    if hot_members is not None:
        disjoint = disjoint.unionByName(
            _make_disjoint_in_blocks(hot_members, [group_key, *member_keys])
        )
    return levels.union(
        _concurrency_levels_in_blocks(
            _build_sweep_points(disjoint, hot_groups, group_key, sample_times),
            group_key,
        )
    )


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of regular keys and rows of hot keys (over `threshold` rows), or None if no key is hot.

    With the block size as the threshold there are fewer hot keys than blocks. A key whose hash collides with
    that of a hot key is also treated as hot, which doesn't affect the results.
    """
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key")).count()
    hot_hashes = [
        row["key"] for row in key_counts.filter(col("count") > threshold).collect()
    ]
    return (
        (df.filter(~key_hash.isin(hot_hashes)), df.filter(key_hash.isin(hot_hashes)))
        if hot_hashes
        else (df, None)
    )


def _make_disjoint(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _trim_overlaps(spans.withColumn("reach", F.max("end").over(preceding)))


def _make_disjoint_in_blocks(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A member's intervals that start in the same second always overlap. Merging them first collapses
    # large numbers of duplicates before the shuffle.
    by_second = spans.groupBy(*keys, floor_div(col("start"), SECOND).alias("_second"))
    merged = materialize(
        by_second.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
            "_second"
        )
    )
    return _trim_overlaps(
        _with_preceding_in_blocks(merged, keys, "start", reach=(F.max, "end"))
    )


def _trim_overlaps(spans: DataFrame) -> DataFrame:
    """Trim each interval's overlap with the same member's earlier intervals to avoid double counting."""
    return spans.withColumn("start", greatest("start", "reach")).filter(
        col("start") < col("end")
    )


def _build_sweep_points(
    disjoint: DataFrame, spans: DataFrame, group_key: str, sample_times: Sequence[int]
) -> DataFrame:
    """Build sweep points from the endpoints of `disjoint`, plus `sample_times` for each group in `spans`.

    The `turn` column is a sort key that orders points by time, with ends before starts.
    """
    deltas = disjoint.select(
        group_key, _explode_boundary_deltas("instant", col("start"), col("end"))
    )
    if sample_times:
        instants = explode(lit(np.array(sample_times, dtype=np.int64)))
        deltas = deltas.union(
            spans.select(group_key).distinct().select(group_key, instants, lit(0))
        )
    sort_key = 2 * col("instant") + (col("change") >= 0).cast("long")
    return deltas.select(group_key, sort_key.alias("turn"), "change")


def _concurrency_levels(sweep_points: DataFrame, group_key: str) -> DataFrame:
    window = Window.partitionBy(group_key).orderBy("turn")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    totals = sweep_points.withColumns(
        {"level": F.sum("change").over(cumulative), "_next": lead("turn").over(window)}
    )
    last_per_point = totals.filter(~col("turn").eqNullSafe(col("_next")))
    change = col("level") - lag("level", 1, 0).over(window)
    return last_per_point.select(
        group_key, _sweep_point_instant(), change.alias("change"), "level"
    )


def _concurrency_levels_in_blocks(sweep_points: DataFrame, group_key: str) -> DataFrame:
    net_deltas = materialize(
        sweep_points.groupBy(group_key, "turn").agg(F.sum("change").alias("change"))
    )
    totals = _with_preceding_in_blocks(
        net_deltas, [group_key], "turn", before=(F.sum, "change")
    )
    return totals.select(
        group_key,
        _sweep_point_instant(),
        "change",
        (zeroifnull("before") + col("change")).alias("level"),
    )


def _sweep_point_instant() -> Column:
    return shiftright("turn", 1).alias("instant")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_preceding_in_blocks(
    stored: DataFrame, keys: Sequence[str], order: str, **aggs: Reduction
) -> DataFrame:
    """Apply `with_preceding_aggregates` over similar-sized blocks, whose number scales with the shuffle partitions."""
    num_blocks = BLOCKS_PER_TASK * _get_shuffle_partitions(stored)
    probabilities = lit(np.linspace(0, 1, num_blocks + 1))
    quantiles = stored.agg(
        percentile_approx(col(order).cast("double"), probabilities)
    ).first()[0] or [0.0]
    bucketizer = Bucketizer(
        splits=[-np.inf, *sorted(set(quantiles)), np.inf],
        inputCol=order,
        outputCol="block",
    )
    return with_preceding_aggregates(
        bucketizer.transform(stored), keys, order, col("block").cast("int"), **aggs
    ).drop("block")


def count_spans_per_day(spans: DataFrame, key: str, period: Period) -> DataFrame:
    """Return the `count` of spans per key that cover each `day` of the period, omitting days with none.

    A span runs from `first_day` (inclusive) to `end_day` (exclusive). Only its endpoints are aggregated, so
    cost is independent of span length, and the running sum has at most one row per key and day.
    """
    start = greatest("first_day", lit(period.first))
    end = least("end_day", lit(period.end.date()))
    deltas = spans.filter(start < end).select(
        key, _explode_boundary_deltas("day", start, end)
    )
    net_deltas = deltas.groupBy(key, "day").agg(F.sum("change").alias("change"))
    window = Window.partitionBy(key).orderBy("day")
    levels = net_deltas.withColumns(
        {"count": F.sum("change").over(window), "until": lead("day").over(window)}
    )
    days = explode(sequence("day", date_sub("until", 1)))
    return levels.filter(col("count") > 0).select(key, days.alias("day"), "count")


def _explode_boundary_deltas(time_col: str, start: Column, end: Column) -> Column:
    """Return a generator expression that emits two rows: a `change` of +1 at `start` and -1 at `end`."""
    return stack(lit(2), start, lit(1), end, lit(-1)).alias(time_col, "change")
