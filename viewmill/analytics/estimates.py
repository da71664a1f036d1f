"""Approximate aggregations using Spark's mergeable sketches, whose size is independent of the input size.

Values are hashed before being added to a distinct-count sketch, which would otherwise ignore empty strings.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from viewmill.analytics.engagement import ACTIVE_WINDOWS, filter_events_in_period
from viewmill.functions.clock import Period
from viewmill.operators import rfm
from viewmill.operators.running import with_row_number
from viewmill.sources.tables import DatePartitionedTable

# Log2 of the number of buckets or entries per sketch, chosen for a standard error below 1%.
HLL_LG_CONFIG_K = 14

CUT_PERCENTILES = (20, 40, 50, 60, 80, 95)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Report senders with at least this share of all rows. The tracking limit keeps the error below 0.03% of all rows.
HEAVY_HITTER_SHARE = 0.0015
MAX_TRACKED_SENDERS = 10_000

# Each scan task builds partial sketches. Pre-merge them in this many groups so no single task receives them all.
MERGE_GROUPS = 512


def approximate_gold(events: DataFrame, today: date) -> DataFrame:
    """Build gold in a single shuffle, with exact totals and segments and approximate device and active-day counts."""
    customers = (
        rfm.events_to_activity(events)
        .groupBy(*rfm.CUSTOMER_KEY)
        .agg(
            *rfm.activity_aggregates(),
            _hll_estimate(_hll_sketch("mac")).alias("device_count"),
            _hll_estimate(_hll_sketch("date_partition")).alias("active_days"),
        )
    )
    return rfm.with_segment(customers, today).select(
        *rfm.CUSTOMER_KEY,
        "frequency",
        "total_duration_sec",
        "recency_days",
        "rfm_segment",
        "device_count",
        "active_days",
    )


def write_reach_sketches(
    reach_table: DatePartitionedTable, events: DataFrame, period: Period
) -> None:
    """Write one HLL sketch of contracts per region and day in the period, overwriting those date partitions."""
    grouped_events = filter_events_in_period(events, period).groupBy(
        col("day").alias("date_partition"), "region"
    )
    reach_table.replace_days(
        grouped_events.agg(_hll_sketch("contract").alias("contracts"))
    )


def reach_rollup(
    reach_table: DatePartitionedTable,
    period: Period,
    window_days: Sequence[int] = ACTIVE_WINDOWS,
) -> DataFrame:
    """Estimate distinct contracts per day and trailing window, by region and overall, from stored sketches."""
    day = col("date_partition")
    sketches = reach_table.read(
        lambda partition_date: period.first <= partition_date <= period.last
    )
    daily_sketches = sketches.groupingSets([[day, "region"], [day]], day, "region").agg(
        (grouping("region") == 1).alias("all_regions"),
        hll_union_agg("contracts").alias("contracts"),
    )
    window_end_dates = sequence(
        day, least(date_add(day, col("window_days") - 1), lit(period.last))
    )
    return (
        daily_sketches.withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("last_day", explode(window_end_dates))
        .groupBy("last_day", "window_days", "all_regions", "region")
        .agg(_hll_estimate(hll_union_agg("contracts")).alias("customers"))
    )


def rfm_cut_points(
    events: DataFrame, today: date, percentiles: Sequence[int] = CUT_PERCENTILES
) -> DataFrame:
    """Estimate frequency, watch time and recency quantiles across customers with a timestamped event."""
    metrics = ["frequency", "total_duration_sec", "recency_days"]
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        percentile_approx(
            col(name).cast("long"), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in metrics
    )
    return (
        rfm.segment_customers(events, today)
        .filter(col("last_seen").isNotNull())
        .agg(count("*").alias("population"), *quantiles)
        .unpivot("population", metrics, "measure", "cut_points")
        .select(
            "measure",
            "population",
            posexplode("cut_points").alias("index", "cut_point"),
        )
        .select(
            "measure",
            get(lit(list(percentiles)), "index").alias("percentile"),
            "population",
            "cut_point",
        )
    )


def heavy_senders(events: DataFrame) -> DataFrame:
    """Find contracts and MAC addresses with at least `HEAVY_HITTER_SHARE` of all rows, in one bounded-memory pass."""
    key_columns = ["contract", "mac"]
    sketches = (
        expr(f"approx_top_k_accumulate({key}, {MAX_TRACKED_SENDERS})").alias(key)
        for key in key_columns
    )
    top_k_estimates = (
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({key}, {MAX_TRACKED_SENDERS}), {MAX_TRACKED_SENDERS})"
        ).alias(key)
        for key in key_columns
    )
    return (
        events.groupBy(_merge_group())
        .agg(count("*").alias("rows"), *sketches)
        # Group by a constant so that empty input, which has no sketch to read, produces no rows.
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total_rows"), *top_k_estimates)
        .unpivot("total_rows", key_columns, "key_kind", "leaders")
        .select(
            "key_kind",
            inline("leaders").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= HEAVY_HITTER_SHARE * col("total_rows"))
        )
    )


def app_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of contracts in the audience union and intersection of each pair of apps.

    Each app's audience is aggregated into one theta sketch. The self-join runs on sketches rather than
    customer rows, producing one pair per output row.
    """
    audiences = (
        events.filter(col("app_name").isNotNull())
        .groupBy("app_name", _merge_group())
        .agg(
            theta_sketch_agg(_hash_or_null("contract"), HLL_LG_CONFIG_K).alias(
                "audience"
            )
        )
        .groupBy("app_name")
        .agg(theta_union_agg("audience", HLL_LG_CONFIG_K).alias("audience"))
    )
    ranked_apps = with_row_number(audiences, ["app_name"], "place")
    preceding_ranks = explode(sequence(lit(1), col("place") - 1))
    right_apps = (
        ranked_apps.filter(col("place") > 1)
        .withColumn("place", preceding_ranks)
        .toDF("place", "app_b", "b")
    )
    pairs = ranked_apps.toDF("place", "app_a", "a").join(right_apps, "place")

    union_size = theta_sketch_estimate(theta_union("a", "b", HLL_LG_CONFIG_K))
    overlap_size = least(
        union_size, theta_sketch_estimate(theta_intersection("a", "b"))
    )
    return pairs.select(
        "app_a",
        "app_b",
        union_size.alias("either_customers"),
        overlap_size.alias("both_customers"),
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _hash_or_null(column: str) -> Column:
    return when(col(column).isNotNull(), xxhash64(column))


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(_hash_or_null(column), HLL_LG_CONFIG_K)


def _hll_estimate(sketch: Column) -> Column:
    # Union the sketch with itself for a deterministic result: an unmerged estimate depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
