"""Usage analytics: peak hours, app share, viewing duration and watch time concentration."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    shiftright,
    when,
)

from viewmill.functions.clock import Period, floor_div, utc_date, utc_hour
from viewmill.functions.conditions import is_in_period
from viewmill.operators import rfm
from viewmill.operators.joins import join_null_safe
from viewmill.operators.running import with_preceding_aggregates, with_row_number
from viewmill.sources.workspace import materialize

PERCENTILES = (25, 50, 75, 99)

# Tukey's outer fence, in interquartile ranges above the upper quartile.
OUTLIER_FENCE = 3


def peak_hour_profile(events: DataFrame, period: Period) -> DataFrame:
    """Aggregate viewings by region and by the UTC weekday (Monday is 1) and hour of their start time."""
    weekday = (F.weekday(utc_date("event_time")) + 1).alias("weekday")
    hourly_stats = (
        events.filter(is_in_period(period))
        .groupBy("region", weekday, utc_hour("event_time").alias("hour_of_day"))
        .agg(
            count("*").alias("events"),
            count_distinct("contract").alias("customers"),
            (F.sum("total_duration_sec") / count("*")).alias("avg_duration_sec"),
        )
    )
    return hourly_stats.withColumn(
        "region_share", _share_of_total("events", within="region")
    )


def app_share_by_segment(events: DataFrame, today: date) -> DataFrame:
    """Aggregate viewings and watch time by segment and app.

    A customer's per-app totals roll up to their gold row, which avoids joining events to gold.
    """
    customer_window = Window.partitionBy(*rfm.CUSTOMER_KEY)
    app_totals = rfm.summarise_events(
        events, [*rfm.CUSTOMER_KEY, "app_name"]
    ).withColumnRenamed("frequency", "events")
    customer_metrics = {
        "frequency": F.sum("events").over(customer_window),
        "last_seen": F.max("last_seen").over(customer_window),
    }
    segment_app_totals = (
        rfm.with_segment(app_totals.withColumns(customer_metrics), today)
        .groupBy("rfm_segment", "app_name")
        .agg(
            F.sum("events").alias("events"),
            count_distinct("contract").alias("customers"),
            F.sum("total_duration_sec").alias("total_duration_sec"),
        )
    )
    return segment_app_totals.withColumn(
        "watch_share", _share_of_total("total_duration_sec", within="rfm_segment")
    )


def duration_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact viewing duration percentiles per app, and totals for outliers above Tukey's outer fence.

    Both are derived from a histogram of distinct durations, which avoids sorting the events.
    """
    duration = col("total_duration_sec")
    event_count = col("count")
    histogram = materialize(events.groupBy("app_name", duration).count())
    app_totals = histogram.groupBy("app_name").agg(F.sum(event_count).alias("events"))
    cumulative_counts = with_preceding_aggregates(
        histogram,
        ["app_name"],
        "total_duration_sec",
        shiftright(duration, 15),
        shorter=(F.sum, "count"),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            coalesce("shorter", lit(0)) + event_count
        ) >= percent * col("events")
        return F.min(when(reaches_percentile, duration)).alias(f"p{percent}_sec")

    summary = (
        join_null_safe(cumulative_counts, app_totals, ["app_name"])
        .groupBy("app_name", "events")
        .agg(*map(percentile, PERCENTILES), F.max(duration).alias("max_sec"))
    )
    p75 = col("p75_sec").cast("long")
    outlier_count = when(
        duration > p75 + OUTLIER_FENCE * (p75 - col("p25_sec")), event_count
    ).otherwise(0)
    return (
        join_null_safe(histogram, summary, ["app_name"])
        .groupBy(summary.columns)
        .agg(
            F.sum(outlier_count).alias("outliers"),
            F.sum(outlier_count * duration).alias("outlier_sec"),
        )
    )


def watch_time_concentration(events: DataFrame) -> DataFrame:
    """Group contracts into deciles by descending watch time, with the cumulative share of total watch time."""
    duration_col = "total_duration_sec"
    totals = events.groupBy("contract").agg(F.sum(duration_col).alias(duration_col))
    ranked = with_row_number(totals, [desc(duration_col), "contract"], "place")
    decile = 1 + floor_div(10 * (col("place") - 1), max(ranked.count(), 1))
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("customers"),
        F.min(duration_col).alias("min_duration_sec"),
        F.sum(duration_col).alias(duration_col),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deciles.withColumn(
        "cumulative_share",
        F.sum(duration_col).over(running_window)
        / F.sum(duration_col).over(full_window),
    )


def _share_of_total(measure: str, within: str) -> Column:
    return col(measure) / F.sum(measure).over(Window.partitionBy(within))
