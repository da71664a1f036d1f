"""Hourly demand forecast per region."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
    timestamp_micros,
    when,
)

from viewmill.functions.clock import HOUR, Period, floor_div, slot_number, to_micros
from viewmill.functions.conditions import is_in_period
from viewmill.sources.workspace import materialize

RECENT_WEEKS = 3

# Prior strength: the event count at which a weekday's hourly profile has the same weight as the region's overall one.
PROFILE_PRIOR_EVENTS = 20_000

_HOURS_PER_WEEK = 168


def forecast_last_week(events: DataFrame, period: Period) -> DataFrame:
    """Return forecast and actual hourly event counts for the period's last week, based on the preceding full weeks.

    The forecast is the weekday's baseline volume, times recent growth, times the hour's smoothed share of the
    day. Volume and growth use medians across weeks, so outliers such as an outage or a big match don't skew it.
    """
    if period.days < 14:
        raise ValueError("the period needs a whole week before the one to forecast")
    origin_hour = to_micros(period.end - timedelta(weeks=1)) // HOUR
    hourly_counts = _hourly_series(
        events, Period.ending(period.last, period.days // 7 * 7), origin_hour
    )
    offset, week = col("offset"), col("week")
    derived_columns = {
        "week": floor_div(offset, _HOURS_PER_WEEK),
        "weekday": pmod(floor_div(offset, 24), lit(7)),
        "hour": pmod(offset, lit(24)),
        "past_events": when(offset < 0, col("events")),
    }

    def sum_past_events(*keys: str) -> Column:
        return F.sum("past_events").over(Window.partitionBy("region", *keys))

    def regional_median(value: Column | str, *keys: str) -> Column:
        return median(value).over(Window.partitionBy("region", *keys))

    prior_share = sum_past_events("hour") / sum_past_events()
    hour_share = (
        sum_past_events("weekday", "hour") + PROFILE_PRIOR_EVENTS * prior_share
    ) / (sum_past_events("weekday") + PROFILE_PRIOR_EVENTS)
    growth = (regional_median(when(week >= -RECENT_WEEKS, col("week_total"))) + 1) / (
        regional_median("week_total") + 1
    )
    return (
        hourly_counts.withColumns(derived_columns)
        .repartition("region")
        .withColumns(
            {
                "week_total": sum_past_events("week"),
                "day_total": sum_past_events("week", "weekday"),
            }
        )
        .withColumn(
            "forecast_events",
            regional_median("day_total", "weekday") * growth * hour_share,
        )
        .filter(week == 0)
        .select(
            "region",
            timestamp_micros((origin_hour + offset) * HOUR).alias("hour_start"),
            col("events").alias("actual_events"),
            "forecast_events",
        )
    )


def _hourly_series(events: DataFrame, period: Period, origin_hour: int) -> DataFrame:
    """Return zero-filled event counts per hourly `offset` from `origin_hour`, for regions with events before it."""
    offset = (slot_number("event_time", HOUR) - origin_hour).alias("offset")
    counts = materialize(
        events.filter(is_in_period(period)).groupBy("region", offset).count()
    )
    all_offsets = sequence(
        lit(to_micros(period.start) // HOUR - origin_hour), lit(_HOURS_PER_WEEK - 1)
    )
    regions = counts.filter(col("offset") < 0).select("region").distinct()
    grid = regions.select(
        "region", explode(all_offsets).alias("offset"), lit(0).alias("count")
    )
    grouped = grid.unionByName(counts).groupBy("region", "offset")
    return grouped.agg(
        F.sum("count").alias("events"), (F.min("count") == 0).alias("in_grid")
    ).filter("in_grid")
