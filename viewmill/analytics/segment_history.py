"""Historical segment membership, which is not available in gold, and segment projections.

A customer's segment on a given day depends only on their events up to and including that day.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from viewmill.functions.clock import Period, midnight, utc_date
from viewmill.functions.segments import RFM, Segmentation
from viewmill.operators.intervals import count_spans_per_day
from viewmill.operators.rfm import CUSTOMER_KEY

NOT_YET_A_CUSTOMER = "None"


def count_segment_transitions(
    events: DataFrame, days: Sequence[date], segmentation: Segmentation = RFM
) -> DataFrame:
    """Count customers per segment transition between consecutive entries of `days`, keyed by the later `day`.

    `from_segment` is null for new customers. All days are computed in a single pass.
    """
    event_time = col("event_time")

    def is_on_or_before(day: date) -> Column:
        return event_time < midnight(day + timedelta(days=1))

    def state_as_of(day: date) -> Column:
        eligible_time = when(is_on_or_before(day), event_time)
        return struct(
            lit(day).alias("day"),
            count(eligible_time).alias("frequency"),
            F.max(eligible_time).alias("last_seen"),
        )

    def assign_segment(state: Column) -> Column:
        recency = datediff(state["day"], utc_date(state["last_seen"]))
        return when(
            state["frequency"] > 0, segmentation.segment(state["frequency"], recency)
        )

    return (
        events.filter(is_on_or_before(days[-1]))
        .groupBy(*CUSTOMER_KEY)
        .agg(array(*map(state_as_of, days)).alias("states"))
        .select("states", posexplode("states").alias("index", "state"))
        .filter((col("index") > 0) & (col("state.frequency") > 0))
        .groupBy(
            col("state.day").alias("day"),
            assign_segment(get("states", col("index") - 1)).alias("from_segment"),
            assign_segment(col("state")).alias("to_segment"),
        )
        .agg(count("*").alias("customers"))
    )


def segment_transitions(
    events: DataFrame, today: date, since: date | None = None
) -> DataFrame:
    """Return transitions from `since` (default: end of last month) to `today`, as shares of the source segment."""
    since = since or today.replace(day=1) - timedelta(days=1)
    transitions = (
        count_segment_transitions(events, [since, today])
        .drop("day")
        .fillna({"from_segment": NOT_YET_A_CUSTOMER})
    )
    source_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share", col("customers") / source_total)


def segment_daily_history(
    events: DataFrame, period: Period, segmentation: Segmentation = RFM
) -> DataFrame:
    """Count the customers in each segment on every day of a period.

    Between active days, frequency is constant and only recency increases, so a segment can only change at
    the recency thresholds. Counting the resulting intervals avoids a cross join of customers and days.
    """
    day = utc_date("event_time")
    # Group all days before the period into one bucket: only their event count and latest day are needed.
    bucket = greatest(day, lit(period.first - timedelta(days=1)))
    grouped_events = events.filter(col("event_time") < period.end).groupBy(
        *CUSTOMER_KEY, bucket
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("day")
    states = grouped_events.agg(
        F.max(day).alias("day"), count("*").alias("rows")
    ).select(
        "day",
        lead("day").over(customer_window).alias("next_day"),
        least(
            F.sum("rows").over(customer_window), lit(segmentation.frequency_ceiling)
        ).alias("frequency"),
    )

    thresholds = segmentation.recency_steps
    recency_bands = (
        struct(lit(low).alias("low"), lit(high).cast("int").alias("high"))
        for low, high in zip_longest(thresholds, thresholds[1:])
    )
    spans = states.select("*", inline(array(*recency_bands))).select(
        segmentation.segment(col("frequency"), col("low")).alias("rfm_segment"),
        date_add("day", "low").alias("first_day"),
        least("next_day", date_add("day", "high")).alias("end_day"),
    )
    return count_spans_per_day(spans, "rfm_segment", period).select(
        "day", "rfm_segment", col("count").alias("customers")
    )


def segment_mix_projection(
    events: DataFrame, today: date, weeks_observed: int = 8, weeks_ahead: int = 12
) -> DataFrame:
    """Project the weekly segment distribution of current customers, assuming recent transition rates hold.

    Spark counts the transitions. Only a few hundred values are collected to build a Markov chain on the driver.
    """
    days = [
        today - timedelta(weeks=weeks_ago)
        for weeks_ago in range(weeks_observed, -1, -1)
    ]
    segment_index = {name: index for index, name in enumerate(RFM.names)}
    transition_counts = np.zeros((len(segment_index), len(segment_index)))
    current_mix = np.zeros(len(segment_index))
    for day, from_segment, to_segment, customers in count_segment_transitions(
        events, days
    ).collect():
        if from_segment is not None:
            transition_counts[
                segment_index[from_segment], segment_index[to_segment]
            ] += customers
        if day == today:
            current_mix[segment_index[to_segment]] += customers

    # Treat segments with no observed outgoing transitions as absorbing states.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    weeks = np.arange(weeks_ahead + 1, dtype=np.int32)
    projection = {
        "week_no": np.repeat(weeks, len(segment_index)),
        "rfm_segment": RFM.names * len(weeks),
        "expected_customers": np.concatenate(
            [
                current_mix @ np.linalg.matrix_power(transition_matrix, week)
                for week in weeks
            ]
        ),
    }
    return events.sparkSession.createDataFrame(pa.table(projection))
