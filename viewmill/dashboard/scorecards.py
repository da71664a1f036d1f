"""Per-customer profiles and RFM quintile scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    lit,
    shiftright,
    struct,
    when,
)

from viewmill.functions.clock import floor_div, utc_hour
from viewmill.operators import rfm
from viewmill.operators.running import with_preceding_aggregates
from viewmill.sources.workspace import materialize

NUM_SCORE_BUCKETS = 5

_PROFILE_DIMENSIONS = ("region", "mac", "app_name", "hour")


def customer_profile(events: DataFrame) -> DataFrame:
    """Summarise each contract's activity across regions, with its top region, device, app and hour.

    Grouping sets cover all four dimensions in a single scan, so the top values need only a plain aggregation.
    """
    activity = rfm.events_to_activity(events).withColumn("hour", utc_hour("event_time"))
    dim_totals = activity.groupingSets(
        [["contract", dim] for dim in _PROFILE_DIMENSIONS],
        "contract",
        *_PROFILE_DIMENSIONS
    ).agg(*rfm.activity_aggregates(), (grouping("region") == 0).alias("by_region"))

    def sum_across_regions(measure: str) -> Column:
        return F.sum(when(col("by_region"), col(measure))).alias(measure)

    def top_value(dim: str, weight_col: str) -> Column:
        return F.min(when(col(dim).isNotNull(), struct(-col(weight_col), dim)))[dim]

    return dim_totals.groupBy("contract").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        sum_across_regions("frequency"),
        sum_across_regions("total_duration_sec"),
        count("region").alias("region_count"),
        count("mac").alias("device_count"),
        top_value("region", "frequency").alias("home_region"),
        top_value("mac", "frequency").alias("main_mac"),
        top_value("app_name", "total_duration_sec").alias("favourite_app"),
        top_value("hour", "frequency").alias("usual_hour"),
    )


def quintile_scores(events: DataFrame, today: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and watch time, by the fraction that rank strictly lower.

    Customers with a null `last_seen` are excluded. To avoid a global ranking, exact counts per value determine
    the lower bound of each score, and those 15 thresholds are applied row by row.
    """
    dated_customers = rfm.segment_customers(events, today).filter(
        col("last_seen").isNotNull()
    )
    customers = materialize(
        dated_customers.select(
            *rfm.CUSTOMER_KEY, "recency_days", "frequency", "total_duration_sec"
        )
    )
    metrics = {
        "r_score": -col("recency_days").cast("long"),
        "f_score": col("frequency"),
        "m_score": col("total_duration_sec"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(
        _score_thresholds(customers, metrics).collect()
    ):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return customers.withColumns(scores)


def _score_thresholds(customers: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    value_counts = metric_values.groupBy("name", "merit").count()
    cumulative_counts = with_preceding_aggregates(
        value_counts, ["name"], "merit", shiftright("merit", 16), worse=(F.sum, "count")
    )
    score = 1 + floor_div(
        NUM_SCORE_BUCKETS * coalesce("worse", lit(0)), max(customers.count(), 1)
    )
    return cumulative_counts.groupBy("name", score.alias("score")).agg(F.min("merit"))
