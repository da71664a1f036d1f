"""Engagement, retention and churn metrics for contracts over a period.

Events are pre-aggregated to one row per contract and day or week. A contract's window partition is then
bounded by the number of days in the period, regardless of its event count.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    product,
    row_number,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from viewmill.functions.clock import Period, start_of_week, utc_date
from viewmill.functions.conditions import is_in_period
from viewmill.functions.segments import LOST_DAYS
from viewmill.operators.dedup import drop_reloaded_duplicates
from viewmill.operators.intervals import count_spans_per_day

ACTIVE_WINDOWS = (1, 7, 30)


def filter_events_in_period(events: DataFrame, period: Period) -> DataFrame:
    """Return events that started in the period, adding their UTC date as `day`."""
    return events.filter(is_in_period(period)).withColumn("day", utc_date("event_time"))


def rolling_week_activity(events: DataFrame, period: Period) -> DataFrame:
    """Compute rolling metrics per contract and active day, covering that day and the previous six."""
    device_days = (
        filter_events_in_period(events, period)
        .groupBy("contract", "mac", "day")
        .agg(count("*").alias("rows"), F.sum("total_duration_sec").alias("seconds"))
    )
    # Count a device from each active day until its next, for at most seven days, so it counts once per window.
    next_active_day = lead("day").over(
        Window.partitionBy("contract", "mac").orderBy("day")
    )
    device_delta = col("mac").isNotNull().cast("long")
    zero = lit(0).cast("long")
    deltas = device_days.withColumn(
        "expiry", least(next_active_day, date_add("day", 7))
    ).select(
        "contract",
        stack(
            lit(2),
            "day",
            "rows",
            "seconds",
            device_delta,
            "expiry",
            zero,
            zero,
            -device_delta,
        ).alias("day", "rows", "seconds", "boxes"),
    )
    daily = deltas.groupBy("contract", "day").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[2:])
    )

    cumulative_window = Window.partitionBy("contract").orderBy(unix_date("day"))
    week_window = cumulative_window.rangeBetween(-6, 0)
    is_active = col("rows") > 0
    metrics = {
        "frequency_7d": F.sum("rows").over(week_window),
        "duration_7d_sec": F.sum("seconds").over(week_window),
        "devices_7d": F.sum("boxes").over(cumulative_window),
        "active_days_7d": count_if(is_active).over(week_window),
    }
    return (
        daily.withColumns(metrics).filter(is_active).select("contract", "day", *metrics)
    )


def active_customers_daily(events: DataFrame, period: Period) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active contract counts and stickiness (DAU/MAU) for each day."""
    # Count a contract from each active day until its next one or the end of the window, whichever comes first.
    spans = (
        _active_days(events, period)
        .withColumn("next_day", lead("day").over(_contract_window("day")))
        .withColumn("window", explode(lit(list(ACTIVE_WINDOWS))))
        .withColumns(
            {
                "first_day": col("day"),
                "end_day": least("next_day", date_add("day", "window")),
            }
        )
    )
    counts = count_spans_per_day(spans, "window", period).unionByName(
        _date_spine(events, period), allowMissingColumns=True
    )
    active_aggs = (
        F.sum(when(col("window") == days, col("count")).otherwise(0)).alias(
            f"active_{days}d"
        )
        for days in ACTIVE_WINDOWS
    )
    return (
        counts.groupBy("day")
        .agg(*active_aggs)
        .withColumn("stickiness", try_divide("active_1d", "active_30d"))
    )


def cohort_retention_weekly(events: DataFrame, period: Period) -> DataFrame:
    """Compute weekly retention for cohorts of contracts grouped by their first active week."""
    cohorts = _active_weeks(events, period).withColumn(
        "cohort_week", F.min("week_start").over(Window.partitionBy("contract"))
    )

    def get_week_offset(day: Column) -> Column:
        return floor(datediff(day, "cohort_week") / 7).cast("int")

    retained = cohorts.groupBy(
        "cohort_week", get_week_offset(col("week_start")).alias("week_no")
    ).count()
    counts_by_week = map_from_entries(collect_list(struct("week_no", "count"))).alias(
        "by_week"
    )
    week_offsets = explode(sequence(lit(0), get_week_offset(lit(period.last))))
    cohort_matrix = (
        retained.groupBy("cohort_week")
        .agg(counts_by_week)
        .withColumn("week_no", week_offsets)
    )
    return cohort_matrix.select(
        "cohort_week",
        "week_no",
        try_element_at("by_week", lit(0)).alias("cohort_size"),
        coalesce(try_element_at("by_week", "week_no"), lit(0)).alias("retained"),
    ).withColumn("retention", col("retained") / col("cohort_size"))


def weekly_customer_flow(events: DataFrame, period: Period) -> DataFrame:
    """Count new, retained and returned contracts per week, plus those that lapsed since the previous week."""
    contract_window = _contract_window("week_start")
    week = col("week_start")
    prev_active_week = lag(week).over(contract_window)
    next_active_week = lead(week).over(contract_window)
    status = (
        when(prev_active_week.isNull(), "new_customers")
        .when(prev_active_week == date_sub(week, 7), "retained")
        .otherwise("returned")
    )
    next_week_status = when(~next_active_week.eqNullSafe(date_add(week, 7)), "lapsed")
    transitions = (
        _active_weeks(events, period)
        .withColumns({"status": status, "afterwards": next_week_status})
        .select(
            stack(lit(2), week, "status", date_add(week, 7), "afterwards").alias(
                "week_start", "status"
            )
        )
    )
    week_spine = _date_spine(events, period).select(
        start_of_week("day").alias("week_start")
    )
    statuses = ("new_customers", "retained", "returned", "lapsed")
    return (
        transitions.filter(week <= period.last)
        .unionByName(week_spine, allowMissingColumns=True)
        .groupBy(week)
        .agg(
            count_if(col("status") != "lapsed").alias("active"),
            *(count_if(col("status") == name).alias(name) for name in statuses),
        )
    )


def watch_time_decline(events: DataFrame, today: date, days: int = 28) -> DataFrame:
    """Return contracts whose watch time in the last `days` days is at most half that of the prior `days` days."""
    is_recent = Period.ending(today, days).holds("event_time")
    duration_sec = col("total_duration_sec")
    prior_sec = col("prior_sec")
    recent_sec = col("recent_sec")
    return (
        drop_reloaded_duplicates(
            events.filter(is_in_period(Period.ending(today, 2 * days)))
        )
        .groupBy("contract")
        .agg(
            F.sum(when(is_recent, 0).otherwise(duration_sec)).alias("prior_sec"),
            F.sum(when(is_recent, duration_sec).otherwise(0)).alias("recent_sec"),
        )
        .filter((prior_sec > 0) & (2 * recent_sec <= prior_sec))
        .withColumn("drop_share", (prior_sec - recent_sec) / prior_sec)
    )


def survival_curve(events: DataFrame, period: Period) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of contract tenure. Contracts that have not churned are censored."""
    is_lost = F.max("day") <= period.last - timedelta(days=LOST_DAYS)
    tenures = (
        filter_events_in_period(events, period)
        .groupBy("contract")
        .agg(
            datediff(F.max("day"), F.min("day")).alias("tenure_days"),
            is_lost.alias("is_lost"),
        )
        .groupBy("tenure_days")
        .agg(
            count_if("is_lost").alias("lost"),
            count_if(~col("is_lost")).alias("censored"),
        )
    )
    # These unpartitioned windows hold one row per tenure, so they are bounded by the number of days in the period.
    at_risk = F.sum(col("lost") + col("censored")).over(
        Window.orderBy(desc("tenure_days"))
    )
    survival = product(1 - col("lost") / col("at_risk")).over(
        Window.orderBy("tenure_days")
    )
    return tenures.select(
        "tenure_days", at_risk.alias("at_risk"), "lost", "censored"
    ).withColumn("survival", survival)


def region_history(events: DataFrame, period: Period) -> DataFrame:
    """Build an SCD Type 2 history of each contract's primary region, from `valid_from` to `valid_to` (exclusive)."""
    primary_region = F.min(struct(-col("count"), "region"))["region"].alias("region")
    events_with_region = filter_events_in_period(events, period).filter(
        col("region").isNotNull()
    )
    daily = (
        events_with_region.groupBy("contract", "day", "region")
        .count()
        .groupBy("contract", "day")
        .agg(primary_region)
    )

    contract_window = _contract_window("day")
    remaining_days = (
        count("*").over(Window.partitionBy("contract"))
        - row_number().over(contract_window)
        + 1
    )
    region_changes = daily.withColumns(
        {
            "moved": ~col("region").eqNullSafe(lag("region").over(contract_window)),
            "days_left": remaining_days,
        }
    ).filter("moved")
    return region_changes.select(
        "contract",
        "region",
        col("day").alias("valid_from"),
        lead("day").over(contract_window).alias("valid_to"),
        (col("days_left") - lead("days_left", default=0).over(contract_window)).alias(
            "active_days"
        ),
    )


def activity_streaks(events: DataFrame, period: Period) -> DataFrame:
    """Compute each contract's longest and current streak of active days, and its longest gap between streaks."""
    contract_window = _contract_window("day")
    active_days = _active_days(events, period).withColumns(
        {
            "streak": unix_date("day") - row_number().over(contract_window),
            "idle_days": coalesce(
                datediff("day", lag("day").over(contract_window)) - 1, lit(0)
            ),
        }
    )
    streaks = active_days.groupBy("contract", "streak").agg(
        count("*").cast("int").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("idle_days").alias("idle_days"),
    )
    return streaks.groupBy("contract").agg(
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        F.min(struct(-col("days"), "first_day"))["first_day"].alias("longest_start"),
        F.max(when(col("last_day") == period.last, col("days")).otherwise(0)).alias(
            "current_streak"
        ),
        F.max("idle_days").alias("longest_break"),
    )


def _active_days(events: DataFrame, period: Period) -> DataFrame:
    return filter_events_in_period(events, period).select("contract", "day").distinct()


def _active_weeks(events: DataFrame, period: Period) -> DataFrame:
    return (
        filter_events_in_period(events, period)
        .select("contract", start_of_week("day").alias("week_start"))
        .distinct()
    )


def _date_spine(events: DataFrame, period: Period) -> DataFrame:
    return events.sparkSession.range(0, 1, numPartitions=1).select(
        period.each_day().alias("day")
    )


def _contract_window(order: str) -> Window:
    return Window.partitionBy("contract").orderBy(order)
