"""Test the physical plan properties that let queries scale to much larger inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, spark_partition_id, xxhash64

from tests.support import sorted_column_values, event, get_physical_plan, silver
from viewmill.analytics import engagement
from viewmill.dashboard import charts
from viewmill.functions.clock import HOUR, MINUTE
from viewmill.operators import intervals, joins, rfm
from viewmill.operators.cleaning import parse_lines
from viewmill.operators.running import with_preceding_aggregates
from viewmill.plans.silver import clean_events
from viewmill.sources.export import LOGGED_PERIOD, TODAY, Export
from viewmill.sources.known_ids import known_ids


@pytest.fixture(scope="module")
def export(spark, exports):
    return Export(spark, str(exports / "sf0.001"))


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_cleaning_parses_once_and_partially_deduplicates_before_single_shuffle(export):
    clean_df = clean_events(parse_lines(export.bronze_lines()))
    operators = get_plan_operators(clean_df)
    assert get_physical_plan(clean_df).count("from_json(") == 1
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_gold_scans_silver_once_and_aggregates_before_expand(export):
    gold_df = rfm.build_gold(export.silver_events(), TODAY)
    operators = get_plan_operators(gold_df)
    assert operators.count("Scan") == 1
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Expand")
    )
    assert not re.search(
        "ReadSchema: .*(event_id|app_name|ingested_at)", get_physical_plan(gold_df)
    )


def test_first_page_avoids_global_sort(export):
    assert "TakeOrderedAndProject" in get_plan_operators(
        charts.first_page(rfm.build_gold(export.silver_events(), TODAY))
    )


def test_top_customers_applies_partial_window_limit_before_shuffle(export):
    top_customers = charts.top_customers_per_region(
        rfm.summarise_events(export.silver_events())
    )
    assert re.search(r"row_number\(\), 10, Partial", get_physical_plan(top_customers))


def test_event_time_filter_prunes_date_partitions(spark, lake):
    lake.silver.append(silver(spark, [event()]))
    assert re.search(
        "PartitionFilters: .*2025-06-02",
        get_physical_plan(
            engagement.activity_streaks(lake.silver.read(), LOGGED_PERIOD)
        ),
    )


def test_approx_semi_join_filters_history_without_shuffling_it(export, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    increment = export.backfill_docs().select(col("_id").alias("event_id"))
    filtered_df = joins.approx_semi_join(export.silver_events(), increment)
    assert re.findall(r"hashpartitioning\((\w+)", get_physical_plan(filtered_df)) == [
        "_groupingexpression"
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: joins.with_group_totals(df, "key", "id", total=(F.sum, "id")),
        lambda df: joins.salted_lookup(df, df.groupBy("key").count(), ["key"], "id"),
        lambda df: with_preceding_aggregates(
            df, ["key"], "id", shiftright("id", 6), total=(F.sum, "id")
        ),
        lambda df: intervals.concurrency(df, "key", ["id"]),
    ],
    ids=["group totals", "lookup", "running total", "concurrency"],
)
def test_hot_key_is_distributed_across_partitions(spark, settings, operator):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    start = col("id") * MINUTE
    result = operator(
        spark.range(20_000).withColumns(
            {"key": col("id") % 1, "start": start, "end": start + HOUR}
        )
    )
    assert_no_partition_skew(result)


def test_hot_key_within_single_hour_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    start = col("id") * (HOUR // 20_000)
    viewings = spark.range(20_000).withColumns(
        {"key": col("id") % 1, "start": start, "end": start + 100 * HOUR}
    )
    steps = intervals.concurrency(viewings, "key", ["id"])
    assert_no_partition_skew(steps)
    assert tuple(steps.agg(count("*"), F.max("level")).first()) == (40_000, 20_000)


def test_concurrency_uses_single_shuffle_without_skew(spark):
    start = col("id") * MINUTE
    viewings = spark.range(2000).withColumns(
        {"key": col("id") % 500, "start": start, "end": start + HOUR}
    )
    assert (
        get_plan_operators(intervals.concurrency(viewings, "key", ["id"])).count(
            "Exchange"
        )
        == 1
    )


def test_bucketed_join_does_not_shuffle_known_ids(spark, lake, export):
    lake.silver.append(silver(spark, [event()]))
    with known_ids(spark, lake.silver) as index:
        plan = get_physical_plan(
            index.unseen(export.backfill_docs().select(col("_id").alias("event_id")))
        )
    bucket_key = re.search(
        r"Output \[1\]: \[(id_key#\d+)\]\nBatched: true\nBucketed: true", plan
    )[1]
    assert "SortMergeJoin" in plan and f"hashpartitioning({bucket_key}," not in plan


def assert_no_partition_skew(df):
    # Hash every column so the optimiser cannot prune the computation under test.
    hashed_df = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns).alias("content")
    )
    row_counts = sorted_column_values(
        hashed_df.groupBy("task").agg(count("*").alias("rows"), F.max("content")),
        "rows",
    )
    assert max(row_counts) < sum(row_counts) / 3
