"""Batch jobs, each run in a sandbox seeded from an export. Each function returns the job's persisted output."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from viewmill.functions.clock import Period
from viewmill.operators.cleaning import with_parsed_document
from viewmill.operators.joins import transform_matching_rows, join_null_safe
from viewmill.operators.rfm import CUSTOMER_KEY
from viewmill.plans import (
    backfill,
    drills,
    gold,
    maintenance,
    refresh,
    silver,
    summaries,
)
from viewmill.plans.silver import EVENT_COLUMNS, WINDOW_DAYS
from viewmill.schemas import DOCUMENT, GOLD
from viewmill.sources.export import FEED_NOW, FEED_TODAY, SILVER_NOW, TODAY, Sandbox
from viewmill.sources.files import empty_dataframe
from viewmill.sources.lake import Lake
from viewmill.sources.progress import BRONZE_TO_SILVER, SILVER_TO_GOLD

# Incremental load run times covering a three-day outage, an idle period and a final catch-up.
RUN_TIMES = (
    datetime(2025, 9, 1, 6, 2, tzinfo=UTC),
    datetime(2025, 9, 4, 19, 57, tzinfo=UTC),
    datetime(2025, 9, 4, 20, 2, tzinfo=UTC),
    datetime(2025, 9, 6, 12, 2, tzinfo=UTC),
    datetime(2025, 9, 6, 12, 7, tzinfo=UTC),
    FEED_NOW,
)

# Sliding-window refresh run times, spaced so that each run expires some partitions.
EXPIRY_TIMES = (FEED_NOW - timedelta(days=7), FEED_NOW - timedelta(days=3), FEED_NOW)


def bronze_to_silver_full(
    spark: SparkSession,
    data_dir: str,
    today: date = FEED_TODAY,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return silver after a full load of the last `days` day folders: valid events, deduplicated by ID."""
    lake = Sandbox(spark, data_dir).with_bronze().lake
    silver.load_window(lake, today, days)
    return lake.silver.read().select(*EVENT_COLUMNS)


def bronze_to_silver_incremental(
    spark: SparkSession, data_dir: str, now: datetime = FEED_NOW
) -> DataFrame:
    """Return the rows that one incremental load appends to silver."""
    lake = Sandbox(spark, data_dir).with_bronze().with_silver().with_markers().lake
    files_before = lake.silver.files()
    silver.load_increment(lake, now)
    return lake.silver.read_files(lake.silver.files() - files_before).select(
        *EVENT_COLUMNS
    )


def silver_to_gold_full(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return gold built from the last `days` days of silver."""
    lake = Sandbox(spark, data_dir).with_silver().lake
    return _read_published_gold(lake, gold.build_window(lake, today, days))


def silver_to_gold_incremental(
    spark: SparkSession, data_dir: str, now: datetime = SILVER_NOW
) -> DataFrame:
    """Return all-history gold if silver has events after the marker, otherwise an empty DataFrame."""
    lake = Sandbox(spark, data_dir).with_silver().with_markers().lake
    return _read_published_gold(lake, gold.rebuild_if_new(lake, now))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = FEED_TODAY,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return gold after rebuilding both silver and gold from the last `days` days of raw logs."""
    lake = Sandbox(spark, data_dir).with_bronze().lake
    _, build = refresh.refresh_window(lake, today, days)
    return _read_published_gold(lake, build)


def incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = FEED_NOW
) -> DataFrame:
    """Return all-history gold after one incremental refresh."""
    lake = Sandbox(spark, data_dir).with_bronze().with_silver().with_markers().lake
    _, build = refresh.refresh_increment(lake, now)
    return _read_published_gold(lake, build)


def incremental_first_run(
    spark: SparkSession, data_dir: str, now: datetime = FEED_NOW
) -> DataFrame:
    """Return gold after the first incremental refresh of a bronze-only lake, which covers the last two days."""
    lake = Sandbox(spark, data_dir).with_bronze().lake
    _, build = refresh.refresh_increment(lake, now)
    return _read_published_gold(lake, build)


def incremental_restart_recovery(
    spark: SparkSession, data_dir: str, now: datetime = FEED_NOW
) -> DataFrame:
    """Return daily silver totals, both markers and gold's total frequency after recovering from two crashes."""
    lake = Sandbox(spark, data_dir).with_bronze().with_silver().with_markers().lake
    drills.refresh_with_crash_before_marker(lake, now, BRONZE_TO_SILVER)
    drills.refresh_with_crash_before_marker(lake, now, SILVER_TO_GOLD)
    refresh.refresh_increment(lake, now)

    latest_gold = lake.gold.read_versions(lake.gold.versions()[-1:])
    silver_by_day = lake.silver.read().groupBy("date_partition")
    return silver_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
        F.sum("total_duration_sec").alias("total_duration_sec"),
    ).withColumns(
        {
            "silver_marker": lit(lake.markers.stored(BRONZE_TO_SILVER)).cast(
                "timestamp_ltz"
            ),
            "gold_marker": lit(lake.markers.stored(SILVER_TO_GOLD)).cast(
                "timestamp_ltz"
            ),
            "gold_frequency": latest_gold.agg(F.sum("frequency")).scalar(),
        }
    )


def incremental_run_log(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the row counts and marker of each incremental silver load, run at `run_times` as files arrive."""
    sandbox = Sandbox(spark, data_dir).with_silver().with_markers()
    for now in drills.simulate_line_arrivals(
        sandbox.lake, sandbox.export.bronze_lines(), run_times
    ):
        silver.load_increment(sandbox.lake, now)
    return silver.read_increment_log(sandbox.lake)


def late_event_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = FEED_NOW,
    days: int = 2 * WINDOW_DAYS,
) -> DataFrame:
    """Return the late-arriving and null-timestamp events that an incremental load skips and a sweep appends."""
    lake = Sandbox(spark, data_dir).with_bronze().with_silver().with_markers().lake
    silver.load_increment(lake, now)
    files_before = lake.silver.files()
    silver.sweep_late_events(lake, now, days)
    return lake.silver.read_files(lake.silver.files() - files_before).select(
        *EVENT_COLUMNS
    )


def backfill_bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history export after landing it as JSON lines in day folders and reading it back, uncleaned."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.lake.bronze.land_documents(
        sandbox.export.backfill_docs(), delivery="backfill"
    )
    document = col("document")
    source = document["_source"]
    return with_parsed_document(sandbox.lake.bronze.read(), DOCUMENT).select(
        "day_folder",
        document["_id"].alias("doc_id"),
        document["_index"].alias("doc_index"),
        document["_type"].alias("doc_type"),
        document["_score"].alias("doc_score"),
        source["Contract"].alias("contract"),
        source["Mac"].alias("mac"),
        source["TotalDuration"].alias("total_duration"),
        source["AppName"].alias("app_name"),
        source["EventTime"].alias("event_time_raw"),
        source["Region"].alias("region"),
    )


def backfill_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after upserting the history export, each row labeled 'inserted', 'updated' or 'kept'."""
    sandbox = Sandbox(spark, data_dir).with_silver()
    actions = sandbox.workspace.save(
        backfill.merge_backfill(sandbox.lake.silver, sandbox.export.backfill_docs())
    )
    merged = sandbox.lake.silver.read().select(*EVENT_COLUMNS)
    with_actions = transform_matching_rows(
        merged,
        actions.select("event_id"),
        lambda df: df.join(actions, "event_id", "left"),
    )
    return with_actions.fillna({"action": "kept"})


def silver_dedup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after compaction, with each event's row count before deduplication in `copies`."""
    table = Sandbox(spark, data_dir).with_silver().lake.silver
    duplicate_counts = maintenance.compact(table)
    compacted = table.read().select(*EVENT_COLUMNS, "ingested_at")
    duplicate_ids = duplicate_counts.select("event_id")
    with_counts = transform_matching_rows(
        compacted,
        duplicate_ids,
        lambda df: join_null_safe(df, duplicate_counts, ["event_id"], "left"),
    )
    return with_counts.fillna({"copies": 1})


def silver_retention_purge(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return row counts per partition before and after purging all but the last `days` days."""
    sandbox = Sandbox(spark, data_dir).with_silver()
    table = sandbox.lake.silver

    def count_rows_by_day(count_column: str) -> DataFrame:
        return (
            table.read().groupBy("date_partition").agg(count("*").alias(count_column))
        )

    counts_before = sandbox.workspace.save(count_rows_by_day("rows_before"))
    maintenance.purge_expired(table, today, sandbox.workspace.remove, days)
    joined_counts = join_null_safe(
        counts_before, count_rows_by_day("rows_after"), ["date_partition"], "left"
    )
    return joined_counts.withColumn("purged", col("rows_after").isNull()).fillna(
        {"rows_after": 0}
    )


def lake_storage_expiry(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = EXPIRY_TIMES
) -> DataFrame:
    """Return row counts per layer and day after each refresh, retaining seven days and one gold version."""
    sandbox = Sandbox(spark, data_dir).with_silver().with_markers()
    lake, workspace = sandbox.lake, sandbox.workspace
    gold.build_window(lake, TODAY)
    counts_per_run = []
    for now in drills.simulate_line_arrivals(
        lake, sandbox.export.bronze_lines(), run_times
    ):
        refresh.refresh_sliding_window(lake, now, remove=workspace.remove)
        counts_per_run.append(
            workspace.save(
                maintenance.count_rows_by_layer(lake).select(
                    lit(now).alias("run_at"), "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, counts_per_run)


def nightly_lake_upkeep(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return published gold after each nightly maintenance `step`: 'merge', 'compact' and 'purge'."""
    sandbox = Sandbox(spark, data_dir).with_silver()
    lake = sandbox.lake
    gold.publish_gold(lake, lake.silver.read(), today)
    versions = refresh.run_nightly_maintenance(
        lake, sandbox.export.backfill_docs(), today, sandbox.workspace.remove
    )
    snapshots = (
        lake.gold.read(version).select(lit(step).alias("step"), "*")
        for step, version in versions.items()
    )
    return reduce(DataFrame.unionByName, snapshots)


def dormant_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days: int = maintenance.DORMANT_DAYS,
) -> DataFrame:
    """Return the contracts erased from silver after `days` days of inactivity, with affected row and day counts."""
    table = Sandbox(spark, data_dir).with_silver().lake.silver
    return maintenance.erase_contracts(
        table, maintenance.find_dormant_contracts(table.read(), today, days)
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, watch time and stalls per day and firmware after adding the player fields to silver."""
    sandbox = Sandbox(spark, data_dir).with_silver()
    silver.add_player_fields(sandbox.lake.silver)
    silver.append_lines(sandbox.lake.silver, sandbox.export.bronze_lines())
    return (
        sandbox.lake.silver.read()
        .groupBy("date_partition", "firmware")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_duration_sec").alias("total_duration_sec"),
            F.sum("stalls").alias("stalls"),
        )
    )


def gold_touched_key_upsert(
    spark: SparkSession, data_dir: str, now: datetime = SILVER_NOW
) -> DataFrame:
    """Return gold after upserting data ingested since its marker; `change` is 'inserted', 'updated' or 'kept'."""
    lake = Sandbox(spark, data_dir).with_silver().with_markers().lake
    marker = lake.markers.load(SILVER_TO_GOLD, now)
    gold.publish_gold(
        lake,
        lake.silver.read().filter(col("ingested_at") <= marker),
        marker.date(),
        marker,
    )
    changed_customers = gold.upsert_changed_customers(lake, now.date())
    return join_null_safe(
        lake.gold.read(), changed_customers, CUSTOMER_KEY, "left"
    ).fillna({"change": "kept"})


def gold_recency_rollover(
    spark: SparkSession, data_dir: str, today: date = TODAY, days_later: int = 7
) -> DataFrame:
    """Return recency and segments after `days_later` days with no new events, alongside the published segment."""
    sandbox = Sandbox(spark, data_dir)
    gold.publish_gold(sandbox.lake, sandbox.export.silver_events(), today)
    recomputed = gold.gold_as_of(sandbox.lake, today + timedelta(days=days_later))
    return recomputed.select(
        *CUSTOMER_KEY, "frequency", "old_segment", "recency_days", "rfm_segment"
    )


def gold_version_changes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the diff between the seven-day gold versions published a week ago and `today`."""
    sandbox = Sandbox(spark, data_dir)
    lake = sandbox.lake
    events = sandbox.export.silver_events()

    def publish_week(week: Period, ingested_events: DataFrame) -> int:
        return gold.publish_gold(
            lake, ingested_events.filter(col("date_partition") >= week.first), week.last
        ).version

    last_week = Period.ending(today - timedelta(days=WINDOW_DAYS), WINDOW_DAYS)
    old_version = publish_week(
        last_week, events.filter(col("ingested_at") < last_week.end)
    )
    new_version = publish_week(Period.ending(today, WINDOW_DAYS), events)
    return gold.diff_gold(lake.gold.read(old_version), lake.gold.read(new_version))


def gold_from_daily_summaries(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return gold for the last 7, 30 and 90 days, derived from stored daily summaries."""
    sandbox = Sandbox(spark, data_dir)
    summaries.store_summaries(sandbox.lake.summaries, sandbox.export.silver_events())
    return summaries.build_gold_by_window(sandbox.lake.summaries, today)


def _read_published_gold(lake: Lake, build: gold.GoldBuild | None) -> DataFrame:
    return lake.gold.read(build.version) if build else empty_dataframe(lake.spark, GOLD)
