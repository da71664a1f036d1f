"""Tests for batch jobs: idempotency, progress markers, failure recovery and selective partition rewrites."""

from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    parse_utc,
    sorted_column_values,
    document,
    event,
    feed,
    create_df,
    line,
    rows,
    silver,
    get_parquet_mtimes,
    upload_to_bronze,
)
from viewmill import Lake
from viewmill.dashboard import views
from viewmill.operators import rfm
from viewmill.plans import backfill, drills, gold, maintenance, refresh, summaries
from viewmill.plans import silver as silver_jobs
from viewmill.quality.feed import Quarantine
from viewmill.schemas import DOCUMENT
from viewmill.sources.progress import BRONZE_TO_SILVER, SILVER_TO_GOLD
from viewmill.sources.tables import DatePartitionedTable
from viewmill.sources.workspace import Workspace

NOW = parse_utc("2025-09-10 13:00")
TODAY = NOW.date()


def test_full_refresh_overwrites_silver_and_gold_and_is_rerunnable(spark, lake):
    lake.silver.append(silver(spark, [event("2025-09-09", event_id="stale")]))
    upload_to_bronze(lake, "20250903/120000.json", document("before the window"))
    upload_to_bronze(
        lake,
        "20250904/120000.json",
        document("a"),
        document("a"),
        "",
        "cut off",
        document("untimed", None),
    )
    upload_to_bronze(
        lake,
        "20250910/120000.json",
        document("old", "2025-08-01T00:00:00"),
        document("b", TotalDuration=0),
    )
    for version in (1, 2):
        assert refresh.refresh_window(lake, TODAY) == (
            silver_jobs.SilverLoad(6, 3),
            gold.GoldBuild(1, version),
        )
        assert sorted_column_values(lake.silver.read(), "event_id") == [
            "a",
            "old",
            "untimed",
        ]
        assert None not in sorted_column_values(lake.silver.read(), "ingested_at")
        assert rows(lake.gold.read(), "frequency", "rfm_segment") == [(1, "New User")]


def test_jobs_handle_min_and_max_timestamps(lake):
    times = [
        "0001-01-01T00:00:00",
        "0001-01-01T00:00:00+07:00",
        "9999-12-31T23:59:59",
        "9999-12-31T23:59:59-05:00",
    ]
    upload_to_bronze(
        lake, "20250910/120000.json", *(document(time, time) for time in times)
    )
    refresh.refresh_window(lake, TODAY)
    refresh.refresh_increment(lake, NOW)
    maintenance.compact(lake.silver)
    assert set(lake.silver.days()) == {date.min, date.max, None}
    assert rows(lake.gold.read(), "frequency", "active_days") == [(4, 2)]


def test_gold_is_not_built_if_silver_fails(lake, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    upload_to_bronze(lake, "20250910/120000.json", document("a"))
    monkeypatch.setattr(DatePartitionedTable, "replace", fail)
    monkeypatch.setattr(DatePartitionedTable, "append", fail)
    with pytest.raises(OSError):
        refresh.refresh_window(lake, TODAY)
    with pytest.raises(OSError):
        refresh.refresh_increment(lake, NOW)
    assert (lake.gold.versions(), lake.markers.stored(BRONZE_TO_SILVER)) == ([], None)


def test_overlapping_and_noop_incremental_runs_load_each_event_once(lake):
    event_ids = [None, "a", "b", "c"]
    for step, event_id in enumerate(event_ids):
        now = NOW + timedelta(minutes=5 * step)
        upload_to_bronze(
            lake, f"20250910/{now:%H%M%S}.json", document(event_id, now.isoformat())
        )
        silver_load, gold_build = refresh.refresh_increment(lake, now)
        assert (
            silver_load.appended_rows,
            silver_load.marker,
            gold_build.silver_rows,
        ) == (1, now, step + 1)

    mtimes_before = get_parquet_mtimes(lake.root)
    silver_load, gold_build = refresh.refresh_increment(
        lake, now + timedelta(minutes=5)
    )
    assert (
        silver_load.raw_lines,
        silver_load.clean_rows,
        silver_load.appended_rows,
        gold_build,
    ) == (4, 2, 0, None)
    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert sorted_column_values(lake.silver.read(), "event_id") == event_ids


def test_cutoff_is_exclusive_and_marker_is_monotonic(lake):
    lake.markers.save(BRONZE_TO_SILVER, parse_utc("2025-09-10 12:10"))
    upload_to_bronze(
        lake, "20250910/121500.json", document("at", "2025-09-10T12:00:00")
    )
    assert silver_jobs.load_increment(lake, NOW).raw_lines == 1
    upload_to_bronze(
        lake, "20250910/122000.json", document("after", "2025-09-10T12:00:00.000001")
    )
    assert silver_jobs.load_increment(lake, NOW).marker == parse_utc("2025-09-10 12:10")
    assert sorted_column_values(lake.silver.read(), "event_id") == ["after"]


def test_sweep_loads_events_beyond_allowed_lateness_and_upsert_updates_gold(lake):
    upload_to_bronze(lake, "20250910/120500.json", document("on time"))
    refresh.refresh_increment(lake, NOW)
    upload_to_bronze(
        lake,
        "20250910/130500.json",
        document("late", "2025-09-09T08:00:00"),
        document("untimed", None),
    )
    next_run_time = NOW + timedelta(minutes=5)
    assert silver_jobs.load_increment(lake, next_run_time).appended_rows == 0

    assert [
        silver_jobs.sweep_late_events(lake, next_run_time).appended_rows
        for _ in range(2)
    ] == [2, 0]
    assert lake.markers.stored(BRONZE_TO_SILVER) == parse_utc("2025-09-10 12:00")
    gold.upsert_changed_customers(lake, TODAY)
    assert rows(lake.gold.read(), "frequency", "active_days") == [(3, 2)]


def test_event_id_resent_months_later_is_deduplicated(spark, lake):
    lake.silver.append(
        silver(
            spark,
            [event("2025-03-01", event_id="far"), event(None, event_id="undated")],
        )
    )
    upload_to_bronze(
        lake, "20250910/120500.json", *map(document, ["far", "undated", "new"])
    )
    assert [silver_jobs.load_increment(lake, NOW).appended_rows for _ in range(2)] == [
        1,
        0,
    ]


def test_windowed_gold_build_prunes_earlier_partitions(spark, lake):
    lake.silver.append(
        silver(spark, map(event, ["2025-09-07", "2025-09-08", "2025-09-10", None]))
    )
    # Add a corrupt file so that any read of this partition fails.
    lake.silver.folder_of(date(2025, 9, 7)).write_text("broken.parquet", "not Parquet")
    assert gold.build_window(lake, TODAY, days=3).silver_rows == 2


def test_future_timestamp_does_not_block_subsequent_events(lake):
    upload_to_bronze(
        lake, "20250910/130000.json", document("future", "2025-09-15T00:00:00")
    )
    refresh.refresh_increment(lake, NOW)
    assert (
        lake.markers.stored(BRONZE_TO_SILVER)
        == lake.markers.stored(SILVER_TO_GOLD)
        == NOW
    )
    upload_to_bronze(
        lake, "20250910/130500.json", document("normal", "2025-09-10T13:04:00")
    )
    refresh.refresh_increment(lake, NOW + timedelta(minutes=5))
    assert sorted_column_values(lake.gold.read(), "frequency") == [2]


def test_recovers_from_crash_between_write_and_marker_commit(lake):
    def get_lake_state():
        markers = [
            lake.markers.stored(job) for job in (BRONZE_TO_SILVER, SILVER_TO_GOLD)
        ]
        return lake.silver.read().count(), bool(lake.gold.versions()), *markers

    event_time = parse_utc("2025-09-10 12:00")
    upload_to_bronze(lake, "20250910/120500.json", document("a"), document(None))
    drills.refresh_with_crash_before_marker(lake, NOW, BRONZE_TO_SILVER)
    assert get_lake_state() == (2, False, None, None)
    drills.refresh_with_crash_before_marker(lake, NOW, SILVER_TO_GOLD)
    assert get_lake_state() == (2, True, event_time, None)
    refresh.refresh_increment(lake, NOW)
    assert get_lake_state() == (2, True, event_time, event_time)


def test_upserting_changed_customers_matches_full_rebuild(spark, lake):
    lake.silver.append(silver(spark, [event(region=None), event(contract="idle")]))
    assert (
        sorted_column_values(
            gold.upsert_changed_customers(lake, date(2025, 8, 31)), "change"
        )
        == ["inserted"] * 2
    )
    late_event = event("2025-06-01", region=None, mac="other", ingested_at=NOW)
    lake.silver.append(
        silver(spark, [late_event, event(contract="new", ingested_at=NOW)])
    )

    assert rows(gold.upsert_changed_customers(lake, TODAY)) == [
        ("C1", None, "updated"),
        ("new", "VRN", "inserted"),
    ]
    assert_same_rows(lake.gold.read(), rfm.build_gold(lake.silver.read(), TODAY))
    assert rows(gold.upsert_changed_customers(lake, TODAY)) == []
    assert rows(gold.get_latest_changes(lake)) == []


def test_backfill_moves_events_across_partitions_and_skips_unaffected_partitions(
    spark, lake
):
    existing_events = [
        event("2025-08-01", event_id="other"),
        *[event("2025-08-02", event_id="moved")] * 2,
    ]
    lake.silver.append(
        silver(spark, [*existing_events, event("2025-08-03", event_id=None)])
    )
    mtimes_before = get_parquet_mtimes(lake.silver.folder_of(date(2025, 8, 1)))
    documents = [
        document("moved", "2025-08-03T10:00:00"),
        document("new", None),
        document(None),
    ]
    backfill_df = create_df(spark, DOCUMENT, documents)

    assert rows(backfill.merge_backfill(lake.silver, backfill_df)) == [
        ("moved", "updated"),
        ("new", "inserted"),
    ]
    merged = rows(lake.silver.read(), "event_id", "date_partition")
    assert merged == [
        (None, date(2025, 8, 3)),
        ("moved", date(2025, 8, 3)),
        ("new", None),
        ("other", date(2025, 8, 1)),
    ]
    backfill.merge_backfill(lake.silver, backfill_df)
    assert rows(lake.silver.read(), "event_id", "date_partition") == merged
    assert get_parquet_mtimes(lake.silver.folder_of(date(2025, 8, 1))) == mtimes_before


def test_backfill_into_large_partitions_shuffles_only_backfilled_events(
    spark, lake, watch_day_shuffles
):
    unaffected_events = [
        event(day) for day in ("2025-08-01", "2025-08-02") for _ in range(1000)
    ]
    lake.silver.append(
        silver(spark, [*unaffected_events, event("2025-08-01", event_id="moved")])
    )
    backfill_df = create_df(
        spark,
        DOCUMENT,
        [document("moved", "2025-08-02T10:00:00"), document("new", None)],
    )
    shuffled_row_counts = watch_day_shuffles()

    assert rows(backfill.merge_backfill(lake.silver, backfill_df)) == [
        ("moved", "updated"),
        ("new", "inserted"),
    ]
    assert sum(shuffled_row_counts) < 10
    unaffected_rows = sorted(
        (row["event_id"], row["date_partition"]) for row in unaffected_events
    )
    assert rows(lake.silver.read(), "event_id", "date_partition") == [
        *unaffected_rows,
        ("moved", date(2025, 8, 2)),
        ("new", None),
    ]


def test_full_recompute_does_not_materialize_changed_customers(
    spark, lake, monkeypatch
):
    lake.silver.append(silver(spark, [event(region=None), event(contract="other")]))
    monkeypatch.setattr(
        gold, "materialize", lambda df: pytest.fail("the customers were listed first")
    )
    assert rows(gold.upsert_changed_customers(lake, TODAY)) == [
        ("C1", None, "inserted"),
        ("other", "VRN", "inserted"),
    ]
    assert_same_rows(lake.gold.read(), rfm.build_gold(lake.silver.read(), TODAY))


def test_compaction_deduplicates_and_writes_one_file_per_partition(spark, lake):
    for day in ("2025-08-01", "2025-08-02", "2025-08-02"):
        lake.silver.append(
            silver(spark, [event(day, event_id="a"), event("2025-08-02")])
        )
    assert rows(maintenance.compact(lake.silver)) == [("a", 3)]
    assert (
        sorted_column_values(lake.silver.read(), "date_partition")
        == [date(2025, 8, 2)] * 4
    )
    assert len(get_parquet_mtimes(lake.silver.folder_of(date(2025, 8, 2)))) == 1
    assert rows(maintenance.compact(lake.silver)) == []


def test_purge_drops_only_expired_partitions_and_preserves_summaries(spark):
    workspace = Workspace(spark)
    lake = Lake(spark, workspace.folder.path)
    lake.silver.append(
        silver(
            spark, map(event, ["2025-09-03 23:59", "2025-09-04", "2036-02-07", None])
        )
    )
    summaries.store_summaries(lake.summaries, lake.silver.read())
    mtimes_before = get_parquet_mtimes(lake.silver.folder)

    assert maintenance.purge_expired(lake.silver, TODAY, workspace.remove) == [
        date(2025, 9, 3)
    ]
    assert maintenance.purge_expired(lake.silver, TODAY, workspace.remove) == []
    assert get_parquet_mtimes(lake.silver.folder).items() < mtimes_before.items()
    lake.silver.append(silver(spark, [event("2025-09-04")]))
    assert lake.silver.read().count() == 4

    summaries.store_summaries(lake.summaries, lake.silver.read())
    windowed_gold_df = summaries.build_gold_by_window(lake.summaries, TODAY, (7, 30))
    assert rows(windowed_gold_df, "window_days", "frequency", "device_count") == [
        (7, 3, 1),
        (30, 4, 1),
    ]


def test_schema_evolution_does_not_rewrite_existing_files(spark, lake):
    lake.silver.append(silver(spark, [event(event_id="old")]))
    mtimes_before = get_parquet_mtimes(lake.silver.folder)
    silver_jobs.add_player_fields(lake.silver)
    documents = (
        document(event_id, Firmware="4.2", Player={"Stalls": 1})
        for event_id in ("old", "new")
    )
    upload_to_bronze(lake, "20250910/120500.json", *documents)
    silver_jobs.load_increment(lake, NOW)
    assert rows(lake.silver.read(), "event_id", "firmware", "stalls") == [
        ("new", "4.2", 1),
        ("old", None, None),
    ]
    assert mtimes_before.items() < get_parquet_mtimes(lake.silver.folder).items()


def test_partition_rewrites_preserve_added_columns(spark, lake):
    silver_jobs.add_player_fields(lake.silver)
    upload_to_bronze(lake, "20250910/120500.json", document("a", Firmware="4.2"))
    silver_jobs.load_window(lake, TODAY)

    reopened_table = Lake(spark, lake.root.path).silver
    reopened_table.append(silver(spark, [event("2025-09-10", event_id="b")] * 2))
    backfill.merge_backfill(reopened_table, create_df(spark, DOCUMENT, [document("c")]))
    maintenance.compact(reopened_table)
    assert rows(reopened_table.read(), "event_id", "firmware") == [
        ("a", "4.2"),
        ("b", None),
        ("c", None),
    ]


def test_erasure_rewrites_only_affected_partitions(spark, lake):
    events_to_erase = [
        event(day, contract="gone", ingested_at=parse_utc("2025-07-11"))
        for day in ("2025-06-01", "2025-06-02", None)
    ]
    clock_skew_event = event(
        "2000-01-01", contract="wrong clock", ingested_at=parse_utc("2025-07-12")
    )
    lake.silver.append(
        silver(
            spark,
            [
                *events_to_erase,
                clock_skew_event,
                event("2025-06-02"),
                event("2025-09-01"),
            ],
        )
    )
    mtimes_before = get_parquet_mtimes(lake.silver.folder_of(date(2025, 9, 1)))

    for expected_erasures in ([("gone", 3, 3)], []):
        dormant_df = maintenance.find_dormant_contracts(lake.silver.read(), TODAY)
        assert (
            rows(maintenance.erase_contracts(lake.silver, dormant_df))
            == expected_erasures
        )
        assert sorted_column_values(lake.silver.read(), "contract") == [
            "C1",
            "C1",
            "wrong clock",
        ]
    assert get_parquet_mtimes(lake.silver.folder_of(date(2025, 9, 1))) == mtimes_before


def test_lines_are_accepted_or_quarantined_and_corrected_rerun_clears_quarantine(
    spark, lake
):
    quarantine = Quarantine(lake.quarantine)
    quarantine.screen(
        feed(spark, [line(document("a")), line("cut off"), line(document(None))])
    )
    assert sorted_column_values(quarantine.faulty.read(), "reason") == [
        "malformed",
        "no_id",
    ]
    assert sorted_column_values(quarantine.accepted.read(), "event_id") == ["a"]

    quarantine.screen(feed(spark, [line(document(event_id)) for event_id in "abc"]))
    assert (quarantine.faulty.read().count(), quarantine.accepted.read().count()) == (
        0,
        3,
    )


def test_sql_view_reads_latest_gold_version(spark, lake):
    spark.sql("CREATE DATABASE IF NOT EXISTS serving")
    for event_count in (1, 2):
        gold.publish_gold(
            lake, silver(spark, [event("2025-09-10")] * event_count), TODAY
        )
        views.register_in_catalog(lake, "serving")
        assert sorted_column_values(
            spark.table("serving.customer_rfm_view"), "frequency"
        ) == [event_count]

    query = "SELECT rfm_segment FROM customer_rfm_view WHERE contract = :who"
    assert rows(views.run_sql(lake, query, {"who": "C1"})) == [("New User",)]
    assert rows(views.run_sql(lake, query, {"who": "C1"}, today=date(2025, 12, 1))) == [
        ("Lost",)
    ]
