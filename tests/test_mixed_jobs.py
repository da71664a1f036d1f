"""Tests that jobs sharing a lake remain correct after other jobs run and after failures."""

from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    parse_utc,
    sorted_column_values,
    document,
    event,
    create_df,
    rows,
    silver,
    get_parquet_mtimes,
    upload_to_bronze,
)
from viewmill import Lake
from viewmill.dashboard import views
from viewmill.operators import rfm
from viewmill.plans import backfill, gold, maintenance, refresh
from viewmill.plans import silver as silver_jobs
from viewmill.schemas import DOCUMENT
from viewmill.sources.known_ids import EventIdIndex
from viewmill.sources.workspace import Workspace
from viewmill.streaming.ingest import SilverStream

NOW = parse_utc("2025-09-10 13:00")
TODAY = NOW.date()


@pytest.fixture
def workspace(spark):
    with Workspace(spark) as temp_workspace:
        yield temp_workspace


@pytest.fixture
def lake(spark, workspace):
    return Lake(spark, workspace.folder.path)


def fail(*_, **__):
    raise OSError("disk full")


@pytest.mark.parametrize(
    "job",
    [
        lambda lake, remove: maintenance.compact(lake.silver),
        lambda lake, remove: gold.build_window(lake, TODAY),
        lambda lake, remove: backfill.merge_backfill(
            lake.silver, create_df(lake.spark, DOCUMENT, [document("old")])
        ),
        lambda lake, remove: remove(lake.silver.folder_of(date(2025, 6, 2))),
    ],
    ids=[
        "compaction",
        "seven-day build",
        "event moved to another contract",
        "day deleted by hand",
    ],
)
def test_upsert_matches_full_rebuild_after_another_job(spark, lake, workspace, job):
    lake.silver.append(
        silver(
            spark,
            [event("2025-09-09")] * 3
            + [event("2025-06-02", event_id="old", contract="C2")],
        )
    )
    gold.publish_gold(lake, lake.silver.read(), TODAY, loaded_until=NOW)
    job(lake, workspace.remove)
    gold.upsert_changed_customers(lake, TODAY)
    assert_same_rows(lake.gold.read(), rfm.build_gold(lake.silver.read(), TODAY))


def test_nightly_maintenance_can_be_retried_after_purge_failure(spark, lake, workspace):
    lake.silver.append(
        silver(
            spark, [event("2025-09-09")] * 2 + [event("2025-06-02", contract="expired")]
        )
    )
    backfill_df = create_df(spark, DOCUMENT, [document("missed")])
    with pytest.raises(OSError, match="disk full"):
        refresh.run_nightly_maintenance(lake, backfill_df, TODAY, fail)
    refresh.run_nightly_maintenance(lake, backfill_df, TODAY, workspace.remove)
    assert rows(lake.gold.read(), "contract", "frequency") == [("C1", 2)]


def test_compacting_clean_table_is_noop(spark, lake):
    lake.silver.append(silver(spark, [event("2025-09-08"), event("2025-09-09")]))
    state_before = get_parquet_mtimes(lake.silver.folder), lake.silver.generation
    maintenance.compact(lake.silver)
    assert (
        get_parquet_mtimes(lake.silver.folder),
        lake.silver.generation,
    ) == state_before


def test_view_tracks_gold_builds_and_referenced_version_is_never_superseded(
    spark, lake, workspace
):
    def publish_version(event_count):
        gold.publish_gold(
            Lake(spark, lake.root.path), silver(spark, [event()] * event_count), TODAY
        )

    publish_version(1)
    with workspace.database() as database:
        views.register_in_catalog(lake, database)
        assert sorted_column_values(
            spark.table(f"{database}.{views.VIEW}"), "frequency"
        ) == [1]
        publish_version(2)
        assert sorted_column_values(
            spark.table(f"{database}.{views.VIEW}"), "frequency"
        ) == [2]
    # The table is missing from this writer's catalog, so other readers may still be on version 2.
    publish_version(3)
    assert lake.gold.superseded(keep=1) == [lake.gold.folder_of(1)]


def test_sliding_window_purge_is_opt_in_and_resets_id_index(spark, lake, workspace):
    lake.silver.append(
        silver(
            spark,
            [event("2025-09-03", event_id="again"), event(None, event_id="undated")],
        )
    )
    upload_to_bronze(lake, "20250903/120000.json", "expired")
    upload_to_bronze(lake, "20250910/120500.json", document("again"), " ")
    refresh.refresh_sliding_window(lake, NOW)
    assert (len(lake.bronze.day_folders()), len(lake.silver.days())) == (2, 2)

    refresh.refresh_sliding_window(lake, NOW, remove=workspace.remove)
    assert not lake.silver.id_index.exists()
    refresh.refresh_sliding_window(lake, NOW, remove=workspace.remove)
    expected_counts = [
        ("bronze", TODAY, 1),
        ("gold", TODAY, 1),
        ("silver", None, 1),
        ("silver", TODAY, 1),
    ]
    assert (rows(maintenance.count_rows_by_layer(lake)), lake.gold.versions()) == (
        expected_counts,
        [3],
    )


def test_id_index_is_rebuilt_after_crash_and_otherwise_updated_incrementally(
    lake, monkeypatch
):
    def upload_and_ingest(event_id):
        upload_to_bronze(
            lake,
            f"20250910/{event_id}.json",
            document(event_id),
            document(None),
            document(""),
        )
        return silver_jobs.load_increment(lake, NOW).appended_rows

    assert upload_and_ingest("a") == 3
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(EventIdIndex, "_insert", fail)
        upload_and_ingest("b")
    assert upload_and_ingest("b") == 0
    monkeypatch.setattr(EventIdIndex, "rebuild", fail)
    assert [upload_and_ingest("c"), upload_and_ingest("c")] == [1, 0]
    assert sorted_column_values(lake.silver.read(), "event_id") == [
        None,
        "",
        "a",
        "b",
        "c",
    ]


def test_erased_events_are_never_reingested(spark, lake):
    erased_docs = [
        document("a", Contract="gone"),
        document("untimed", None, Contract="gone"),
    ]
    upload_to_bronze(lake, "20250910/120500.json", *erased_docs, document("stays"))
    refresh.refresh_increment(lake, NOW)
    maintenance.erase_from_lake(lake, silver(spark, [event(contract="gone")]), NOW)
    for job in (
        lambda: silver_jobs.load_increment(lake, NOW),
        lambda: silver_jobs.sweep_late_events(lake, NOW),
        lambda: silver_jobs.load_window(lake, TODAY),
        lambda: backfill.merge_backfill(
            lake.silver, create_df(spark, DOCUMENT, erased_docs)
        ),
        lambda: SilverStream(lake.streams / "silver", lake.silver).catch_up(
            lake.bronze.stream()
        ),
    ):
        job()
        assert sorted_column_values(lake.silver.read(), "event_id") == ["stays"]

    upload_to_bronze(
        lake,
        "20250910/140000.json",
        document("returned", "2025-09-10T13:30:00", Contract="gone"),
    )
    assert silver_jobs.load_increment(lake, NOW + timedelta(hours=1)).appended_rows == 1
