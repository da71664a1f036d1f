"""Test bronze folders, table storage, progress markers and temporary workspaces."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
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
from viewmill.schemas import BATCHED_DOCUMENT, BIGINT, TEXT, record
from viewmill.sources.tables import VersionedTable
from viewmill.sources.upserts import UpsertTable, list_superseded_stream_folders
from viewmill.sources.workspace import Workspace, get_shared_folder


@pytest.mark.parametrize("root", ["", "  ", "/", None])
def test_lake_rejects_empty_root(spark, root):
    with pytest.raises(ValueError, match="root"):
        Lake(spark, root)


def test_bronze_reads_both_layouts_and_skips_missing_or_empty_days(spark, lake):
    assert lake.bronze.read().isEmpty()
    upload_to_bronze(lake, "20250901/100000.json", "too early")
    upload_to_bronze(lake, "20250902/100000.json", "uploaded")
    upload_to_bronze(lake, "20250902/100500.json.partial", "still uploading")
    upload_to_bronze(lake, "notes/100000.json", "not a day")
    (lake.bronze.folder / "20250903").create()
    lake.bronze.land_lines(
        feed(spark, [line("landed", "2025-09-05"), line("too late", "2025-09-06")]), "x"
    )

    lines = lake.bronze.read(date(2025, 9, 2), date(2025, 9, 5))
    assert rows(lines, "day_folder", "raw_line") == [
        ("20250902", "uploaded"),
        ("20250905", "landed"),
    ]
    assert lake.bronze.read(date(2025, 9, 3), date(2025, 9, 4)).isEmpty()


def test_redelivery_overwrites_only_the_matching_delivery(spark, lake):
    documents = create_df(
        spark,
        BATCHED_DOCUMENT,
        [document("a") | {"batch_time": parse_utc("2025-09-02 23:40")}] * 2,
    )
    upload_to_bronze(lake, "20250902/100000.json", "live")
    lake.bronze.land_documents(documents, "first")
    for _ in range(2):
        lake.bronze.land_documents(documents, "second")
    assert sorted_column_values(lake.bronze.read(), "day_folder") == ["20250902"] * 5


def test_replace_days_clears_target_partitions_and_preserves_others(spark, lake):
    days = ["2025-08-01", "2025-08-02", "2025-08-03", None]
    lake.silver.append(
        silver(spark, [event(day, event_id=f"old {day}") for day in days])
    )
    original_mtimes = get_parquet_mtimes(lake.silver.folder_of(date(2025, 8, 1)))

    lake.silver.replace_days(
        silver(spark, [event("2025-08-02", event_id="new")]), [date(2025, 8, 3), None]
    )
    assert sorted_column_values(lake.silver.read(), "event_id") == [
        "new",
        "old 2025-08-01",
    ]
    assert (
        get_parquet_mtimes(lake.silver.folder_of(date(2025, 8, 1))) == original_mtimes
    )


def test_append_does_not_commit_orphaned_task_output(spark, lake):
    # Simulate the output of a task that finished before its application was killed.
    orphaned_folder = (
        lake.silver.folder / "_temporary/0/task_202509100000_0001_m_000000"
    )
    silver(spark, [event(event_id="a")]).write.partitionBy("date_partition").parquet(
        orphaned_folder.path
    )
    lake.silver.append(silver(spark, [event(event_id="a")]))
    assert sorted_column_values(lake.silver.read(), "event_id") == ["a"]


def test_failed_publish_keeps_previous_version_readable(spark, folder):
    table = VersionedTable(folder, record(id=BIGINT))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(8).select(
                when(col("id") < 7, 1).otherwise(raise_error("lost")).alias("id")
            )
        )
    assert (table.versions(), rows(table.read())) == ([first_version], [(0,)])

    second_version = table.publish(spark.range(5, 6))
    assert (rows(table.read()), rows(table.read(first_version))) == ([(5,)], [(0,)])
    assert table.superseded(keep=1) == [
        table.folder_of(version) for version in range(first_version, second_version)
    ]
    assert table.superseded(keep=2) == []


def test_upsert_handles_deletions_replays_and_snapshots(spark):
    schema = record(key=TEXT, value=BIGINT)
    workspace = Workspace(spark)
    table = UpsertTable(
        workspace.folder / "job/table", schema, ["key"], snapshot_every=2
    )
    batches = [
        ({"a": 1, None: 2}, []),
        ({"b": 3}, ["a"]),
        ({None: 4}, []),
        ({"a": 5}, ["b"]),
        ({}, [None]),
    ]
    expected = {}
    for batch_id, (upserts, deletions) in enumerate(batches):
        upserts_df = create_df(
            spark,
            schema,
            [{"key": key, "value": value} for key, value in upserts.items()],
        )
        for _ in range(2):
            table.upsert(
                batch_id,
                upserts_df,
                create_df(spark, schema, [{"key": key} for key in deletions]),
            )
            for superseded in list_superseded_stream_folders(workspace.folder):
                workspace.remove(superseded)
            assert dict(rows(table.read(before=batch_id))) == expected
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletions
        }
        assert dict(rows(table.read())) == expected
    assert (table.snapshots.versions(), table.changes.versions()) == ([1, 3], [2, 3, 4])


def test_keyless_table_keeps_each_row_exactly_once_across_snapshots(spark, folder):
    table = UpsertTable(folder, record(id=BIGINT), snapshot_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(batch_id, spark.range(batch_id, batch_id + 1))
        assert sorted_column_values(table.read(), "id") == list(range(batch_id + 1))
    assert sorted_column_values(table.read(before=3), "id") == [0, 1, 2]


def test_marker_load_defaults_when_missing_and_raises_when_unreadable(lake):
    now = parse_utc("2025-09-10 12:00")
    assert lake.markers.load("job", now) == parse_utc("2025-09-08 12:00")
    for timestamp in (
        parse_utc("2025-09-01 00:00"),
        parse_utc("2025-09-02 00:00:00.000001"),
    ):
        lake.markers.save("job", timestamp)
        assert lake.markers.load("job", now) == timestamp

    (lake.markers.folder / "job").write_text("last_processed.txt", "")
    with pytest.raises(ValueError, match="unreadable"):
        lake.markers.load("job", now)


def test_marker_can_be_reset_by_editing_its_file(lake):
    lake.markers.save("job", parse_utc("2025-09-05"))
    Path(lake.markers.folder.path, "job/last_processed.txt").write_text(
        "2025-09-01T06:00:00\n"
    )
    assert lake.markers.stored("job") == parse_utc("2025-09-01 06:00")


def test_workspace_deletes_only_its_own_folder(spark, folder):
    with Workspace(spark) as workspace:
        assert workspace.folder.path.startswith(get_shared_folder(spark).path)
        assert rows(workspace.save(spark.range(2))) == [(0,), (1,)]
        for external_folder in (
            folder,
            workspace.folder / "..",
            get_shared_folder(spark),
        ):
            with pytest.raises(PermissionError):
                workspace.remove(external_folder)
    assert folder.exists()
    assert not workspace.folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
