"""End-to-end CLI tests, from an empty lake through to reports."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    sorted_column_values,
    run_concurrently,
    document,
    rows,
    upload_to_bronze,
)
from viewmill import Lake
from viewmill.catalog import REPORTS, STREAMS
from viewmill.cli import main
from viewmill.sources.export import Export

INGESTION_STREAMS = ("silver", "watermarked_silver")
READ_COMMANDS = [
    "backlog",
    "quarantine",
    *(f"stream {name}" for name in STREAMS if name not in INGESTION_STREAMS),
    *(f"report {name}" for name in REPORTS),
]


@pytest.fixture(scope="module")
def filled_lake(spark, exports, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    lake.bronze.land_lines(
        Export(spark, str(exports / "sf0.001")).bronze_lines(), "sample"
    )
    for command in ("full-refresh", "incremental-refresh", "gold-upsert", "summarise"):
        run(lake, command)
    return lake


def run(lake, *args):
    main(
        [*map(str, args), "--root", lake.root.path, "--now", "2025-09-10T23:59"],
        lake.spark,
    )


def test_uploaded_logs_appear_in_dashboard_view(lake, capsys):
    sources = (
        {
            "Contract": f"C{n % 40}",
            "TotalDuration": 60,
            "EventTime": "2025-09-10T20:00:00",
        }
        for n in range(99)
    )
    lines = (
        json.dumps({"_id": f"e{index}", "_source": source})
        for index, source in enumerate(sources)
    )
    (lake.bronze.folder / "20250910").write_text("200500.json", "\n".join(lines))
    run(lake, "silver-full")
    run(lake, "gold-full")
    capsys.readouterr()
    run(
        lake,
        "sql",
        "SELECT concat(count(DISTINCT contract), ' customers') FROM customer_rfm_view",
    )
    assert "40 customers" in capsys.readouterr().out


def test_history_export_merge_and_land_produce_same_silver(spark, exports, tmp_path):
    path = exports / "sf0.001/backfill_docs.parquet"
    merged, landed = (
        Lake(spark, str(tmp_path / name)) for name in ("merged", "landed")
    )
    run(merged, "history-export", "merge", path)
    run(landed, "history-export", "land", path)
    run(landed, "silver-full", "--days", 30)
    silver_dfs = [
        lake.silver.read().filter("event_id IS NOT NULL").drop("ingested_at")
        for lake in (merged, landed)
    ]
    assert_same_rows(*silver_dfs)

    run(
        merged,
        "history-export",
        "reconcile",
        path,
        "--output",
        tmp_path / "differences",
    )
    assert rows(spark.read.parquet(str(tmp_path / "differences"))) == []


def test_expired_folders_are_listed_but_not_deleted(filled_lake, capsys):
    run(filled_lake, "expired", "--days", 2, "--keep-versions", 2)
    expired_paths = capsys.readouterr().out.split()
    assert (
        f"{filled_lake.silver.folder.path}/date_partition=2025-09-08" in expired_paths
    )
    assert (
        f"{filled_lake.silver.folder.path}/date_partition=2025-09-09"
        not in expired_paths
    )
    assert expired_paths[-1] == filled_lake.gold.folder_of(1).path
    assert filled_lake.gold.has(1)


def test_streamed_refresh_reads_each_file_once(lake):
    upload_to_bronze(lake, "20250910/120000.json", document("a"))
    run(lake, "streamed-refresh")
    upload_to_bronze(
        lake, "20250910/120000.json", document("in a file that was already read")
    )
    upload_to_bronze(
        lake,
        "20250910/120500.json",
        document("a"),
        document("late", "2025-08-01T00:00:00"),
    )
    run(lake, "streamed-refresh")
    assert sorted_column_values(lake.silver.read(), "event_id") == ["a", "late"]
    assert rows(lake.gold.read(), "frequency", "active_days") == [(2, 2)]


def test_sweep_populates_new_columns_and_erase_removes_contracts_from_all_tables(
    lake, tmp_path
):
    late_docs = [
        document(name, "2025-09-05T08:00:00", Contract=name, Firmware="4.2")
        for name in ("stays", "leaves")
    ]
    upload_to_bronze(lake, "20250910/120000.json", *late_docs)
    (tmp_path / "requests.txt").write_text("leaves\nunknown\n")
    for command in ("add-player-fields", "silver-sweep", "gold-upsert", "summarise"):
        run(lake, command)
    run(lake, "erase", "--contracts", tmp_path / "requests.txt")
    assert rows(lake.silver.read(), "contract", "firmware") == [("stays", "4.2")]
    assert (
        sorted_column_values(lake.summaries.read(), "contract")
        == sorted_column_values(lake.gold.read(), "contract")
        == ["stays"]
    )


@pytest.fixture(scope="module")
def outputs(spark, filled_lake, tmp_path_factory, selected):
    output_dir = tmp_path_factory.mktemp("outputs")

    def run_and_read_output(command):
        path = output_dir / command.replace(" ", "-")
        run(filled_lake, *command.split(), "--output", path)
        return spark.read.parquet(str(path))

    return run_concurrently(run_and_read_output, selected("command"))


@pytest.mark.parametrize("command", READ_COMMANDS)
def test_commands_write_output_table(outputs, command):
    assert outputs[command].result().columns


@pytest.mark.parametrize("name", INGESTION_STREAMS)
def test_ingestion_streams_print_silver_table(filled_lake, capsys, name):
    run(filled_lake, "stream", name)
    assert "|event_id " in capsys.readouterr().out
