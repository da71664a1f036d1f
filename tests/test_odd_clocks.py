"""Ingestion and erasure must not depend on file modification times or device clock skew."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

from viewmill.plans.maintenance import find_dormant_contracts


def test_stream_reads_restored_file_with_old_mtime(lake, tmp_path):
    folder = Path(lake.bronze.folder.path) / "20250910"
    ingested_lines = []
    folder.mkdir(parents=True)

    def process_available_files():
        writer = lake.bronze.stream().writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        writer = writer.foreachBatch(
            lambda df, _: ingested_lines.extend(row.raw_line for row in df.collect())
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    (folder / "new.json").write_text("new")
    process_available_files()
    (folder / "restored.json").write_text("restored")
    os.utime(folder / "restored.json", (1e9, 1e9))
    process_available_files()
    assert ingested_lines == ["new", "restored"]


def test_dormancy_prefers_ingestion_time_over_event_time(spark):
    june, august, future = (
        datetime(2025, month, 15, tzinfo=UTC) for month in (6, 8, 12)
    )
    rows = [
        ("ahead", future, june),
        ("behind", june, august),
        ("quiet", june, None),
        ("recent", august, None),
    ]
    events = spark.createDataFrame(
        rows, "contract string, event_time timestamp, ingested_at timestamp"
    )
    assert {
        row.contract
        for row in find_dormant_contracts(events, date(2025, 8, 31)).collect()
    } == {"ahead", "quiet"}
