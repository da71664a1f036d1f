"""Tests for shuffle behaviour during compaction."""

import re
from datetime import date

from tests.support import (
    assert_same_rows,
    event,
    get_physical_plan,
    rows,
    silver,
    get_parquet_mtimes,
    write_export,
)
from viewmill.plans import maintenance, queries


def test_compacts_large_partitions_without_shuffling_unique_events(
    spark, lake, watch_day_shuffles
):
    unique_events = [
        event(day) for day in ("2025-08-02", "2025-08-03", None) for _ in range(1000)
    ]
    latest_versions = [
        event("2025-08-03", event_id="a"),
        event("2025-08-04", event_id=None),
        event(None, event_id="b"),
    ]
    duplicates = [
        event("2025-08-01", event_id="a"),
        event("2025-08-02", event_id=None),
        *latest_versions,
    ]
    lake.silver.append(silver(spark, [*unique_events, *latest_versions, *duplicates]))
    shuffled_row_counts = watch_day_shuffles()

    assert rows(maintenance.compact(lake.silver)) == [(None, 3), ("a", 3), ("b", 2)]
    assert sum(shuffled_row_counts) < 10
    assert_same_rows(
        lake.silver.read(), silver(spark, [*unique_events, *latest_versions])
    )
    for day in (date(2025, 8, 2), date(2025, 8, 3), date(2025, 8, 4), None):
        assert len(get_parquet_mtimes(lake.silver.folder_of(day))) == 1
    assert rows(maintenance.compact(lake.silver)) == []


def test_unique_events_bypass_duplicate_count_join(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = [
        event(event_id=event_id) for event_id in ("a", "a", "b", None, None, None)
    ]
    result_df = queries.silver_dedup_compaction(
        spark, write_export(tmp_path, silver_events=events)
    )
    assert re.search(
        r"Union.*SortMergeJoin.*BroadcastHashJoin LeftSemi.*LeftAnti",
        get_physical_plan(result_df),
        re.DOTALL,
    )
    assert rows(result_df, "event_id", "copies") == [(None, 3), ("a", 2), ("b", 1)]
