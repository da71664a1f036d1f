"""Test quarantine repair and replay on synthetic invalid lines with hand-computed outcomes."""

import json

from tests.support import (
    parse_utc,
    sorted_column_values,
    document,
    event,
    feed,
    line,
    rows,
    silver,
    get_parquet_mtimes,
    upload_to_bronze,
)
from viewmill.quality.feed import Quarantine
from viewmill.quality.replay import replay_quarantine


def test_replay_loads_lines_once_skips_duplicates_and_retains_unrepairable(spark, lake):
    shared_device_events = [
        event(contract=contract, mac="shared") for contract in ("C2", "C3")
    ]
    lake.silver.append(silver(spark, [event(event_id="stored"), *shared_device_events]))
    landed_at = parse_utc("2025-09-10 23:00")
    cases = [
        (line(document("a", "09/10/2025 20:15")), "duplicate", None, None),
        (
            line(document("a", "10/09/2025 20:15"), "2025-09-10 22:00"),
            "loaded",
            "C1",
            parse_utc("2025-09-10 20:15"),
        ),
        (line(document("b", "30/02/2025 20:15")), "loaded", "C1", landed_at),
        (line(document("b", None)), "duplicate", None, None),
        (
            line(document("c", "2036-02-07T00:00:00", Contract=" ")),
            "loaded",
            "C1",
            landed_at,
        ),
        (line(document("stored", None)), "duplicate", None, None),
        (line(document("accepted", None)), "duplicate", None, None),
        (line(document("d", Contract=None, Mac="shared")), "unrepairable", None, None),
        (
            line(document("e", Contract=None, TotalDuration=0)),
            "unrepairable",
            None,
            None,
        ),
        (line("cut off"), "unrepairable", None, None),
    ]
    quarantine = Quarantine(lake.quarantine)
    quarantine.screen(
        feed(spark, [line(document("accepted")), *(case[0] for case in cases)])
    )
    original_mtimes = get_parquet_mtimes(lake.silver.folder)

    outcomes = rows(
        replay_quarantine(quarantine, lake.silver),
        "line_id",
        "outcome",
        "contract",
        "event_time",
    )
    assert outcomes == [
        (quarantined_line["line_id"], *expected)
        for quarantined_line, *expected in cases
    ]
    assert sorted_column_values(quarantine.faulty.read(), "raw_line") == sorted(
        case[0]["raw_line"] for case in cases[-3:]
    )
    assert (
        sorted_column_values(replay_quarantine(quarantine, lake.silver), "outcome")
        == ["unrepairable"] * 3
    )
    assert lake.silver.read().count() == 6
    assert original_mtimes.items() < get_parquet_mtimes(lake.silver.folder).items()


def test_identical_lines_in_a_file_are_quarantined_with_distinct_ids(lake):
    forged_sentinel_line = json.dumps(document("a")) + ',{"_id":"viewmill:end-of-line"}'
    upload_to_bronze(
        lake,
        "20250910/120000.json",
        forged_sentinel_line,
        forged_sentinel_line,
        forged_sentinel_line,
    )
    quarantine = Quarantine(lake.quarantine)
    quarantine.screen(lake.bronze.read())
    assert (
        list(dict(rows(quarantine.faulty.read(), "line_id", "reason")).values())
        == ["malformed"] * 3
    )
