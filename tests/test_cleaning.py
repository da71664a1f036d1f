"""Tests for raw line parsing and event deduplication. The malformed lines are synthetic."""

import json
import random
from datetime import date

from tests.support import (
    parse_utc,
    sorted_column_values,
    document,
    event,
    feed,
    line,
    rows,
    silver,
)
from viewmill.functions.conditions import is_valid
from viewmill.operators.cleaning import PLAYER_FIELDS, parse_live_events, parse_lines
from viewmill.operators.dedup import VERSION_ORDER, earliest_first, one_per_event


def parse_and_collect(spark, payloads, *columns, extra=None):
    parsed_df = parse_lines(feed(spark, map(line, payloads)), extra).withColumn(
        "valid", is_valid()
    )
    return [
        row[1] if len(columns) == 1 else row[1:]
        for row in rows(parsed_df, "line_id", *columns)
    ]


def test_durations_are_truncated_or_null(spark):
    cases = [
        (120, 120),
        ("120", 120),
        (12.9, 12),
        ("12.9", 12),
        (-12.9, -12),
        (0.5, 0),
        (12345678.9, 12345678),
        (2**31 - 1, 2**31 - 1),
        ("2147483647.999999999999999999999", 2**31 - 1),
        (2**31, None),
        (10**30, None),
        (1e300, None),
        ("n/a", None),
        ("12d", None),
        ("NaN", None),
        ("", None),
        (True, None),
        ([5], None),
        (None, None),
    ]
    documents = [document("e", TotalDuration=raw_value) for raw_value, _ in cases]
    assert parse_and_collect(spark, documents, "total_duration_sec") == [
        expected for _, expected in cases
    ]


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    cases = {
        "2025-09-01T23:30:00": "2025-09-01 23:30",
        "2025-09-01 23:30:00.123456": "2025-09-01 23:30:00.123456",
        "2025-09-01T23:30:00,5Z": "2025-09-01 23:30:00.5",
        "2025-09-01T23:30:00-05:00": "2025-09-02 04:30",
        "2025-09-01T03:30:00+0700": "2025-08-31 20:30",
        "2025-09-01T03:30+07": "2025-08-31 20:30",
        "2025-09-01T23:30": "2025-09-01 23:30",
        "2025-09-01": "2025-09-01 00:00",
        "1969-12-31T23:59:59.999999": "1969-12-31 23:59:59.999999",
        "0001-01-01T00:00:00+07:00": None,
        "9999-12-31T23:59:59-05:00": None,
        "2025-02-30T10:00:00": None,
        "2025-09-01T25:00:00": None,
        "31/08/2025 20:15": None,
        "2025": None,
        "20:15:00": None,
        "now": None,
        "": None,
    }
    expected = [
        (parse_utc(timestamp), timestamp and parse_utc(timestamp).date())
        for timestamp in cases.values()
    ]
    assert (
        parse_and_collect(
            spark,
            [document("e", text) for text in cases],
            "event_time",
            "date_partition",
        )
        == expected
    )


def test_contract_requires_non_space_character(spark):
    contracts = ["C1", " c1 ", "\t", 1234, "", "   ", None]
    assert parse_and_collect(
        spark,
        [document("e", Contract=value) for value in contracts],
        "contract",
        "valid",
    ) == [
        ("C1", True),
        (" c1 ", True),
        ("\t", True),
        ("1234", True),
        ("", False),
        ("   ", False),
        (None, False),
    ]


def test_line_is_well_formed_iff_single_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    valid = json.dumps(document("e", Tags=["a", {"b": 1}], Player={"Stalls": 2}))
    payloads = [
        valid,
        f"  {valid}\t",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]",
        f"{valid} x",
    ]
    payloads += [
        "",
        "null",
        "1",
        '"text"',
        "{}",
        "{'_id': 'e'}",
        '{"_id": NaN}',
        '{"_source": [1]}',
    ]
    payloads += [valid[:length] for length in range(len(valid))]
    rng = random.Random(1)
    for _ in range(3000):
        offset = rng.randrange(len(valid))
        payloads.append(
            valid[:offset]
            + rng.choice(["", *'{}[]",:\\x0 '])
            + valid[offset + rng.randrange(3) :]
        )
    well_formed = dict(
        zip(payloads, parse_and_collect(spark, payloads, "well_formed"), strict=True)
    )
    assert [
        text for text in payloads if well_formed[text] != is_json_object(text)
    ] == []


def test_unparseable_extra_fields_are_null_without_invalidating_event(spark):
    documents = [
        document("e", Firmware="4.1.0", Player={"Stalls": 3}),
        document("e", Firmware=4, Player={"Stalls": "2"}),
        document("e", Player={"Stalls": "many"}),
        document("e", Player=7),
        document("e"),
    ]
    assert parse_and_collect(
        spark, documents, "firmware", "stalls", "valid", extra=PLAYER_FIELDS
    ) == [
        ("4.1.0", 3, True),
        ("4", 2, True),
        *[(None, None, True)] * 3,
    ]


def test_live_events_require_id_and_non_future_timestamp(spark):
    lines = [
        line(document("on landing", "2025-09-10T12:00:00"), "2025-09-10 12:00"),
        line(
            document("after landing", "2025-09-10T12:00:00.000001"), "2025-09-10 12:00"
        ),
        line(document("untimed", None)),
        line(document(None)),
    ]
    assert sorted_column_values(parse_live_events(feed(spark, lines)), "event_id") == [
        "on landing"
    ]


def test_deduplication_keeps_highest_version_regardless_of_row_order(spark):
    events = [
        event("2025-08-02", event_id="a", total_duration_sec=1),
        event("2025-08-01", event_id="a", total_duration_sec=9),
        event(None, event_id="a", total_duration_sec=99),
        event(event_id="A", region=None),
        event(event_id="A", region=""),
        event(event_id=None, region="Ａ"),
        event(event_id=None, region="\U0001f4fa"),
    ]
    for ordered_events in (events, events[::-1]):
        deduplicated_df = one_per_event(silver(spark, ordered_events).repartition(3))
        assert rows(
            deduplicated_df,
            "event_id",
            "total_duration_sec",
            "region",
            "date_partition",
        ) == [
            (None, 60, "\U0001f4fa", date(2025, 8, 30)),
            ("A", 60, "", date(2025, 8, 30)),
            ("a", 1, "VRN", date(2025, 8, 2)),
        ]


def test_deduplication_can_break_ties_by_earliest_ingestion_time(spark):
    duplicates = [
        event(event_id="a", ingested_at=parse_utc(f"2025-08-31 0{hour}:00"))
        for hour in (2, 1, 3)
    ]
    deduplicated_df = one_per_event(
        silver(spark, duplicates), [*VERSION_ORDER, earliest_first("ingested_at")]
    )
    assert sorted_column_values(deduplicated_df, "ingested_at") == [
        parse_utc("2025-08-31 01:00")
    ]
