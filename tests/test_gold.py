"""Tests for gold metrics and RFM segmentation rules."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from tests.support import parse_utc, event, create_df, rows, silver
from viewmill.functions.segments import RFM, SegmentRule, Segmentation
from viewmill.operators import rfm
from viewmill.schemas import INT, record

TODAY = date(2025, 8, 31)

RECENCIES = [(-1, 0, 3), (4, 7), (8, 13), (14,), (15, 30), (31,), (None,)]
SEGMENTS_BY_FREQUENCY = {
    (1, 4): ["New User", "Casual", "Casual", "At Risk", "At Risk", "Lost", "Casual"],
    (5, 9): [
        "New User",
        "Potential",
        "Potential",
        "Potential",
        "At Risk",
        "Lost",
        "Casual",
    ],
    (10, 19): ["Loyal", "Loyal", "Potential", "Potential", "At Risk", "Lost", "Casual"],
    (20,): [
        "Champions",
        "Loyal",
        "Potential",
        "Potential",
        "At Risk",
        "Lost",
        "Casual",
    ],
}


def test_segment_threshold_boundaries(spark):
    expected = {
        (frequency, recency): segment
        for frequencies, segments in SEGMENTS_BY_FREQUENCY.items()
        for recencies, segment in zip(RECENCIES, segments, strict=True)
        for frequency in frequencies
        for recency in recencies
    }
    input_df = create_df(
        spark, record(f=INT, r=INT), ({"f": f, "r": r} for f, r in expected)
    )
    segmented_df = input_df.withColumn("segment", RFM.segment(col("f"), col("r")))
    assert {(f, r): segment for f, r, segment in rows(segmented_df)} == expected


def test_gold_counts_duplicate_events_but_not_null_devices_or_dates(spark):
    duplicated_event = event(
        "2025-08-01 23:59:59", mac="A", total_duration_sec=2**31 - 1
    )
    events = [
        duplicated_event,
        duplicated_event,
        event("2025-08-28 00:00", mac="a", total_duration_sec=1),
        event(None, mac=None, total_duration_sec=1),
        event(None, region=None, mac=None, total_duration_sec=9),
    ]
    last_and_first_seen = parse_utc("2025-08-28 00:00"), parse_utc(
        "2025-08-01 23:59:59"
    )
    assert rows(rfm.build_gold(silver(spark, events), TODAY)) == [
        ("C1", None, None, None, 1, 0, 9, 9.0, 0, None, 0.2, "Casual"),
        (
            "C1",
            "VRN",
            *last_and_first_seen,
            4,
            2,
            2**32,
            2.0**30,
            2,
            3,
            17895697.1,
            "New User",
        ),
    ]


def test_active_days_are_exact_across_day_blocks_and_before_epoch(spark):
    days = [parse_utc("1969-09-01") + timedelta(days=offset) for offset in range(300)]
    events = [event(day, mac=mac) for day in days for mac in ("A", "B", None)]
    assert rows(
        rfm.build_gold(silver(spark, events), TODAY), "active_days", "device_count"
    ) == [(300, 2)]


def test_supports_custom_segmentation_rules(spark):
    rules = Segmentation(
        (SegmentRule("Regular", min_frequency=2, max_recency=1),), fallback="Other"
    )
    events_df = silver(spark, [event(), event(), event(contract="C2")])
    gold_df = rfm.build_gold(events_df, TODAY, rules)
    assert rows(gold_df, "contract", "rfm_segment") == [
        ("C1", "Regular"),
        ("C2", "Other"),
    ]
