"""Test sessionisation, app transitions and concurrent playback against hand-computed results."""

from datetime import date

from tests.support import parse_utc, event, rows, silver
from viewmill.analytics import flows, playback
from viewmill.functions.clock import Period


def viewing_event(start_time, minutes, **fields):
    return event(f"2025-08-30 {start_time}", total_duration_sec=60 * minutes, **fields)


def evening_events(spark):
    """Build two sessions: NEWS, FILM, null app, NEWS after an exact 30-minute gap; then two concurrent NEWS events."""
    film_event = viewing_event("18:00", 120, app_name="FILM")
    short_viewings = [
        ("18:00", "NEWS"),
        ("18:40", None),
        ("20:30", "NEWS"),
        ("21:06", "NEWS"),
        ("21:06", "NEWS"),
    ]
    return silver(
        spark,
        [
            film_event,
            film_event,
            *(viewing_event(time, 5, app_name=app) for time, app in short_viewings),
        ],
    )


def test_session_gap_is_measured_from_latest_end_time(spark):
    sessions = rows(
        playback.viewing_sessions(evening_events(spark)),
        "session_end",
        "viewings",
        "watch_sec",
        "app_count",
    )
    assert sessions == [
        (parse_utc("2025-08-30 20:35"), 4, 8100, 2),
        (parse_utc("2025-08-30 21:11"), 2, 600, 1),
    ]


def test_app_transitions_are_ordered_by_time_then_duration(spark):
    assert rows(
        flows.session_app_flows(evening_events(spark)),
        "kind",
        "from_app",
        "to_app",
        "moves",
        "share",
    ) == [
        ("entry", None, "NEWS", 2, 1.0),
        ("exit", "NEWS", None, 2, 0.5),
        ("next", None, "NEWS", 1, 1.0),
        ("next", "FILM", None, 1, 1.0),
        ("next", "NEWS", "FILM", 1, 0.25),
        ("next", "NEWS", "NEWS", 1, 0.25),
    ]


def test_concurrent_devices_that_start_together_and_play_past_midnight(spark):
    viewings = [
        viewing_event("23:00", 90, mac="A"),
        viewing_event("23:00", 120, mac="B"),
        viewing_event("23:00", 30, mac="C"),
    ]
    events = silver(
        spark,
        [
            *viewings,
            viewing_event("23:10", 5, mac="A"),
            viewing_event("23:30", 10, mac="D"),
        ],
    )
    assert rows(playback.simultaneous_device_use(events)) == [
        ("C1", 3, 5400.0, parse_utc("2025-08-30 23:00"))
    ]
    peaks = playback.peak_concurrent_devices(
        events, Period(date(2025, 8, 29), date(2025, 9, 1))
    )
    assert rows(peaks, "peak_at", "peak_devices") == [
        (parse_utc("2025-08-30 23:00"), 3),
        (parse_utc("2025-08-31 00:00"), 2),
    ]
