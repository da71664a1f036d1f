"""Generate a small synthetic export with frequent ties, boundary values, nulls and deliberately malformed lines."""

import json
import random
from datetime import timedelta

from tests.support import parse_utc, document, event, line, write_export

CONTRACTS = (
    ["HOT"] * 20
    + [f"C{i}" for i in range(36)]
    + ["c1", " C1", "\t", "É", "\uff21", "\U0001f4fa"]
)
REGIONS = ["VRN"] * 5 + ["OSK", "OSK", "vrn", "", None]
APPS = ["LIVE", "LIVE", "live", "NEWS", "KIDS", "", None]
DURATIONS = [1, 9, 600, 1800, 1800, 3600, 3600, 5400, 86400, 86401]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "timeout",
    '{"_id": "cut',
    "[]",
    "{}",
    "null",
    '{"_source": 5}',
    '{"a": {"b": {}}}',
]


def write_edge_case_export(output_dir, seed):
    """Write an edge-case export generated deterministically from `seed`."""
    rng = random.Random(seed)
    watermarks = {
        "bronze_to_silver": parse_utc("2025-08-31 23:40"),
        "silver_to_gold": parse_utc("2025-08-30 18:00"),
    }
    return write_export(
        output_dir,
        silver_events=_with_duplicates(rng, [_random_event(rng) for _ in range(900)]),
        bronze_lines=[_random_line(rng) for _ in range(900)],
        backfill_docs=_with_duplicates(
            rng, [_random_backfill_document(rng) for _ in range(200)]
        ),
        job_markers=[
            {"job_name": job, "last_processed": timestamp}
            for job, timestamp in watermarks.items()
        ],
    )


def _with_duplicates(rng, records):
    return records + rng.sample(records, len(records) // 10)


def _choice_or_default(rng, probability, choices, default):
    return rng.choice(choices) if rng.random() < probability else default


def _id(rng):
    return _choice_or_default(
        rng, 0.03, [None, ""], f"{rng.choice('eE')}{rng.randrange(1000)}"
    )


def _random_timestamp(rng, end_date, days):
    """Return a timestamp near midnight, within a microsecond of a 10-minute boundary, skewed towards recent days."""
    day = parse_utc(end_date) - timedelta(days=int(days * rng.random() ** 2))
    return day + timedelta(
        minutes=10 * rng.randrange(-12, 12), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_viewing(rng):
    contract = rng.choice(CONTRACTS)
    device_id = (
        rng.randrange(100, 112) if contract == "HOT" else 91 + CONTRACTS.index(contract)
    )
    mac = f"0A{device_id + (rng.random() < 0.12):010X}"
    return {
        "Contract": contract,
        "Mac": _choice_or_default(
            rng, 0.15, [None, "", "000000000000", mac.lower()], mac
        ),
        "TotalDuration": _choice_or_default(
            rng, 0.005, [2**31 - 1], rng.choice(DURATIONS)
        ),
        "AppName": rng.choice(APPS),
        "Region": rng.choice(REGIONS),
    }


def _random_event(rng):
    base_time = _random_timestamp(rng, "2025-09-01", days=94)
    event_time = _choice_or_default(
        rng,
        0.04,
        [None, None, parse_utc("2000-01-01"), parse_utc("2036-02-07")],
        base_time,
    )
    columns = ("contract", "mac", "total_duration_sec", "app_name", "region")
    ingested_at = base_time + timedelta(minutes=rng.choice([0, 10, 10, 60, 30_000]))
    return event(
        event_time,
        event_id=_id(rng),
        ingested_at=ingested_at,
        **dict(zip(columns, _random_viewing(rng).values(), strict=True)),
    )


def _random_document(rng, event_time, bad_durations):
    naive_time = event_time.replace(tzinfo=None)
    valid_times = [
        naive_time.isoformat(),
        naive_time.isoformat(" "),
        f"{naive_time.isoformat()}Z",
    ]
    valid_times.append(f"{(naive_time + timedelta(hours=7)).isoformat()}+07:00")
    bad_times = [
        None,
        "",
        "31/08/2025 20:15",
        "2025-02-30T10:00:00",
        "2025",
        "2036-02-07T00:00:00",
    ]
    viewing = _random_viewing(rng)
    viewing["Contract"] = _choice_or_default(
        rng, 0.04, [None, "", "  "], viewing["Contract"]
    )
    viewing["TotalDuration"] = _choice_or_default(
        rng, 0.1, bad_durations, viewing["TotalDuration"]
    )
    return document(
        _id(rng),
        _choice_or_default(rng, 0.06, bad_times, rng.choice(valid_times)),
        **viewing,
    )


def _random_line(rng):
    event_time = _random_timestamp(rng, "2025-09-11", days=12)
    landed_at = event_time.replace(microsecond=0) + timedelta(
        minutes=rng.choice([0, 0, 10, 10, 20, 60, 1440, 5000])
    )
    text = json.dumps(
        _random_document(
            rng, event_time, [None, 0, -5, 0.9, 12.7, "12.7", "n/a", 2**31, True]
        )
    )
    return line(
        _choice_or_default(
            rng, 0.06, [*MALFORMED_LINES, f"{text} x", f"[{text}]", text * 2], text
        ),
        landed_at,
    )


def _random_backfill_document(rng):
    event_time = _random_timestamp(rng, "2025-09-01", days=16)
    record = _random_document(rng, event_time, [None, 0, -5, 2**31]) | {
        "batch_time": event_time
    }
    return record | _choice_or_default(
        rng, 0.03, [{"_source": None}, {"_score": None}], {}
    )
