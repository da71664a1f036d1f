"""Sandbox fault-injection drills that show how the incremental pipeline recovers from outages and crashes."""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from copy import copy
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewmill.plans.refresh import refresh_increment
from viewmill.sources.lake import Lake
from viewmill.sources.progress import Markers


class _SimulatedCrash(Exception):
    """Raised to abort a run deliberately."""


@dataclass(frozen=True)
class _CrashingMarkers(Markers):
    stop_at: str

    def save(self, job: str, timestamp: datetime) -> None:
        if job == self.stop_at:
            raise _SimulatedCrash
        super().save(job, timestamp)


def refresh_with_crash_before_marker(lake: Lake, now: datetime, job: str) -> None:
    """Run the incremental refresh with a worst-case crash: after `job` writes, but before it saves its marker."""
    crashing_lake = copy(lake)
    crashing_lake.markers = _CrashingMarkers(lake.markers.folder, stop_at=job)
    with suppress(_SimulatedCrash):
        refresh_increment(crashing_lake, now)


def simulate_line_arrivals(
    lake: Lake, lines: DataFrame, run_times: Iterable[datetime]
) -> Iterator[datetime]:
    """Yield each run time in order, after writing to bronze only the lines that had landed by then."""
    for run_time in sorted(run_times):
        lake.bronze.land_lines(
            lines.filter(col("landed_at") <= run_time),
            delivery=f"{run_time:%Y%m%dT%H%M%S}",
        )
        lines = lines.filter(col("landed_at") > run_time)
        yield run_time
