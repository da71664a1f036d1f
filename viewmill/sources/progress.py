"""Job state persisted between runs: high-water marks and run reports."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from viewmill.functions.clock import as_utc
from viewmill.sources.files import Folder, empty_dataframe

log = logging.getLogger(__name__)

BRONZE_TO_SILVER = "bronze_to_silver"
SILVER_TO_GOLD = "silver_to_gold"

# A job's first run looks back two days; late events may lag the latest event by up to ten minutes.
FIRST_RUN_LOOKBACK = timedelta(days=2)
LATENESS_ALLOWANCE = timedelta(minutes=10)

_MARKER_FILE = "last_processed.txt"


@dataclass(frozen=True)
class Markers:
    """Per-job high-water marks, stored as ISO 8601 timestamps in text files that operators can inspect and reset."""

    folder: Folder

    def stored(self, job_name: str) -> datetime | None:
        """Return the job's high-water mark, or None if unset. Raise ValueError if it can't be parsed."""
        text = (self.folder / job_name).read_text(_MARKER_FILE)
        if text is None:
            return None
        try:
            return as_utc(datetime.fromisoformat(text.strip()))
        except ValueError as error:
            raise ValueError(
                f"the marker of {job_name} in {self.folder.path} is unreadable: {text!r}"
            ) from error

    def load(self, job_name: str, now: datetime) -> datetime:
        """Return the time to resume from: the high-water mark, or two days before `now` on the first run."""
        return self.stored(job_name) or as_utc(now) - FIRST_RUN_LOOKBACK

    def save(self, job_name: str, timestamp: datetime) -> None:
        """Save the job's high-water mark. Jobs call this last, so a failed run can simply be retried."""
        (self.folder / job_name).write_text(_MARKER_FILE, as_utc(timestamp).isoformat())


@dataclass(frozen=True)
class RunLog:
    """Reports of completed runs, stored as one JSON file per run in a folder per job."""

    folder: Folder

    def record(self, job_name: str, report: Any) -> None:
        """Log and persist a run report, which is a dataclass of counts and timestamps."""
        report_json = json.dumps(
            asdict(report), default=lambda timestamp: timestamp.isoformat()
        )
        log.info("%s: %s", job_name, report_json)
        (self.folder / job_name).write_text(f"{uuid4().hex}.json", report_json + "\n")

    def read(self, job_name: str, schema: StructType) -> DataFrame:
        """Read a job's reports, one row per run."""
        folder = self.folder / job_name
        if not folder.exists():
            return empty_dataframe(folder.spark, schema)
        return folder.spark.read.schema(schema).json(folder.path)
