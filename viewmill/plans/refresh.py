"""Scheduled pipelines that publish a new gold version. A failure in silver aborts the run before gold.

Deletion is the storage owner's responsibility, so a run only deletes through a caller-supplied `remove` callback.
Old gold versions are deleted last, once the catalog points to the new version.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from viewmill.functions.clock import as_utc
from viewmill.plans import backfill, gold, maintenance, silver
from viewmill.sources.files import Folder
from viewmill.sources.lake import Lake

RemoveFolderFn = Callable[[Folder], None]


def refresh_window(
    lake: Lake,
    today: date,
    days: int = silver.WINDOW_DAYS,
    remove: RemoveFolderFn | None = None,
) -> tuple[silver.SilverLoad, gold.GoldBuild]:
    """Rebuild silver and gold from the last `days` days of logs."""
    load = silver.load_window(lake, today, days)
    build = gold.build_window(lake, today, days)
    _drop_old_gold_versions(lake, remove)
    return load, build


def refresh_increment(
    lake: Lake, now: datetime, remove: RemoveFolderFn | None = None
) -> tuple[silver.SilverIncrement, gold.GoldBuild | None]:
    """Append new events to silver, then update all-history gold. Scheduled every five minutes."""
    increment = silver.load_increment(lake, now)
    build = gold.rebuild_if_new(lake, now)
    _drop_old_gold_versions(lake, remove)
    return increment, build


def refresh_sliding_window(
    lake: Lake,
    now: datetime,
    days: int = silver.WINDOW_DAYS,
    remove: RemoveFolderFn | None = None,
) -> tuple[silver.SilverIncrement, gold.GoldBuild]:
    """Append new events to silver, expire data outside the last `days` days and publish gold for that window."""
    today = as_utc(now).date()
    increment = silver.load_increment(lake, now)
    if remove:
        for folder in maintenance.list_expired_uploads(lake, today, days):
            remove(folder)
        maintenance.purge_expired(lake.silver, today, remove, days)
    build = gold.build_window(lake, today, days)
    _drop_old_gold_versions(lake, remove)
    return increment, build


def run_nightly_maintenance(
    lake: Lake,
    documents: DataFrame,
    today: date,
    remove: RemoveFolderFn,
    days: int = silver.WINDOW_DAYS,
) -> dict[str, int]:
    """Merge exported documents into silver, then compact and purge it. Return the gold version after each step.

    Every step is idempotent and gold tracks the silver state it was built from, so a failed run is safe to retry.
    """
    steps = {
        "merge": lambda: backfill.merge_backfill(lake.silver, documents),
        "compact": lambda: maintenance.compact(lake.silver),
        "purge": lambda: maintenance.purge_expired(lake.silver, today, remove, days),
    }
    versions = {}
    for name, step in steps.items():
        step()
        gold.upsert_changed_customers(lake, today)
        versions[name] = lake.gold.latest()
    return versions


def _drop_old_gold_versions(lake: Lake, remove: RemoveFolderFn | None) -> None:
    if remove:
        for folder in lake.gold.superseded(keep=1):
            remove(folder)
