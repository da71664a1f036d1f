"""Silver to gold: full and incremental builds, plus snapshots and diffs of the published versions."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, unix_micros, when

from viewmill.functions.clock import Period, as_utc, from_micros
from viewmill.operators import rfm
from viewmill.operators.joins import (
    semi_join,
    join_null_safe,
    anti_join,
    approx_semi_join,
)
from viewmill.operators.passes import ObservedMetrics
from viewmill.operators.rfm import CUSTOMER_KEY
from viewmill.plans.silver import WINDOW_DAYS
from viewmill.schemas import MEASURES
from viewmill.sources.lake import Lake
from viewmill.sources.progress import SILVER_TO_GOLD
from viewmill.sources.workspace import materialize

# Columns tracked by downstream systems, mapped to their names in the change feed.
_TRACKED_COLUMNS = {
    "frequency": "frequency",
    "total_duration_sec": "duration_sec",
    "rfm_segment": "segment",
}


@dataclass(frozen=True)
class GoldBuild:
    """Result of a gold build: the silver input row count and the published version."""

    silver_rows: int
    version: int


def publish_gold(
    lake: Lake, events: DataFrame, today: date, loaded_until: datetime | None = None
) -> GoldBuild:
    """Build gold from silver `events` and publish it as a new version.

    Pass `loaded_until` only if `events` is all of silver up to that ingestion time. Upserts resume from there.
    """
    observed = ObservedMetrics(
        rfm.build_gold(events, today), silver_rows=col("frequency")
    )
    version = lake.gold.publish(
        observed.rows,
        notes=_notes(today, loaded_until and lake.silver.revision, loaded_until),
    )
    return GoldBuild(**observed.counts(), version=version)


def build_window(lake: Lake, today: date, days: int = WINDOW_DAYS) -> GoldBuild:
    """Rebuild gold from the last `days` days. Future-dated rows are included; rows with a null date are not."""
    report = publish_gold(
        lake, lake.silver.read_since(Period.ending(today, days).first), today
    )
    lake.runs.record("gold_window", report)
    return report


def rebuild_if_new(lake: Lake, now: datetime) -> GoldBuild | None:
    """If silver has an event after the marker, rebuild gold from the full history and advance the marker.

    The check skips partitions dated before the marker. If there are no new events, nothing is written.
    """
    now = as_utc(now)
    marker = lake.markers.load(SILVER_TO_GOLD, now)
    recent_events = lake.silver.read(lambda day: day is None or day >= marker.date())
    new_events = recent_events.filter(col("event_time") > marker)
    next_marker_micros = new_events.agg(
        F.max(unix_micros(least("event_time", lit(now))))
    ).first()[0]
    if next_marker_micros is None:
        return None
    report = publish_gold(lake, lake.silver.read(), now.date())
    lake.markers.save(SILVER_TO_GOLD, from_micros(next_marker_micros))
    lake.runs.record(SILVER_TO_GOLD, report)
    return report


def upsert_changed_customers(lake: Lake, today: date) -> DataFrame:
    """Recompute only the customers with rows ingested since the last upsert, and merge them into gold.

    Using ingestion time catches late-arriving events that an event-time marker would miss. Affected customers
    are recomputed from their full history, so the upsert is idempotent. Falls back to a full rebuild if the
    latest gold isn't known to cover all of silver, or if silver rows have since been deleted or updated.
    Returns the affected customers with their `change`: 'inserted' or 'updated'.
    """
    revision = lake.silver.revision
    silver = lake.silver.read()
    existing_measures = lake.gold.read_versions(lake.gold.versions()[-1:]).select(
        MEASURES.names
    )
    watermark = _get_gold_load_watermark(lake)

    if watermark is None:
        metadata = _notes(today, revision, _get_last_load_time(silver))
        version = lake.gold.publish(rfm.build_gold(silver, today), notes=metadata)
        affected_keys = lake.gold.read(version).select(*CUSTOMER_KEY)
    else:
        new_events = silver.filter(col("ingested_at") > watermark)
        latest_loads = materialize(
            new_events.groupBy(*CUSTOMER_KEY).agg(
                F.max("ingested_at").alias("ingested_at")
            )
        )
        affected_keys = latest_loads.select(*CUSTOMER_KEY)
        # Prefilter with a Bloom filter. To avoid skew, the exact join runs after aggregating to one row per customer.
        recomputed = semi_join(
            rfm.aggregate_measures(
                rfm.events_to_activity(approx_semi_join(silver, affected_keys))
            ),
            affected_keys,
        )
        merged = anti_join(existing_measures, affected_keys).unionByName(recomputed)
        lake.gold.publish(
            rfm.to_gold_snapshot(merged, today),
            notes=_notes(
                today, revision, _get_last_load_time(latest_loads) or watermark
            ),
        )

    existing_customers = existing_measures.select(
        *CUSTOMER_KEY, lit("updated").alias("change")
    )
    return join_null_safe(
        affected_keys, existing_customers, CUSTOMER_KEY, "left"
    ).fillna({"change": "inserted"})


def _get_last_load_time(df: DataFrame) -> datetime | None:
    return from_micros(df.agg(F.max(unix_micros("ingested_at"))).first()[0])


def _notes(
    today: date, silver_revision: str | None, loaded_until: datetime | None
) -> dict[str, str]:
    """Build version metadata: the as-of date, plus the silver revision and watermark if `loaded_until` is set."""
    coverage = (
        {"silver_revision": silver_revision, "loaded_until": loaded_until.isoformat()}
        if loaded_until
        else {}
    )
    return {"today": today.isoformat(), **coverage}


def _get_gold_load_watermark(lake: Lake) -> datetime | None:
    """Return the ingestion time up to which the latest gold exactly reflects silver, or None if there is none."""
    metadata = lake.gold.notes(lake.gold.latest()) if lake.gold.versions() else {}
    if "loaded_until" not in metadata or not lake.silver.only_grew_since(
        metadata["silver_revision"]
    ):
        return None
    return as_utc(datetime.fromisoformat(metadata["loaded_until"]))


def gold_as_of(lake: Lake, today: date) -> DataFrame:
    """Recompute recency and segments as of `today` without reading silver. `old_segment` is the stored segment."""
    current_gold = lake.gold.read().withColumn("old_segment", col("rfm_segment"))
    return rfm.to_gold_snapshot(current_gold, today, keep=["old_segment"])


def get_latest_changes(lake: Lake) -> DataFrame:
    """Diff the latest gold version against the previous one. For the first version, every customer is 'added'."""
    return diff_gold(
        lake.gold.read_versions(lake.gold.versions()[-2:-1]), lake.gold.read()
    )


def diff_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers 'added', 'removed' or 'changed' (frequency, watch time or segment) between snapshots."""

    def select_tracked_columns(gold: DataFrame, side: str) -> DataFrame:
        return gold.select(*CUSTOMER_KEY, struct(*_TRACKED_COLUMNS).alias(side))

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    value_columns = [
        col(side)[column].alias(f"{side}_{name}")
        for column, name in _TRACKED_COLUMNS.items()
        for side in ("old", "new")
    ]
    joined = join_null_safe(
        select_tracked_columns(old, "old"),
        select_tracked_columns(new, "new"),
        CUSTOMER_KEY,
        "full",
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *CUSTOMER_KEY, change_type.alias("change"), *value_columns
    )
