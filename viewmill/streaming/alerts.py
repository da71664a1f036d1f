"""Streaming alerts for new devices, customer inactivity and win-backs."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    datediff,
    first,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
)
from pyspark.sql.types import ArrayType

from viewmill.functions.clock import HOUR, as_utc, slot_number, to_micros, utc_date
from viewmill.functions.conditions import has_device
from viewmill.functions.segments import AT_RISK_DAYS, LAPSED_SEGMENTS, LOST_DAYS
from viewmill.operators.cleaning import parse_live_events
from viewmill.operators.joins import approx_semi_join, salted_lookup, unseen
from viewmill.operators.passes import cached
from viewmill.operators.rfm import CUSTOMER_KEY
from viewmill.operators.running import with_preceding_aggregates
from viewmill.schemas import BIGINT, CUSTOMER, DATE, INT, TEXT, TIMESTAMP, record
from viewmill.sources.files import Folder
from viewmill.sources.tables import VersionedTable
from viewmill.sources.upserts import UpsertTable
from viewmill.streaming.job import StreamJob

_DEVICE_FIRST_SEEN_SCHEMA = record(
    contract=TEXT, mac=TEXT, seen_at=TIMESTAMP, known_devices=BIGINT
)
_ACTIVE_DAYS_SCHEMA = record(
    contract=TEXT, days=ArrayType(DATE), earlier_days=ArrayType(DATE)
)
_INACTIVITY_ALERT_SCHEMA = record(
    contract=TEXT, last_active=DATE, silent_days=INT, alert_day=DATE, returned_on=DATE
)
_LAPSED_CUSTOMER_SCHEMA = record(CUSTOMER, rfm_segment=TEXT, last_seen=TIMESTAMP)
_CUSTOMER_EVENT_SCHEMA = record(CUSTOMER, event_id=TEXT)
_WIN_BACK_SCHEMA = record(
    _LAPSED_CUSTOMER_SCHEMA, returned_at=TIMESTAMP, days_away=INT, events=BIGINT
)


class NewDeviceAlerts(StreamJob):
    """Appends an alert when a contract with known devices uses a new one. Rows must arrive in ingestion order."""

    reads_silver = True

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.devices = UpsertTable(folder / "devices", _DEVICE_FIRST_SEEN_SCHEMA)
        self.alerts = VersionedTable(folder / "alerts", _DEVICE_FIRST_SEEN_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter(has_device()).select("contract", "mac", "ingested_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy("contract", "mac").agg(F.min("ingested_at").alias("seen_at"))
        ) as devices_df:
            known_df = self.devices.read(batch_id, devices_df.select("contract", "mac"))
            by_device = devices_df.unionByName(
                known_df, allowMissingColumns=True
            ).groupBy("contract", "mac")
            first_seen_df = by_device.agg(
                F.min("seen_at").alias("seen_at"),
                (count("known_devices") == 0).alias("new"),
            )
            with cached(first_seen_df.filter("new")) as new_df:
                existing_df = self.devices.read(batch_id, new_df.select("contract"))
                self.devices.upsert(batch_id, _with_known_devices(new_df, existing_df))
        inserted_df = self.devices.changes.read(batch_id)
        self.alerts.publish(inserted_df.filter(col("known_devices") > 0), batch_id)

    def result(self, today: date) -> DataFrame:
        return self.alerts.read_versions().drop("version")


def _with_known_devices(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add to each new device the count of devices its contract used before it, in this or earlier batches."""
    min_timestamp = timestamp_micros(lit(to_micros(datetime.min)))
    first_seen_df = new_df.select("contract", "seen_at").union(
        existing_df.select("contract", min_timestamp)
    )
    counts_df = first_seen_df.groupBy("contract", "seen_at").count()
    hour = slot_number("seen_at", HOUR)
    cumulative_df = with_preceding_aggregates(
        counts_df, ["contract"], "seen_at", hour, known_devices=(F.sum, "count")
    )
    return salted_lookup(
        new_df,
        cumulative_df.fillna({"known_devices": 0}),
        ["contract", "seen_at"],
        "mac",
    )


class InactivityAlerts(StreamJob):
    """Raises an alert for every inactivity period that reaches the At Risk or Lost threshold.

    Only activity from `first_day` through the optional `last_day` counts. Without `last_day`, rows whose event
    time is after their ingestion time are ignored, so that clock skew can't close an alert.

    An alert is stored as soon as the inactivity period starts and becomes visible on its `alert_day`, so
    contracts that send no more events need no timer or further batch. Any event that interrupts the period,
    even a late-arriving one, retracts or closes the alert.
    """

    reads_silver = True

    def __init__(
        self, folder: Folder, first_day: date, last_day: date = date.max
    ) -> None:
        super().__init__(folder)
        self.first_day = first_day
        self.last_day = last_day
        self.calendars = UpsertTable(
            folder / "calendars", _ACTIVE_DAYS_SCHEMA, ["contract"]
        )
        self.alerts = UpsertTable(
            folder / "alerts",
            _INACTIVITY_ALERT_SCHEMA,
            ["contract", "last_active", "silent_days"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        if self.last_day == date.max:
            source = source.filter(col("event_time") <= col("ingested_at"))
        activity_df = source.select("contract", utc_date("event_time").alias("day"))
        return activity_df.filter(col("day").between(self.first_day, self.last_day))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as activity_df:
            state_df = self.calendars.read(batch_id, activity_df.select("contract"))
            self.calendars.upsert(batch_id, _merge_active_days(state_df, activity_df))

        def get_keys(alerts_column: str) -> Column:
            return transform(
                alerts_column,
                lambda alert: alert.dropFields("alert_day", "returned_on"),
            )

        alert_columns = {
            "before": _build_inactivity_alerts("earlier_days"),
            "after": _build_inactivity_alerts("days"),
        }
        changes_df = self.calendars.changes.read(batch_id).withColumns(alert_columns)
        updates_df = changes_df.select(
            "contract", inline(array_except("after", "before"))
        )
        retracted_df = changes_df.select(
            "contract", inline(array_except(get_keys("before"), get_keys("after")))
        )
        self.alerts.upsert(batch_id, updates_df, deleted=retracted_df)

    def result(self, today: date) -> DataFrame:
        """Return the alerts due on or before `today`; closed alerts have `returned_on` set."""
        return self.alerts.read().filter(col("alert_day") <= today)


def _merge_active_days(state_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Return the sorted active `days` and their previous value, `earlier_days`, for contracts with a new active day."""
    previous_days = coalesce(first("days", ignorenulls=True), array())
    merged_days = sort_array(array_union(previous_days, collect_set("day")))
    return (
        activity_df.unionByName(state_df, allowMissingColumns=True)
        .groupBy("contract")
        .agg(merged_days.alias("days"), previous_days.alias("earlier_days"))
        .filter(size("days") > size("earlier_days"))
    )


def _build_inactivity_alerts(days_column: str) -> Column:
    """Build an array of alerts, including future-dated ones, from a sorted array of active days."""

    def build_candidate_alerts(threshold_days: int) -> Column:
        return transform(
            days_column,
            lambda day, index: struct(
                day.alias("last_active"),
                lit(threshold_days).alias("silent_days"),
                date_add(day, threshold_days).alias("alert_day"),
                get(days_column, index + 1).alias("returned_on"),
            ),
        )

    candidates = concat(
        build_candidate_alerts(AT_RISK_DAYS), build_candidate_alerts(LOST_DAYS)
    )
    return F.filter(
        candidates,
        lambda alert: alert.returned_on.isNull()
        | (alert.returned_on > alert.alert_day),
    )


class WinBacks(StreamJob):
    """Tracks customers segmented as At Risk or Lost in `gold` who resume viewing at or after `since`.

    This cohort is snapshotted on the job's first run, so later gold versions don't change it.
    """

    def __init__(self, folder: Folder, gold: DataFrame, since: datetime) -> None:
        super().__init__(folder)
        self.gold = gold
        self.since = as_utc(since)
        self.lapsed = VersionedTable(folder / "lapsed", _LAPSED_CUSTOMER_SCHEMA)
        self.events = UpsertTable(folder / "events", _CUSTOMER_EVENT_SCHEMA)
        self.returns = UpsertTable(folder / "returns", _WIN_BACK_SCHEMA, CUSTOMER_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        self.lapsed.publish(
            self.gold.filter(col("rfm_segment").isin(*LAPSED_SEGMENTS)), version=1
        )
        recent_events_df = parse_live_events(source).filter(
            col("event_time") >= self.since
        )
        return recent_events_df.select(
            *_CUSTOMER_EVENT_SCHEMA.names, col("event_time").alias("returned_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            approx_semi_join(self.lapsed.read(), batch.select(*CUSTOMER_KEY))
        ) as lapsed_df:
            self._record(
                approx_semi_join(batch, lapsed_df.select(*CUSTOMER_KEY)),
                lapsed_df,
                batch_id,
            )

    def _record(
        self, events_df: DataFrame, lapsed_df: DataFrame, batch_id: int
    ) -> None:
        """Upsert lapsed customers' win-backs. Only new event IDs are counted, but any event may lower `returned_at`.

        Uses a union and aggregation instead of a join, so events for skewed keys are combined before the shuffle.
        """
        event_ids_df = events_df.select(_CUSTOMER_EVENT_SCHEMA.names)
        self.events.upsert(batch_id, unseen(event_ids_df, self.events.read(batch_id)))
        new_events_df = self.events.changes.read(batch_id).select(
            *CUSTOMER_KEY, lit(1).alias("events")
        )
        win_backs_df = (
            self.returns.read(batch_id, lapsed_df.select(*CUSTOMER_KEY))
            .unionByName(lapsed_df, allowMissingColumns=True)
            .unionByName(
                events_df.withColumn("touched", lit(True)), allowMissingColumns=True
            )
            .unionByName(new_events_df, allowMissingColumns=True)
            .groupBy(*CUSTOMER_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("rfm_segment", "last_seen", "returned_at")
                ),
                F.sum("events").alias("events"),
                bool_or("touched").alias("touched"),
            )
            .filter(col("touched") & (col("returned_at") > col("last_seen")))
        )
        days_away = datediff(utc_date("returned_at"), utc_date("last_seen"))
        self.returns.upsert(batch_id, win_backs_df.withColumn("days_away", days_away))

    def result(self, today: date) -> DataFrame:
        return self.returns.read()
