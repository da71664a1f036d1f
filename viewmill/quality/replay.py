"""Repair quarantined lines whose event time or contract can be recovered, and load them into silver."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnull,
    least,
    regexp_replace,
    when,
)

from viewmill.functions.clock import null_if_out_of_range, utc_date
from viewmill.functions.conditions import has_contract, has_device
from viewmill.functions.parsing import parse_iso_timestamp
from viewmill.operators.cleaning import ExtraField, with_ingested_at, parse_lines
from viewmill.operators.dedup import earliest_first, one_per_event
from viewmill.operators.joins import approx_semi_join, lookup, unseen
from viewmill.plans.silver import EVENT_COLUMNS
from viewmill.quality.feed import Quarantine, rejection_reason
from viewmill.schemas import TIMESTAMP
from viewmill.sources.tables import DatePartitionedTable, collect_distinct_days
from viewmill.sources.workspace import Workspace

_DAY_FIRST_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z"


def replay_quarantine(
    quarantine: Quarantine,
    silver: DatePartitionedTable,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Repair the quarantined lines, append their new events to silver, and return each line's stored `outcome`.

    A line is 'unrepairable' if it still fails validation, and only such lines stay in quarantine. It is a 'duplicate'
    if its id is in silver, on an accepted line or on a repaired line that landed earlier. Otherwise it is 'loaded',
    and its row includes the appended event. The quarantine is updated last, so a failed replay can be retried.
    """
    with Workspace(silver.folder.spark) as workspace:
        quarantined = quarantine.faulty.read().withColumnRenamed(
            "date_partition", "upload_day"
        )
        parsed = workspace.save(_parse_with_repaired_time(quarantined))
        lines = workspace.save(
            _with_repaired_contract(parsed, silver.read(), workspace).withColumn(
                "fault", rejection_reason()
            )
        )
        is_repaired = col("fault").isNull()

        repaired = lines.filter(is_repaired).select(
            "line_id", "landed_at", *EVENT_COLUMNS
        )
        arrival_order = [
            earliest_first("landed_at"),
            bitwise_not("line_id").alias("smallest_line_id"),
        ]
        deduplicated = workspace.save(one_per_event(repaired, arrival_order))
        existing_ids = (
            silver.read()
            .select("event_id")
            .union(quarantine.accepted.read().select("event_id"))
        )
        new_events = unseen(deduplicated, existing_ids, ["event_id"])
        outcome = (
            when(~is_repaired, "unrepairable")
            .when(isnull("event_id"), "duplicate")
            .otherwise("loaded")
        )
        outcomes = lines.select("line_id", "reason", "fault").join(
            new_events, "line_id", "left"
        )
        stored = quarantine.replays.read(
            quarantine.replays.publish(outcomes.withColumn("outcome", outcome))
        )
        silver.append(
            with_ingested_at(stored.filter(col("outcome") == "loaded"), ingested_at)
        )

        by_upload_day = lines.withColumn("date_partition", col("upload_day"))
        if days := collect_distinct_days(by_upload_day.filter(is_repaired)):
            quarantine.faulty.replace_days(
                by_upload_day.filter(~is_repaired & col("date_partition").isin(*days)),
                days,
            )
    return stored


def _parse_day_first_timestamp(text: Column) -> Column:
    """Parse text in the exact format DD/MM/YYYY HH:MM as a UTC timestamp."""
    return when(
        text.rlike(_DAY_FIRST_PATTERN),
        parse_iso_timestamp(regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1T$4")),
    )


def _parse_with_repaired_time(lines: DataFrame) -> DataFrame:
    """Parse lines, also accepting day-first timestamps. Use `landed_at` if the event time is missing or after it."""
    parsed = parse_lines(
        lines,
        {"day_first": ExtraField("EventTime", TIMESTAMP, _parse_day_first_timestamp)},
    )
    event_time = least(
        coalesce("event_time", null_if_out_of_range("day_first")), "landed_at"
    )
    return (
        parsed.withColumn("event_time", event_time)
        .withColumn("date_partition", utc_date("event_time"))
        .drop("day_first")
    )


def _with_repaired_contract(
    lines: DataFrame, events: DataFrame, workspace: Workspace
) -> DataFrame:
    """Fill in a missing contract from the line's device, if that device has exactly one contract in `events`."""
    needs_contract = ~has_contract() & has_device()
    devices = lines.filter(needs_contract).select("mac").distinct()
    unique_contract = when(
        F.min("contract") == F.max("contract"), F.min("contract")
    ).alias("contract")
    candidates = approx_semi_join(
        events.select("mac", "contract"), devices
    ).unionByName(devices, allowMissingColumns=True)
    device_contracts = workspace.save(candidates.groupBy("mac").agg(unique_contract))
    imputed = lookup(
        lines.filter(needs_contract).drop("contract"),
        device_contracts,
        ["mac"],
        "line_id",
    )
    return lines.filter(~needs_contract).unionByName(imputed)
