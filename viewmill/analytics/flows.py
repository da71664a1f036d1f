"""Path analysis for viewing sessions: entry apps, app-to-app transitions and exit apps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, inline, lag, lead, lit, struct

from viewmill.analytics.playback import SESSION_GAP
from viewmill.functions.clock import floor_div
from viewmill.operators import intervals
from viewmill.operators.dedup import drop_reloaded_duplicates

_DEVICE_KEYS = ("contract", "mac")
_TRANSITION_KEYS = ("kind", "from_app", "to_app")


def session_app_flows(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute `moves`, `customers` and `share` per transition `kind` ('entry', 'next' or 'exit') and app pair.

    Sessions match `viewing_sessions`, with viewings ordered by time, duration and app. An entry's share is relative
    to all entries; other shares are relative to all transitions from the same app. Null counts as a distinct app.

    Viewings that start in the same time slot of length `gap` share a session, so each slot is sorted independently.
    The per-device window only links slot boundaries and processes one row per slot.
    """
    slots = _order_viewings_in_slots(events, gap)
    intra_slot = _explode_transitions(
        slots,
        _transition_struct("next", "app_name", "app_name", col("viewings") - 1),
        _transition_struct("next", "app_name", "next_app", ~col("ends_slot")),
    )
    inter_slot = _transitions_between_slots(slots.filter("ends_slot"), gap)
    per_contract = (
        intra_slot.unionByName(inter_slot)
        .groupBy(*_TRANSITION_KEYS, "contract")
        .agg(F.sum("moves").alias("moves"))
    )
    totals = per_contract.groupBy(*_TRANSITION_KEYS).agg(
        F.sum("moves").alias("moves"), F.count("contract").alias("customers")
    )
    source_window = Window.partitionBy(col("kind") == "entry", "from_app")
    return totals.withColumn("share", col("moves") / F.sum("moves").over(source_window))


def _order_viewings_in_slots(events: DataFrame, gap: int) -> DataFrame:
    """Count `viewings` with identical sort keys, adding the next app and running aggregates within each slot."""
    viewing_counts = (
        intervals.to_playback_intervals(drop_reloaded_duplicates(events))
        .groupBy(*_DEVICE_KEYS, "start", "end", "app_name")
        .agg(F.count("*").alias("viewings"))
        .withColumn("slot", floor_div(col("start"), gap))
    )
    slot_window = Window.partitionBy(*_DEVICE_KEYS, "slot").orderBy(
        "start", "end", "app_name"
    )
    cumulative_window = slot_window.rowsBetween(Window.unboundedPreceding, 0)
    return viewing_counts.withColumns(
        {
            "next_app": lead("app_name").over(slot_window),
            "ends_slot": lead("start").over(slot_window).isNull(),
            "first_app": first("app_name").over(cumulative_window),
            "first_start": first("start").over(cumulative_window),
            "last_end": F.max("end").over(cumulative_window),
        }
    )


def _transitions_between_slots(slot_ends: DataFrame, gap: int) -> DataFrame:
    """Derive the transitions into and out of each slot from its last viewing."""
    device_window = Window.partitionBy(*_DEVICE_KEYS).orderBy("first_start")
    running_max_end = F.max("last_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    session_continues = (
        lead("first_start").over(device_window) - running_max_end <= gap
    ).eqNullSafe(True)
    linked_slots = slot_ends.withColumns(
        {
            "goes_on": session_continues,
            "next_app": lead("first_app").over(device_window),
        }
    )
    return _explode_transitions(
        linked_slots.withColumn(
            "opens", ~lag("goes_on", default=False).over(device_window)
        ),
        _transition_struct("entry", None, "first_app", col("opens")),
        _transition_struct("next", "app_name", "next_app", col("goes_on")),
        _transition_struct("exit", "app_name", None, ~col("goes_on")),
    )


def _transition_struct(
    kind: str, from_app: str | None, to_app: str | None, count: Column
) -> Column:
    source, target = (
        col(name) if name else lit(None).cast("string") for name in (from_app, to_app)
    )
    return struct(
        lit(kind).alias("kind"),
        source.alias("from_app"),
        target.alias("to_app"),
        count.cast("long").alias("moves"),
    )


def _explode_transitions(df: DataFrame, *transitions: Column) -> DataFrame:
    return df.select("contract", inline(array(*transitions))).filter(col("moves") > 0)
