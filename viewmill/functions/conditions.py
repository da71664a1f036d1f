"""Shared filter predicates for typed events."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim

from viewmill.functions.clock import Period

# Values a device reports when its MAC address is unknown.
PLACEHOLDER_MACS = ("", "000000000000")


def is_valid() -> Column:
    """Check that the event has a positive duration and a non-blank contract. Never null."""
    return has_contract() & has_duration()


def has_contract() -> Column:
    """Check that the contract contains a non-space character. Never null."""
    return coalesce(trim("contract") != "", lit(False))


def has_duration() -> Column:
    """Check that the duration is positive. Never null."""
    return coalesce(col("total_duration_sec") > 0, lit(False))


def has_device() -> Column:
    """Check that the MAC address is neither null nor a placeholder."""
    return col("mac").isNotNull() & ~col("mac").isin(*PLACEHOLDER_MACS)


def is_in_period(period: Period) -> Column:
    """Check that the event started within `period`.

    Spark can't infer that `date_partition` is derived from `event_time`, so the predicate filters on both to
    enable partition pruning. Rows with a null partition date are filtered on `event_time` alone.
    """
    partition_date = col("date_partition")
    return period.holds("event_time") & (
        partition_date.isNull() | partition_date.between(period.first, period.last)
    )
