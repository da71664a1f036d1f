"""UTC time, as Python values and as columns.

Days and hours are computed from epoch microseconds, so results are the same in every session time zone.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

# Lengths of time in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A time without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    """The instant at which a UTC day begins."""
    return datetime.combine(day, time(), UTC)


def to_micros(moment: datetime) -> int:
    """Microseconds since the epoch."""
    return (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """The UTC instant of a count of microseconds since the epoch; None stays None."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class Period:
    """A run of whole UTC days, both ends included."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period needs at least one day, got {self.first} to {self.last}"
            )

    @classmethod
    def ending(cls, last: date, days: int) -> Self:
        """The `days` days up to and including `last`."""
        return cls(last - timedelta(days=days - 1), last)

    @property
    def start(self) -> datetime:
        """The period's first instant."""
        return midnight(self.first)

    @property
    def end(self) -> datetime:
        """The first instant after the period."""
        return midnight(self.last + timedelta(days=1))

    @property
    def days(self) -> int:
        """How many days the period has."""
        return (self.last - self.first).days + 1

    def holds(self, timestamp: str) -> Column:
        """Whether a timestamp column lies in the period."""
        return (col(timestamp) >= self.start) & (col(timestamp) < self.end)

    def each_day(self) -> Column:
        """A generator of one row for each of the period's dates."""
        return explode(sequence(lit(self.first), lit(self.last)))


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Exact integer division towards minus infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def slot_number(timestamp: Column | str, length: int) -> Column:
    """Which slot of `length` microseconds, counted from the epoch, holds a timestamp."""
    return floor_div(unix_micros(timestamp), length)


def slot_start(timestamp: Column | str, length: int) -> Column:
    """The start of the slot of `length` microseconds that holds a timestamp."""
    return timestamp_micros(slot_number(timestamp, length) * length)


def null_if_out_of_range(timestamp: str) -> Column:
    """A timestamp, or null if it lies outside the years 1 to 9999, where a day has no ISO name."""
    return when(
        unix_micros(timestamp).between(
            to_micros(datetime.min), to_micros(datetime.max)
        ),
        col(timestamp),
    )


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return date_from_unix_date(slot_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """The UTC hour of day of a timestamp, 0 to 23."""
    return pmod(slot_number(timestamp, HOUR), lit(24)).cast("int")


def start_of_week(day: Column | str) -> Column:
    """The Monday that starts a date's week."""
    return date_sub(day, weekday(day))
