"""Rule-based customer segmentation by frequency and recency."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, when

from viewmill.functions.clock import utc_date

AT_RISK = "At Risk"
LOST = "Lost"
LAPSED_SEGMENTS = (AT_RISK, LOST)

# Minimum days of inactivity for the At Risk and Lost segments.
AT_RISK_DAYS = 14
LOST_DAYS = 31


@dataclass(frozen=True)
class SegmentRule:
    """A segment name with its inclusive frequency and recency bounds."""

    segment: str
    min_frequency: int = 0
    min_recency: int | None = None
    max_recency: int | None = None

    def matches(self, frequency: Column, recency: Column) -> Column:
        """Check whether a customer falls within the rule's bounds."""
        condition = frequency >= self.min_frequency
        if self.min_recency is not None:
            condition &= recency >= self.min_recency
        if self.max_recency is not None:
            condition &= recency <= self.max_recency
        return condition


@dataclass(frozen=True)
class Segmentation:
    """Segment rules in priority order, with a fallback segment for unmatched customers."""

    rules: tuple[SegmentRule, ...]
    fallback: str

    def segment(self, frequency: Column, recency: Column) -> Column:
        """Return the segment of the first matching rule. A null recency never satisfies a recency bound."""
        matches = (
            when(rule.matches(frequency, recency), rule.segment) for rule in self.rules
        )
        return coalesce(*matches, lit(self.fallback))

    @property
    def names(self) -> list[str]:
        """All segment names, in priority order."""
        return list(
            dict.fromkeys([*(rule.segment for rule in self.rules), self.fallback])
        )

    @property
    def recency_steps(self) -> list[int]:
        """The recency breakpoints at which an inactive customer's segment can change, plus zero."""
        entry_days = {
            rule.min_recency for rule in self.rules if rule.min_recency is not None
        }
        exit_days = {
            rule.max_recency + 1 for rule in self.rules if rule.max_recency is not None
        }
        return sorted({0} | entry_days | exit_days)

    @property
    def frequency_ceiling(self) -> int:
        """The highest frequency threshold, above which frequency no longer affects the segment."""
        return max(rule.min_frequency for rule in self.rules)


# Business-defined segments. Frequency is the number of viewing events; recency is days since the last one.
RFM = Segmentation(
    rules=(
        SegmentRule("Champions", min_frequency=20, max_recency=3),
        SegmentRule("Loyal", min_frequency=10, max_recency=7),
        SegmentRule("New User", max_recency=3),
        SegmentRule("Potential", min_frequency=5, max_recency=14),
        SegmentRule(AT_RISK, min_recency=AT_RISK_DAYS, max_recency=LOST_DAYS - 1),
        SegmentRule(LOST, min_recency=LOST_DAYS),
    ),
    fallback="Casual",
)


def recency_days(last_seen: Column | str, today: date) -> Column:
    """Return calendar days from the UTC date of `last_seen` to `today`. Can be negative due to device clock skew."""
    return datediff(lit(today), utc_date(last_seen))
