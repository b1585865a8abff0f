"""The reporting calendar, used as the date spine for cumulative feeds."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    @classmethod
    def month_of(cls, day: date) -> "Calendar":
        """Return the full month containing ``day``."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def widened(self, days: int) -> "Calendar":
        """Extend both ends by ``days``, clamped to the supported date range."""
        first = self.first.toordinal() - days
        last = self.last.toordinal() + days
        return Calendar(
            *map(date.fromordinal, (max(first, 1), min(last, date.max.toordinal())))
        )

    def within(self, other: "Calendar") -> "Calendar":
        """Return the intersection of the two calendars, which must overlap."""
        return Calendar(max(self.first, other.first), min(self.last, other.last))

    def months(self) -> list[str]:
        """Return the first day of each month the calendar overlaps, as ISO date strings."""
        first, last = (12 * day.year + day.month - 1 for day in (self.first, self.last))
        return [
            str(date(month // 12, month % 12 + 1, 1))
            for month in range(first, last + 1)
        ]

    def covers(self, date_expr: str = "date") -> str:
        """Return a SQL predicate that checks whether ``date_expr`` is within the calendar."""
        return f"{date_expr} BETWEEN DATE'{self.first}' AND DATE'{self.last}'"


def group_into_date_ranges(days: Iterable[date], max_gap: int = 31) -> list[Calendar]:
    """Group dates into minimal ranges, splitting where they are over ``max_gap`` days apart."""
    ranges: list[Calendar] = []
    for day in sorted(days):
        extends_range = ranges and (day - ranges[-1].last).days <= max_gap
        ranges.append(Calendar(ranges.pop().first if extends_range else day, day))
    return ranges


def calendar_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build a date spine with one row per ``date`` in the calendar."""
    offsets = spark.range(0, len(calendar), numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE'{calendar.first}', int(id)) AS date")
