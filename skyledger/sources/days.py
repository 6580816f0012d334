"""Date sets used to scope table reads and writes to the relevant partitions."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Days:
    """A set of dates stored as inclusive ranges. An empty set is falsy."""

    ranges: tuple[tuple[date, date], ...] = ()

    @classmethod
    def between(cls, first: date = date.min, last: date = date.max) -> "Days":
        """Create a single inclusive range. An omitted bound leaves that end unbounded."""
        return cls(((first, last),))

    @classmethod
    def of(cls, days: Iterable[date]) -> "Days":
        """Create a set containing exactly the given dates."""
        return cls._merged((day, day) for day in days)

    @classmethod
    def of_period(cls, period: str) -> "Days":
        """Return the dates in a period such as ``2025``, ``2025-03`` or ``2025-03-12``."""
        parts = list(map(int, period.split("-")))
        year, month = [*parts, 12][:2]
        return cls.between(
            date(*[*parts, 1, 1][:3]),
            date(year, month, *parts[2:] or monthrange(year, month)[1:]),
        )

    @classmethod
    def found_in(cls, df: DataFrame, date_col: Column) -> "Days":
        """Collect the distinct non-null dates in ``df``. The result is bounded by the date range, not the row count."""
        return cls.of(
            row[0]
            for row in df.select(date_col.alias("day")).dropna().distinct().collect()
        )

    @property
    def first(self) -> date:
        """The earliest date in the set."""
        return self.ranges[0][0]

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def __or__(self, other: "Days") -> "Days":
        return self._merged([*self.ranges, *other.ranges])

    def with_neighbours(self) -> "Days":
        """Return a copy with each range extended by one day in both directions."""
        return self._merged(
            (_add_days(first, -1), _add_days(last, 1)) for first, last in self.ranges
        )

    def overlaps(self, period: str) -> bool:
        """Check for overlap with a period such as ``2025``, ``2025-03`` or ``2025-03-12``; ``""`` means all time."""
        width = len(period)
        return any(
            first.isoformat()[:width] <= period <= last.isoformat()[:width]
            for first, last in self.ranges
        )

    def contains(self, column: str) -> Column:
        """Build a filter on a date column that supports Parquet predicate pushdown."""
        single_days = [
            f"DATE '{first}'" for first, last in self.ranges if first == last
        ]
        terms = [
            f"`{column}` BETWEEN DATE '{first}' AND DATE '{last}'"
            for first, last in self.ranges
            if first < last
        ]
        terms += [f"`{column}` IN ({', '.join(single_days)})"] if single_days else []
        return expr(" OR ".join(terms) or "false")

    @classmethod
    def _merged(cls, ranges: Iterable[tuple[date, date]]) -> "Days":
        merged: list[tuple[date, date]] = []
        for first, last in sorted(ranges):
            if merged and (first - merged[-1][1]).days <= 1:
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        return cls(tuple(merged))


def _add_days(day: date, days: int) -> date:
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))
