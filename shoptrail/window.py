"""The range of calendar dates that a report covers."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, sequence


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the date window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> "DateWindow":
        """Create a window from two ISO 8601 date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def day_after(self) -> date:
        return self.end + timedelta(days=1)

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def calendar(self) -> Column:
        """Return an array column of every date in the window."""
        return sequence(lit(self.start), lit(self.end))

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.start, self.end)

    def contains_shard(self) -> Column:
        """Return a predicate that matches raw events whose `event_date` string is a date in the window.

        An IN list excludes invalid dates without parsing them, and allows pruning of shard directories and
        Parquet row groups.
        """
        date_literals = ", ".join(f"'{day:%Y%m%d}'" for day in self.days())
        return expr(f"event_date IN ({date_literals})")


DEFAULT_WINDOW = DateWindow(date(2020, 11, 1), date(2021, 1, 31))
