"""Ranges of ``yyyyMMdd`` day partitions."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

_DAY_FORMAT = "%Y%m%d"


def parse_day(day: str) -> date:
    """Parse a ``yyyyMMdd`` string into a date. Raise ``ValueError`` if it is invalid."""
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"Expected a day as yyyyMMdd, got {day!r}")
    return datetime.strptime(day, _DAY_FORMAT).date()


def shift_day(day: str, num_days: int) -> str:
    """Add ``num_days`` to ``day`` and return the result as ``yyyyMMdd``."""
    return (parse_day(day) + timedelta(days=num_days)).isoformat().replace("-", "")


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of days from ``start`` to ``end``."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if parse_day(self.start) > parse_day(self.end):
            raise ValueError(
                f"The range starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def ending(cls, end: str, num_days: int) -> Self:
        """Create a range of ``num_days`` days ending on ``end``."""
        return cls(shift_day(end, 1 - num_days), end)

    def __len__(self) -> int:
        return (parse_day(self.end) - parse_day(self.start)).days + 1

    def __contains__(self, day: str) -> bool:
        return self.start <= day <= self.end

    def days(self) -> list[str]:
        """Return every day in the range in ascending order."""
        return [shift_day(self.start, offset) for offset in range(len(self))]

    def months(self) -> list["DayRange"]:
        """Split the range at calendar month boundaries."""
        by_month = [
            list(days) for _, days in groupby(self.days(), key=lambda day: day[:6])
        ]
        return [DayRange(days[0], days[-1]) for days in by_month]

    def with_lookback(self, num_days: int) -> "DayRange":
        """Return a copy of the range that starts ``num_days`` earlier."""
        return DayRange(shift_day(self.start, -num_days), self.end)

    def covers(self, column: str = "dt") -> Column:
        """Build a predicate that tests if ``column`` is in the range. Allows partition pruning."""
        return col(column).between(self.start, self.end)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per day in the range, with a single date column ``day``."""
        day = date_add(lit(parse_day(self.start)), col("id").cast("int"))
        return spark.range(0, len(self), numPartitions=1).select(day.alias("day"))


# Default date range for jobs and reports.
REPORTING_PERIOD = DayRange("20240101", "20240331")
