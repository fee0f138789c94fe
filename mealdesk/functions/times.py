"""Arithmetic on ``timestamp_ntz`` columns.

``timestamp_diff``, ``date_trunc`` and ``unix_micros`` depend on the session time zone and give
wrong results around DST transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_sub,
    dayofmonth,
    hour,
    lit,
    lpad,
    month,
    to_date,
    weekday,
    when,
    year,
)

from mealdesk.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000

_DAY_PATTERN = "yyyyMMdd"


def time_literal(at: datetime) -> Column:
    """Return ``at`` as a ``timestamp_ntz`` literal."""
    return lit(at.isoformat()).cast("timestamp_ntz")


def units_between(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of ``unit`` intervals from ``start`` to ``end``, truncated to an integer."""
    return call_function("div", as_column(end) - as_column(start), lit(unit))


def whole_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return units_between(start, end, timedelta(seconds=1))


def exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return units_between(start, end, MICROSECOND) / MICROS_PER_SECOND


def tumbling_window_start(at: str, width: timedelta) -> Column:
    """Return the start of the tumbling window containing ``at``. Spark allows one per projection.

    Rows with a null timestamp are kept and get null, whereas ``F.window`` alone would drop them.
    """
    window = F.window(
        coalesce(at, time_literal(EPOCH)), f"{width // MICROSECOND} microseconds"
    )
    return when(col(at).isNotNull(), window["start"])


def day_of(at: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(at).cast("date")


def midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a date."""
    return as_column(day).cast("timestamp_ntz")


def hour_start(at: ColumnOrName) -> Column:
    """Truncate ``at`` to the hour."""
    return midnight(day_of(at)) + hour(at) * lit(timedelta(hours=1))


def week_start(at: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    day = day_of(at)
    return date_sub(day, weekday(day))


def to_dt(at: ColumnOrName) -> Column:
    """Format a timestamp or date as a ``yyyyMMdd`` partition value."""
    day = day_of(at)
    date_int = year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    return lpad(date_int.cast("string"), len(_DAY_PATTERN), "0")


def from_dt(dt: ColumnOrName = "dt") -> Column:
    """Parse a ``yyyyMMdd`` partition value into a date."""
    return to_date(dt, _DAY_PATTERN)
