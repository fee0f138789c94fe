"""Sessionization and overlapping interval counts per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from mealdesk.functions.columns import ColumnOrName, as_column
from mealdesk.functions.times import tumbling_window_start
from mealdesk.operators.sequences import RunningAggregate, with_running_aggregates


def session_time_bucket(at: str, gap: timedelta) -> Column:
    """Return a time bucket no wider than ``gap``, so a key's events in it share a session.

    Grouping by key and bucket leaves at most one row per bucket, however many events the key has.
    ``with_session_start`` then merges the buckets into sessions.
    """
    return tumbling_window_start(at, gap).alias("cell")


def span_aggregates(start: str = "started_at", end: str = "ended_at") -> list[Column]:
    """Return aggregate expressions for a group's ``started_at`` and ``ended_at``."""
    return [F.min(start).alias("started_at"), F.max(end).alias("ended_at")]


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize each key's spans and add a ``session_start`` column.

    Each span has ``started_at`` and ``ended_at``, aggregated from one or more consecutive time
    buckets. A session ends when the next span starts strictly more than ``gap`` later.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_time = col("started_at") - F.max("ended_at").over(preceding_window)
    new_session_start = when(idle_time <= gap, None).otherwise(col("started_at"))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = spans.withColumn("session_start", new_session_start)
    return marked.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def count_open_intervals(
    intervals: DataFrame, keys: Sequence[str], start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Count each key's concurrent intervals at every interval boundary.

    Intervals are half-open, ``[start, end)``, and ``end`` must not precede ``start``. The result
    has one row per key and timestamp ``at``: ``opened`` and ``closed`` count the intervals that
    start and end at that time, and ``open`` counts those active from that time on.
    """

    def make_boundary(at: ColumnOrName, is_start: bool) -> Column:
        return struct(as_column(at).alias("at"), lit(is_start).alias("opens"))

    changes = (
        intervals.select(
            *keys, inline(array(make_boundary(start, True), make_boundary(end, False)))
        )
        .groupBy(*keys, "at")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    net_change = RunningAggregate(F.sum, col("opened") - col("closed"))
    return with_running_aggregates(changes, keys, "at", {"open": net_change})


def earliest_peak() -> Column:
    """Aggregate ``count_open_intervals`` output to the earliest time of peak concurrency."""
    return F.min(struct((-col("open")).alias("fewer"), "at"))["at"]
