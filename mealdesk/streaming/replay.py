"""Backfill a new streaming job by replaying historical data."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from mealdesk.functions.columns import ColumnOrName, as_column
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.inbox import Inbox
from mealdesk.streaming.job import StreamJob


def replay(
    job: StreamJob,
    *history: DataFrame,
    period: DayRange = REPORTING_PERIOD,
    arrival_day: ColumnOrName = "dt",
) -> None:
    """Replay the unmodified input tables through ``job``, month by month in arrival order.

    Rows before or after ``period`` are included in its first or last month. The job stops after
    each month and resumes from its checkpoint.
    """
    for _ in replay_months(job, *history, period=period, arrival_day=arrival_day):
        pass


def replay_months(
    job: StreamJob, *history: DataFrame, period: DayRange, arrival_day: ColumnOrName
) -> Iterator[DayRange]:
    """Replay the input as in ``replay``, yielding each month after the job has processed it."""
    inboxes = [
        Inbox(job.spark, f"{job.folder}/inbox_{index}", df.schema)
        for index, df in enumerate(history)
    ]
    day = as_column(arrival_day)
    months = period.months()
    boundaries = ["00000000", *(month.start for month in months[1:]), "99999999"]
    for month, (start, end) in zip(months, pairwise(boundaries)):
        for inbox, df in zip(inboxes, history):
            inbox.deliver(df.filter((day >= start) & (day < end)))
        job.catch_up(*(inbox.stream() for inbox in inboxes))
        yield month
