"""Alerts for orders that the restaurant doesn't accept or reject before the deadline."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, when

from mealdesk.functions.breaches import ACCEPT_SECONDS
from mealdesk.functions.columns import first_match
from mealdesk.functions.times import hour_start, time_literal, to_dt, whole_seconds
from mealdesk.operators.joins import union_all
from mealdesk.sources.day_table import collect_distinct_days
from mealdesk.sources.days import parse_day
from mealdesk.sources.files import SharedPath
from mealdesk.sources.schemas import BIGINT, TEXT, TIME, build_schema
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.job import StreamJob
from mealdesk.streaming.replay import replay

# Schema and event types of the milestone feed.
MILESTONES = build_schema(tab_id=BIGINT, kind=TEXT, happened_at=TIME)
CREATED = "created"
ACCEPTED = "accepted"
REJECTED = "rejected"

# One row per alerted or pending order; outcome is null until an alert is raised.
WATCHLIST = build_schema(
    tab_id=BIGINT, deadline=TIME, answered_at=TIME, outcome=TEXT, dt=TEXT
)

_ACCEPTANCE_TIMEOUT = timedelta(seconds=ACCEPT_SECONDS)

# A single event can advance the event-time clock by at most MAX_CLOCK_STEP. A larger jump requires
# a quorum: both a minimum number and a minimum fraction of the batch's orders.
MAX_CLOCK_STEP = timedelta(hours=2)
CLOCK_JUMP_MIN_ORDERS = 2
CLOCK_JUMP_MIN_SHARE = 0.05


def extract_milestone_events(orders: DataFrame) -> DataFrame:
    """Unpivot static or streaming orders into creation, acceptance and rejection events."""
    event_types = {
        "created_at": CREATED,
        "linked_at": ACCEPTED,
        "rejected_at": REJECTED,
    }
    time_columns = [
        col(column).alias(event_type) for column, event_type in event_types.items()
    ]
    return orders.unpivot("tab_id", time_columns, "kind", "happened_at").dropna()


def _advance_clock(clock: datetime, batch: DataFrame) -> datetime:
    """Advance the event-time clock. Jumps beyond ``MAX_CLOCK_STEP`` require a quorum of orders."""
    max_time = F.max("last_seen").cast("string")
    by_hour = batch.groupBy(hour_start("last_seen")).agg(max_time, count("*")).collect()
    hourly_stats = sorted(
        (datetime.fromisoformat(ts), num_orders) for _, ts, num_orders in by_hour
    )
    remaining_orders = sum(num_orders for _, num_orders in hourly_stats)
    quorum = max(CLOCK_JUMP_MIN_ORDERS, CLOCK_JUMP_MIN_SHARE * remaining_orders)
    for event_time, num_orders in hourly_stats:
        if remaining_orders >= quorum or event_time - clock <= MAX_CLOCK_STEP:
            clock = max(clock, event_time)
        remaining_orders -= num_orders
    return clock


def _find_overdue_orders(orders: DataFrame) -> DataFrame:
    """Build watchlist rows for late or unanswered orders, skipping those with no creation event."""
    answered_at = coalesce("accepted_at", "rejected_at")
    outcomes = [
        (col("accepted_at").isNotNull(), "accepted_late"),
        (col("rejected_at").isNotNull(), "rejected_late"),
    ]
    return orders.filter(coalesce(answered_at, "deadline") >= col("deadline")).select(
        "tab_id",
        "deadline",
        answered_at.alias("answered_at"),
        first_match(outcomes).alias("outcome"),
        to_dt("deadline").alias("dt"),
    )


class AcceptanceAlerts(StreamJob):
    """Maintains one current alert for each order that is answered late or not at all.

    The job's clock is the maximum event time seen, except that an outlier far in the future affects
    only its own order. An unanswered order triggers an alert as soon as the clock reaches its
    deadline, and the alert is retracted if an on-time acceptance arrives afterwards. The earliest
    event of each type is used for each order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.watchlist = self.table("watchlist", WATCHLIST)
        self._clock_file = SharedPath(spark, f"{folder}/clock")

    def prepare(self, milestones: DataFrame) -> DataFrame:
        def get_event_time(event_type: str) -> Column:
            return when(col("kind") == event_type, col("happened_at"))

        deadline = get_event_time(CREATED) + _ACCEPTANCE_TIMEOUT
        return (
            milestones.dropna()
            .groupBy("tab_id")
            .agg(
                F.min(deadline).alias("deadline"),
                F.min(get_event_time(ACCEPTED)).alias("accepted_at"),
                F.min(get_event_time(REJECTED)).alias("rejected_at"),
                F.max("happened_at").alias("last_seen"),
                # An earlier creation event can move the deadline, so track all candidate partitions.
                collect_set(to_dt(deadline)).alias("days"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.watchlist.recover()
        clock = _advance_clock(self._clock(), batch)
        days = {
            *collect_distinct_days(batch.select(explode("days").alias("dt"))),
            *self._days_until(clock),
        }
        unchanged = self.watchlist.read(days).join(batch, "tab_id", "left_anti")
        self._store(union_all([unchanged, _find_overdue_orders(batch)]), days, clock)
        self._clock_file.write_text(clock.isoformat())

    def close(self) -> None:
        """Raise alerts for all remaining unanswered orders once the feed has ended."""
        self.watchlist.recover()
        days = self._days_until(datetime.max)
        self._store(self.watchlist.read(days), days, datetime.max)

    def result(self) -> DataFrame:
        alerts = self.watchlist.read().filter(col("outcome").isNotNull()).drop("dt")
        return alerts.withColumn(
            "seconds_late", whole_seconds("deadline", "answered_at")
        )

    def _store(self, df: DataFrame, days: Collection[str], clock: datetime) -> None:
        timeout_outcome = when(col("deadline") <= time_literal(clock), "unanswered")
        updated = df.withColumn("outcome", coalesce("outcome", timeout_outcome))
        self.watchlist.rewrite_days(updated, days)

    def _clock(self) -> datetime:
        text = self._clock_file.read_text(missing_ok=True)
        return datetime.fromisoformat(text) if text else datetime.min

    def _days_until(self, clock: datetime) -> list[str]:
        """Return the day partitions whose deadlines may expire as time advances to ``clock``."""
        start_date = self._clock().date()
        end_date = clock.date()
        return [
            day
            for day in self.watchlist.days()
            if start_date <= parse_day(day) <= end_date
        ]


def stream_acceptance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order milestones through ``AcceptanceAlerts``, and return the final alerts."""
    job = AcceptanceAlerts(spark, new_scratch_path(spark, "acceptance_alerts"))
    milestones = extract_milestone_events(read_table(spark, data_dir, "order_history"))
    replay(job, milestones, arrival_day=to_dt("happened_at"))
    job.close()
    return job.result()
