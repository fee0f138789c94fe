"""Bursts of chatbot activity per order, used to identify struggling customers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from mealdesk.functions.columns import all_present
from mealdesk.functions.nodes import is_agent_request
from mealdesk.functions.times import hour_start
from mealdesk.operators.intervals import (
    session_time_bucket,
    span_aggregates,
    with_session_start,
)
from mealdesk.operators.joins import join_null_safe, union_all
from mealdesk.sources.schemas import BIGINT, TEXT, TIME, build_schema
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.replay import replay
from mealdesk.streaming.revision import RevisingJob

BURST_GAP = timedelta(minutes=10)

# Bursts are partitioned by start hour; the rare longer ones go to a dedicated partition.
_MAX_SHORT_BURST_DURATION = timedelta(hours=1)
_LONG_BURST_PARTITION = "long"


class OrderBursts(RevisingJob):
    """Sessionizes each order's distinct events into bursts with gaps of at most ``BURST_GAP``.

    A burst can only grow or merge with another, so each batch merges its new events with nearby
    stored bursts. The event log is used only for deduplication.
    """

    event_schema = build_schema(
        tab_id=BIGINT,
        user_id=BIGINT,
        node=TEXT,
        user_selected_option=TEXT,
        created_at=TIME,
        logged_dt=TEXT,
        batch=BIGINT,
    )
    finding_schema = build_schema(
        tab_id=BIGINT,
        started_at=TIME,
        ended_at=TIME,
        event_count=BIGINT,
        agent_requests=BIGINT,
        batch=BIGINT,
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        valid_events = events.filter(all_present("tab_id", "created_at"))
        valid_events = valid_events.withColumnRenamed("dt", "logged_dt")
        return valid_events.withColumn("hour", hour_start("created_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.findings.recover()
        offsets = (-BURST_GAP - _MAX_SHORT_BURST_DURATION, -BURST_GAP, BURST_GAP)
        start_times = explode(
            array(*(col("created_at") + offset for offset in offsets))
        )
        partitions = [
            *self.partitions(batch.select(start_times.alias("hour"))),
            _LONG_BURST_PARTITION,
        ]
        existing = self.findings.read(partitions)
        # Counts are additive, so skip a batch that was already merged to keep retries idempotent.
        if not existing.filter(col("batch") == batch_id).isEmpty():
            return

        events = batch.distinct()
        batch_columns = {"batch": lit(batch_id)}
        self.log.append_batch(self.filed(events).withColumns(batch_columns), batch_id)
        previous_events = self.log.read(self.partitions(batch)).filter(
            col("batch") < batch_id
        )
        new_events = join_null_safe(
            events, previous_events, events.columns, "left_anti"
        )

        order_ids = batch.select("tab_id").distinct()
        bursts = _merge_bursts(
            union_all(
                [
                    existing.join(order_ids, "tab_id", "left_semi"),
                    _aggregate_time_buckets(new_events),
                ]
            )
        )
        is_long = col("ended_at") - col("started_at") > _MAX_SHORT_BURST_DURATION
        partition_columns = {
            "hour": hour_start("started_at"),
            "dt": when(is_long, _LONG_BURST_PARTITION).otherwise(
                self.partition_of("started_at")
            ),
        }
        self.findings.replace_keys(
            order_ids, bursts.withColumns(batch_columns | partition_columns), partitions
        )

    def result(self) -> DataFrame:
        return super().result().drop("batch")


def _aggregate_time_buckets(events: DataFrame) -> DataFrame:
    return events.groupBy("tab_id", session_time_bucket("created_at", BURST_GAP)).agg(
        *span_aggregates("created_at", "created_at"),
        count("*").alias("event_count"),
        count_if(is_agent_request()).alias("agent_requests"),
    )


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge each order's partial bursts that are within ``BURST_GAP`` of one another."""
    count_aggs = (F.sum(name).alias(name) for name in ("event_count", "agent_requests"))
    sessions = with_session_start(partial_bursts, ["tab_id"], BURST_GAP)
    return sessions.groupBy("tab_id", "session_start").agg(
        *span_aggregates(), *count_aggs
    )


def stream_order_bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chatbot log through ``OrderBursts``, and return the bursts."""
    job = OrderBursts(spark, new_scratch_path(spark, "order_bursts"), by_hour=False)
    replay(job, read_table(spark, data_dir, "bot_events"))
    return job.result()
