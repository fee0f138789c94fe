"""Streaming upserts from the chat update feed, with daily totals kept in sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from mealdesk.functions.ratings import csat_score
from mealdesk.functions.times import to_dt
from mealdesk.jobs.updates import ChatStore
from mealdesk.plans.chats import filter_agent_chats
from mealdesk.sources.schemas import BIGINT, DOUBLE, TEXT, build_schema
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.job import StreamJob
from mealdesk.streaming.replay import replay

DAILY_TOTALS = build_schema(
    dt=TEXT,
    chats=BIGINT,
    updated=BIGINT,
    unresolved=BIGINT,
    rated=BIGINT,
    mean_csat=DOUBLE,
)


def compute_daily_totals(merged_chats: DataFrame) -> DataFrame:
    """Aggregate distinct agent chats by day: total, updated, unresolved, rated and mean CSAT."""
    return (
        filter_agent_chats(merged_chats)
        .distinct()
        .groupBy("dt")
        .agg(
            count("*").alias("chats"),
            count("update_id").alias("updated"),
            count_if(col("resolved_at").isNull()).alias("unresolved"),
            count(csat_score()).alias("rated"),
            avg(csat_score()).alias("mean_csat"),
        )
    )


class ChatUpserts(StreamJob):
    """Merges each batch of updates into the chat table and recomputes totals for affected days."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = ChatStore(spark, folder)
        self.totals = self.table("daily_totals", DAILY_TOTALS)

    def load(self, history: DataFrame) -> None:
        """Initialize a new job's tables from the chat history, before any updates are applied."""
        self.store.load(history)
        self.totals.write(compute_daily_totals(self.store.chats.read()))

    def prepare(self, updates: DataFrame) -> DataFrame:
        return updates

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.quarantine(batch, batch_id)
        merged_chats, affected_days = self.store.plan_merge(batch, batch_id)
        # Write totals first: once the chats are rewritten, a retried batch finds no affected days.
        self.totals.replace_days(compute_daily_totals(merged_chats), affected_days)
        self.store.chats.rewrite_days(merged_chats, affected_days)

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_chat_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed through ``ChatUpserts`` and return the daily totals."""
    history, updates = read_tables(spark, data_dir, "chat_history", "chat_updates")
    job = ChatUpserts(spark, new_scratch_path(spark, "chat_upserts"))
    job.load(history)
    replay(job, updates, arrival_day=to_dt("received_at"))
    return job.result()
