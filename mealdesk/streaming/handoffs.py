"""Streaming job that matches agent requests to their subsequent chat assignments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, when

from mealdesk.functions.nodes import is_agent_request
from mealdesk.functions.times import hour_start, whole_seconds
from mealdesk.operators.asof import asof_join
from mealdesk.operators.joins import union_all
from mealdesk.plans.chats import filter_agent_chats
from mealdesk.sources.schemas import BIGINT, TIME, extend_schema, build_schema
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.replay import replay
from mealdesk.streaming.revision import RevisingJob

MAX_WAIT = timedelta(minutes=10)


class BotChatHandoffs(RevisingJob):
    """Matches each request to the earliest assignment for its order within ``MAX_WAIT``.

    Unmatched requests get nulls. Either side may arrive first. An assignment is logged under every
    hour that could contain a matching request, so each (order, hour) can be matched independently.
    """

    event_schema = build_schema(
        tab_id=BIGINT, requested_at=TIME, assigned_at=TIME, agent_id=BIGINT
    )
    finding_schema = extend_schema(event_schema, wait_seconds=BIGINT)

    def prepare(self, events: DataFrame, chats: DataFrame) -> DataFrame:
        requests = (
            events.filter(is_agent_request()).select("tab_id", "created_at").dropna()
        )
        requests = requests.withColumnRenamed("created_at", "requested_at")
        assignments = (
            filter_agent_chats(chats)
            .select("tab_id", "assigned_at", "agent_id")
            .dropna()
        )
        hours = array(
            hour_start(col("assigned_at") - MAX_WAIT), hour_start("assigned_at")
        )
        return union_all(
            [
                requests.withColumn("hour", hour_start("requested_at")),
                assignments.withColumn("hour", explode(array_distinct(hours))),
            ]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append_batch(self.filed(batch.distinct()), batch_id)
        batch_keys = batch.select("tab_id", "hour").distinct()
        partitions = self.partitions(batch)
        handoffs = self._settle(self.logged(batch_keys, partitions, "tab_id"))
        self.findings.replace_keys(batch_keys, self.filed(handoffs), partitions)

    def _settle(self, events: DataFrame) -> DataFrame:
        keys = ["tab_id", "hour"]
        requests = events.select(*keys, "requested_at").dropna().distinct()
        assignments = events.select(*keys, "assigned_at", "agent_id")
        within_max_wait = col("answer.assigned_at") - col("requested_at") <= MAX_WAIT
        matched = asof_join(
            requests,
            assignments,
            keys,
            "requested_at",
            "assigned_at",
            into="answer",
            forward=True,
        )
        return (
            matched.withColumn("answer", when(within_max_wait, col("answer")))
            .select(*requests.columns, "answer.*")
            .withColumn("wait_seconds", whole_seconds("requested_at", "assigned_at"))
        )


def stream_bot_chat_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay chatbot events and chats through ``BotChatHandoffs`` and return every request."""
    job = BotChatHandoffs(
        spark, new_scratch_path(spark, "bot_chat_handoffs"), by_hour=False
    )
    replay(job, *read_tables(spark, data_dir, "bot_events", "chat_history"))
    return job.result()
