"""Escalation detection on the chatbot stream, based on event time rather than arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_union,
    col,
    collect_set,
    explode,
    get,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from mealdesk.functions.nodes import AGENT_NODE
from mealdesk.functions.times import hour_start
from mealdesk.operators.joins import join_null_safe, union_all
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.plans.bot_steps import (
    collapse_steps,
    is_agent_request,
    is_escalation,
    with_adjacent_steps,
)
from mealdesk.sources.schemas import BIGINT, TEXT, TIME, build_schema
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.replay import replay
from mealdesk.streaming.revision import RevisingJob


class BotEscalations(RevisingJob):
    """Detects agent requests that directly follow the bot's offer of help.

    A request can be evaluated within its (user, hour) group unless it is the group's first step,
    whose predecessor may be arbitrarily old. The streaming state therefore tracks each user's
    active hours, so a batch can directly look up the one earlier hour it needs and the next hour
    that a late-arriving step may affect.
    """

    event_schema = build_schema(
        user_id=BIGINT,
        tab_id=BIGINT,
        created_at=TIME,
        node=TEXT,
        user_selected_option=TEXT,
    )
    finding_schema = build_schema(
        user_id=BIGINT, tab_id=BIGINT, created_at=TIME, help_at=TIME
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        hour = hour_start("created_at").alias("hour")
        events = events.dropna(subset="created_at").select(
            *self.event_schema.names, hour
        )
        user_state = events.groupBy("user_id").agg(
            sort_array(collect_set("hour")).alias("active"),
            collect_set(when(col("node") == AGENT_NODE, col("hour"))).alias("asking"),
        )
        return union_all([events, user_state])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.dropna(subset="hour").drop("active", "asking")
        self.log.append_batch(self.filed(events.distinct()), batch_id)
        user_state = batch.dropna(subset="active").select("user_id", "active", "asking")
        affected_hours = self.stage(_find_affected_hours(events, user_state), "units")
        partitions = self.partitions(affected_hours)

        group_keys = ["hour", "hour_before"]
        steps = collapse_steps(
            self.logged(affected_hours, partitions, "user_id"), group_keys
        )
        requests = with_adjacent_steps(
            steps, {"previous": -1}, is_agent_request(), group_keys
        )
        escalations = self._with_earlier_hours(self.stage(requests, "requests")).filter(
            is_escalation()
        )
        escalations = self.filed(
            escalations.withColumn("help_at", col("previous.created_at"))
        )
        self.findings.replace_keys(
            affected_hours.select("user_id", "hour"), escalations, partitions
        )

    def logged(
        self, user_hours: DataFrame, partitions: list[str], key: str
    ) -> DataFrame:
        """Read logged events with a Bloom filter before the join, as most hours have no request."""
        might_match = build_bloom_filter(user_hours.select(key, "hour"), null_safe=True)
        return super().logged(user_hours, partitions, key).filter(might_match)

    def _with_earlier_hours(self, requests: DataFrame) -> DataFrame:
        """Link requests that are first in their hour to the previous active hour's last step."""
        leading_requests = requests.filter(
            "previous IS NULL AND hour_before IS NOT NULL"
        ).drop("previous")
        previous_hours = leading_requests.selectExpr("user_id", "hour_before AS hour")
        last_step = max_by(
            struct("node", "created_at"), struct("created_at", "tab_id", "node")
        )
        last_steps = (
            self.logged(previous_hours, self.partitions(previous_hours), "user_id")
            .groupBy("user_id", col("hour").alias("hour_before"))
            .agg(last_step.alias("previous"))
        )
        joined = join_null_safe(
            leading_requests, last_steps, ["user_id", "hour_before"], "inner"
        )
        return requests.unionByName(joined)


def _find_affected_hours(events: DataFrame, user_state: DataFrame) -> DataFrame:
    """Return the (user, hour) pairs to recompute.

    An hour qualifies if it contains an agent request and either it or the user's previous active
    hour has new events.
    """
    updated_hours = events.groupBy("user_id").agg(collect_set("hour").alias("touched"))
    next_hours = transform(
        "touched", lambda h: get("active", _array_index("active", h) + 1)
    )
    affected_hours = array_intersect(array_union("touched", next_hours), "asking")
    previous_hour = get("active", _array_index("active", col("hour")) - 1).alias(
        "hour_before"
    )
    return (
        join_null_safe(updated_hours, user_state, ["user_id"], "inner")
        .withColumn("hour", explode(affected_hours))
        .select("user_id", "hour", previous_hour)
    )


def _array_index(array_column: str, value: Column) -> Column:
    return array_position(array_column, value).cast("int") - 1


def stream_bot_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chatbot log through ``BotEscalations``, and return the escalations."""
    job = BotEscalations(
        spark, new_scratch_path(spark, "bot_escalations"), by_hour=False
    )
    replay(job, read_table(spark, data_dir, "bot_events"))
    return job.result()
