"""Support case reports: per-order event timelines and groups of related sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, zeroifnull

from mealdesk.functions.columns import all_present
from mealdesk.functions.times import whole_seconds
from mealdesk.operators.components import connected_components
from mealdesk.operators.joins import lookup, union_all
from mealdesk.operators.sequences import RunningAggregate, with_running_aggregates
from mealdesk.plans.chats import (
    filter_by_contacted_orders,
    agent_chats,
    filter_agent_chats,
)
from mealdesk.plans.tags import explode_tags
from mealdesk.sources.schemas import CHAT_TIMES, ORDER_TIMES
from mealdesk.sources.tables import Sources, read_table
from mealdesk.sources.workspace import materialize


def order_case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered timeline of milestones, bot steps, chats and tags per contacted order."""
    sources = Sources.read(spark, data_dir)

    def select_for_contacted_orders(df: DataFrame, *columns: str) -> DataFrame:
        distinct_rows = df.select("tab_id", *columns).distinct()
        return filter_by_contacted_orders(distinct_rows, sources.chat_history)

    def unpivot_timestamps(df: DataFrame, time_columns: list[str]) -> DataFrame:
        return df.unpivot("tab_id", time_columns, "detail", "happened_at").distinct()

    events_by_source = {
        "order": unpivot_timestamps(
            select_for_contacted_orders(sources.order_history, *ORDER_TIMES),
            ORDER_TIMES,
        ),
        "bot": select_for_contacted_orders(sources.bot_events, "node", "created_at"),
        "chat": unpivot_timestamps(
            filter_agent_chats(sources.chat_history), CHAT_TIMES
        ),
        "tag": select_for_contacted_orders(
            explode_tags(sources.order_tags), "code", "added_on"
        ),
    }
    events = union_all(
        df.toDF("tab_id", "detail", "happened_at").withColumn("source", lit(source))
        for source, df in events_by_source.items()
    )
    timeline = with_running_aggregates(
        events.filter(all_present("tab_id", "happened_at")),
        ["tab_id"],
        "happened_at",
        {
            "earlier": RunningAggregate(F.sum, lit(1)),
            "previous_at": RunningAggregate(F.max, col("happened_at")),
        },
        ties=["source", "detail"],
        include_current=False,
    )
    return timeline.select(
        "tab_id",
        (zeroifnull("earlier") + 1).alias("seq"),
        "happened_at",
        "source",
        "detail",
        whole_seconds("previous_at", "happened_at").alias("seconds_since_previous"),
    )


def support_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into cases: the connected components of sessions that share orders.

    Linking each session to the minimum session ID of each of its orders gives the same components
    as linking all pairs, with only one edge per session and order.
    """
    session_orders = (
        agent_chats(read_table(spark, data_dir, "chat_history"))
        .filter(col("session_id").isNotNull())
        .groupBy("session_id", "tab_id")
        .agg(count("*").alias("chats"), F.min("assigned_at").alias("opened_at"))
        .transform(materialize, "session_orders")
    )
    anchors = session_orders.groupBy("tab_id").agg(F.min("session_id").alias("anchor"))
    edges = lookup(session_orders, anchors, ["tab_id"], "inner")
    components = connected_components(edges, "session_id", "anchor").toDF(
        "session_id", "case_id"
    )
    labelled = lookup(session_orders, components, ["session_id"]).withColumn(
        "case_id", coalesce("case_id", "session_id")
    )
    cases = labelled.groupBy("case_id").agg(
        count_distinct("session_id").alias("case_sessions"),
        count_distinct("tab_id").alias("case_orders"),
        F.sum("chats").alias("case_chats"),
        F.min("opened_at").alias("opened_at"),
    )
    return lookup(
        labelled.select("session_id", "case_id").distinct(), cases, ["case_id"]
    )
