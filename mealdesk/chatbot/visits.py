"""Sessionize each user's chatbot steps into visits using an inactivity timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from mealdesk.chatbot.steps import VISIT_GAP
from mealdesk.functions.columns import all_present
from mealdesk.functions.nodes import is_agent_request
from mealdesk.operators.intervals import (
    session_time_bucket,
    span_aggregates,
    with_session_start,
)
from mealdesk.operators.joins import lookup
from mealdesk.plans.bot_steps import with_issue_flag
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import materialize


def bot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time span, event and order counts, first issue and agent request flag."""
    events, issue_nodes = read_tables(spark, data_dir, "bot_events", "issue_nodes")
    issue_event = when(col("names_issue"), struct("created_at", "node"))
    partial_aggs = (
        with_issue_flag(
            events.filter(all_present("user_id", "created_at")).distinct(), issue_nodes
        )
        .groupBy("user_id", session_time_bucket("created_at", VISIT_GAP), "tab_id")
        .agg(
            *span_aggregates("created_at", "created_at"),
            count("*").alias("event_count"),
            F.min(issue_event).alias("first_issue"),
            count_if(is_agent_request()).alias("agent_requests"),
        )
        .transform(materialize, "visit_parts")
    )
    buckets = partial_aggs.groupBy("user_id", "cell").agg(*span_aggregates())
    sessions = with_session_start(buckets, ["user_id"], VISIT_GAP).drop(
        "started_at", "ended_at"
    )
    return (
        lookup(partial_aggs, sessions, ["user_id", "cell"])
        .groupBy("user_id", col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            count_distinct("tab_id").alias("order_ids"),
            F.min("first_issue")["node"].alias("first_issue"),
            (F.sum("agent_requests") > 0).alias("asked_for_agent"),
        )
    )
