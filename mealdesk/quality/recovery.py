"""Infer the most likely order for chats that have no order ID."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, inline, lit, struct, when

from mealdesk.functions.columns import first_match
from mealdesk.functions.segments import is_known_user
from mealdesk.functions.times import MICROSECOND
from mealdesk.operators.intervals import (
    session_time_bucket,
    span_aggregates,
    with_session_start,
)
from mealdesk.operators.joins import lookup, union_all
from mealdesk.operators.sequences import RunningAggregate, with_running_aggregates
from mealdesk.plans.chats import CHAT_KEY, agent_chats
from mealdesk.sources.tables import read_tables


def _compute_candidate_deltas(
    events: DataFrame, lookback: timedelta, kind: str
) -> DataFrame:
    """Build a per-user timeline of evidence events and deltas to the candidate order count.

    An order is a candidate for ``lookback`` after each of its events. Overlapping intervals are
    merged first so that the order is counted only once.
    """

    def make_delta(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("at"), lit(delta).alias(f"{kind}_orders"))

    order_key = ["user_id", "tab_id"]
    buckets = events.groupBy(*order_key, session_time_bucket("at", lookback)).agg(
        *span_aggregates("at", "at")
    )
    endpoints = [
        make_delta(col("started_at"), 1),
        make_delta(col("ended_at") + (lookback + MICROSECOND), -1),
    ]
    candidate_deltas = (
        with_session_start(buckets, order_key, lookback)
        .groupBy(*order_key, "session_start")
        .agg(*span_aggregates())
        .select("user_id", inline(array(*endpoints)))
    )
    evidence = events.select(
        "user_id", "at", struct("at", "tab_id").alias(f"{kind}_latest")
    )
    return union_all([candidate_deltas, evidence])


def recover_chat_orders(
    spark: SparkSession,
    data_dir: str,
    step_reach: timedelta = timedelta(minutes=30),
    order_reach: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Link each agent chat without an order ID to an order from the customer's recent activity.

    ``evidence`` is 'bot_step' if the customer used the chatbot about an order in the
    ``step_reach`` leading up to the assignment, else 'recent_order' if they placed one within
    ``order_reach``, else 'none'. ``linked_tab_id`` is the order of the latest such event, with
    ties broken by highest ID. The link is ambiguous when ``candidates`` is greater than one.
    """
    chats, orders, bot_events = read_tables(
        spark, data_dir, "chat_history", "order_history", "bot_events"
    )
    unlinked_chats = agent_chats(chats.filter(col("tab_id").isNull()))
    customers = unlinked_chats.filter(is_known_user()).select("user_id").distinct()

    def get_evidence_events(df: DataFrame) -> DataFrame:
        user_events = df.filter(is_known_user()).selectExpr(
            "user_id", "tab_id", "created_at AS at"
        )
        return lookup(
            user_events.dropna().distinct(), customers, ["user_id"], "left_semi"
        )

    evidence_sources = {
        "bot_step": (bot_events, step_reach),
        "recent_order": (orders, order_reach),
    }
    chat_time = when(is_known_user(), col("assigned_at")).alias("at")
    timeline_parts = [unlinked_chats.select(*CHAT_KEY, "dt", chat_time)]
    aggregates, link_rules = {}, []
    for kind, (df, lookback) in evidence_sources.items():
        count = col(f"{kind}_orders")
        latest = col(f"{kind}_latest")
        timeline_parts.append(
            _compute_candidate_deltas(get_evidence_events(df), lookback, kind)
        )
        aggregates[f"{kind}_orders"] = RunningAggregate(F.sum, count)
        aggregates[f"{kind}_latest"] = RunningAggregate(F.max, latest)
        link_rules.append((count > 0, _link_result(kind, latest["tab_id"], count)))

    # Sort chats after evidence events with the same timestamp. Only chat rows have a dt.
    timeline = with_running_aggregates(
        union_all(timeline_parts),
        ["user_id"],
        "at",
        aggregates,
        [asc_nulls_first("dt")],
    )
    link = first_match(link_rules).otherwise(_link_result("none", lit(None), lit(0)))
    chat_links = timeline.filter(col("dt").isNotNull()).withColumn("finding", link)
    return chat_links.select(*CHAT_KEY, "dt", "finding.*")


def _link_result(evidence: str, tab_id: Column, candidate_count: Column) -> Column:
    return struct(
        lit(evidence).alias("evidence"),
        tab_id.cast("bigint").alias("linked_tab_id"),
        candidate_count.cast("bigint").alias("candidates"),
    )
