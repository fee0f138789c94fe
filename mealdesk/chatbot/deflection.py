"""Chatbot deflection rates and the agent escalation funnel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from mealdesk.functions.columns import all_present
from mealdesk.functions.nodes import is_agent_request
from mealdesk.functions.times import day_of, exact_seconds, week_start
from mealdesk.operators.asof import asof_join
from mealdesk.operators.joins import lookup, union_all
from mealdesk.plans.bot_steps import filter_issue_nodes, with_issue_flag
from mealdesk.plans.chats import get_assignment_times
from mealdesk.sources.tables import Sources
from mealdesk.sources.workspace import materialize


def bot_deflection_by_issue(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the deflection rate per issue and week.

    A case is one issue raised on one order on one day. It is deflected if no agent chat follows
    in the ``within`` window.
    """
    sources = Sources.read(spark, data_dir)
    cases = (
        filter_issue_nodes(sources.bot_events, sources.issue_nodes)
        .filter(all_present("tab_id", "created_at"))
        .groupBy("tab_id", "node", day_of("created_at").alias("day"))
        .agg(F.min("created_at").alias("raised_at"))
    )
    chats = get_assignment_times(sources.chat_history)
    seconds = exact_seconds("raised_at", "chat.assigned_at")
    seconds_to_agent = when(seconds <= within.total_seconds(), seconds)
    return (
        asof_join(
            cases,
            chats,
            ["tab_id"],
            "raised_at",
            "assigned_at",
            into="chat",
            forward=True,
        )
        .groupBy("node", week_start("day").alias("week_start"))
        .agg(
            count("*").alias("cases"),
            count(seconds_to_agent).alias("escalated"),
            avg(seconds_to_agent.isNull().cast("int")).alias("deflection_rate"),
            avg(seconds_to_agent).alias("mean_seconds_to_agent"),
        )
    )


def _advance_funnel(
    stage: DataFrame, events: DataFrame, at: str, within: timedelta
) -> DataFrame:
    """Return the orders in ``stage`` with a follow-up event in the window, and its earliest time."""
    in_window = col(at).between(col("reached_at"), col("opened_at") + within)
    return (
        lookup(events, stage, ["tab_id"], "inner")
        .filter(in_window)
        .groupBy("tab_id", "opened_at")
        .agg(F.min(at).alias("reached_at"))
    )


def bot_escalation_funnel(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count orders per day that open the chatbot, name an issue, request an agent and reach one.

    Stages must occur in sequence, inside the ``within`` window from the order's first step.
    """
    sources = Sources.read(spark, data_dir)
    events = sources.bot_events.filter(all_present("tab_id", "created_at"))
    opened = (
        with_issue_flag(events, sources.issue_nodes)
        .groupBy("tab_id")
        .agg(
            F.min("created_at").alias("opened_at"),
            F.min(when(col("names_issue"), col("created_at"))).alias("reached_at"),
        )
        .transform(materialize, "opened_orders")
    )
    named_issue = opened.filter(col("reached_at") - col("opened_at") <= within)
    agent_requests = (
        events.filter(is_agent_request()).select("tab_id", "created_at").distinct()
    )
    requested = _advance_funnel(named_issue, agent_requests, "created_at", within)
    assigned = _advance_funnel(
        requested, get_assignment_times(sources.chat_history), "assigned_at", within
    )

    stages = {
        "opened": opened,
        "named_issue": named_issue,
        "asked_for_agent": requested,
        "reached_agent": assigned,
    }
    return (
        union_all(
            orders.withColumn("stage", lit(name)) for name, orders in stages.items()
        )
        .groupBy(day_of("opened_at").alias("day"))
        .agg(*(count_if(col("stage") == name).alias(name) for name in stages))
    )
