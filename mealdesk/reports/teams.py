"""Team and session handoff reports. Teams are identified only by the lead's email on each chat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
)

from mealdesk.functions.columns import all_present, normalize_text
from mealdesk.functions.times import exact_seconds, week_start
from mealdesk.operators.sequences import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from mealdesk.plans.chats import agent_chats, filter_agent_chats
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import materialize


def agent_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each agent's team lead, without gaps or overlaps.

    An agent's chats with the same ``assigned_at`` are all attributed to the lead whose email sorts
    last. The current period has a null ``valid_to``.
    """
    agent_leads = (
        agent_chats(read_table(spark, data_dir, "chat_history"))
        .withColumn("lead", normalize_text("tl_email"))
        .filter(col("assigned_at").isNotNull() & (col("lead") != ""))
        .groupBy("agent_id", "assigned_at")
        .agg(F.max("lead").alias("lead"), count("*").alias("chats"))
    )
    sequenced_leads = with_lag_lead(
        agent_leads,
        ["agent_id"],
        "assigned_at",
        {"previous": -1, "next": 1},
        ["assigned_at", "lead"],
    ).transform(materialize, "agent_leads")
    is_period_start = ~col("lead").eqNullSafe(col("previous.lead"))
    period_no = RunningAggregate(F.sum, is_period_start.cast("int"))
    return (
        with_running_aggregates(
            sequenced_leads, ["agent_id"], "assigned_at", {"period_no": period_no}
        )
        .groupBy(
            "agent_id",
            col("period_no").cast("int").alias("period_no"),
            col("lead").alias("tl_email"),
        )
        .agg(
            F.min("assigned_at").alias("valid_from"),
            max_by("next.assigned_at", "assigned_at").alias("valid_to"),
            F.sum("chats").alias("chats"),
        )
    )


def team_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agent-to-agent handoffs by source and target team, with the mean time to handoff."""
    assignments = (
        filter_agent_chats(read_table(spark, data_dir, "chat_history"))
        .filter(all_present("session_id", "assigned_at"))
        .select(
            "session_id",
            "assigned_at",
            "agent_id",
            normalize_text("tl_email").alias("team"),
        )
        .distinct()
    )
    assignee_cols = ["agent_id", "team"]
    handoffs = with_lag_lead(
        assignments,
        ["session_id"],
        "assigned_at",
        {"next": 1},
        ["assigned_at", *assignee_cols],
        ties=assignee_cols,
        keep=col("next.agent_id") != col("agent_id"),
    )
    team_cols = [col("team").alias("from_team"), col("next.team").alias("to_team")]
    return handoffs.groupBy(*team_cols).agg(
        count("*").alias("handoffs"),
        count_distinct("session_id").alias("sessions"),
        avg(exact_seconds("assigned_at", "next.assigned_at")).alias("mean_seconds"),
    )


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions closed in a single assignment, by starting week and channel.

    Sessions that were transferred, reopened or never closed aren't first-contact resolutions.
    """
    sessions = (
        filter_agent_chats(read_table(spark, data_dir, "chat_history"))
        .filter(all_present("session_id", "assigned_at"))
        .groupBy("session_id")
        .agg(
            F.min(struct("assigned_at", "channel_id")).alias("first"),
            count_distinct("assigned_at").alias("assignments"),
            (F.min("agent_id") != F.max("agent_id")).alias("transferred"),
            (count_if(col("reopen_flag") == 1) > 0).alias("reopened"),
            (count("resolved_at") > 0).alias("closed"),
        )
    )
    has_follow_up = (col("assignments") > 1) | col("transferred") | col("reopened")
    week = week_start("first.assigned_at").alias("week_start")
    return sessions.groupBy(week, "first.channel_id").agg(
        count("*").alias("sessions"),
        count_if("transferred").alias("transferred"),
        count_if("reopened").alias("reopened"),
        avg("assignments").alias("mean_assignments"),
        avg((col("closed") & ~has_follow_up).cast("int")).alias("resolution_rate"),
    )
