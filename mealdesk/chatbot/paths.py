"""Chatbot path analysis: node transitions, escalation paths and loops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    max_by,
    row_number,
    when,
)

from mealdesk.chatbot.steps import in_same_visit, with_adjacent_steps
from mealdesk.functions.nodes import is_agent_request
from mealdesk.functions.times import exact_seconds
from mealdesk.operators.sequences import RunningAggregate, with_running_aggregates
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import materialize


def bot_node_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node transition frequencies and mean durations. A null ``to_node`` marks an exit."""
    steps = with_adjacent_steps(
        read_table(spark, data_dir, "bot_events"), "user_id", {"next": 1}
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_node"))
    return (
        steps.withColumn("next", in_same_visit("next"))
        .groupBy(col("node").alias("from_node"), col("next.node").alias("to_node"))
        .agg(
            count("*").alias("moves"),
            avg(exact_seconds("created_at", "next.created_at")).alias("mean_seconds"),
        )
        .select("from_node", "to_node", "moves", share.alias("share"), "mean_seconds")
    )


def top_escalation_paths(
    spark: SparkSession, data_dir: str, places: int = 50
) -> DataFrame:
    """Rank the most common three-step paths that lead to an agent request within ``VISIT_GAP``."""
    offsets = {"node_1": -3, "node_2": -2, "node_3": -1}
    sort_order = [desc("requests"), *offsets]
    is_path_end = is_agent_request() & in_same_visit("node_1").isNotNull()
    return (
        with_adjacent_steps(
            read_table(spark, data_dir, "bot_events"),
            "tab_id",
            offsets,
            keep=is_path_end,
        )
        .groupBy(*(col(step)["node"].alias(step) for step in offsets))
        .agg(count("*").alias("requests"), count_distinct("tab_id").alias("order_ids"))
        .orderBy(*sort_order)
        .limit(places)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def bot_loops(spark: SparkSession, data_dir: str, min_repeats: int = 4) -> DataFrame:
    """Find consecutive repeats of the same node per order, and the node that follows each loop."""
    events = read_table(spark, data_dir, "bot_events")
    repeats_previous = col("node").eqNullSafe(in_same_visit("previous")["node"])
    next_node = in_same_visit("next")["node"]
    in_loop = repeats_previous | (next_node == col("node"))
    loop_steps = (
        with_adjacent_steps(events, "tab_id", {"previous": -1, "next": 1}, keep=in_loop)
        .withColumns({"is_repeat": repeats_previous, "next_node": next_node})
        .drop("previous", "next")
        .transform(materialize, "looping_steps")
    )
    loop_start = RunningAggregate(F.max, when(~col("is_repeat"), col("created_at")))
    return (
        with_running_aggregates(
            loop_steps, ["tab_id", "node"], "created_at", {"started_at": loop_start}
        )
        .groupBy("tab_id", "node", "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            count("*").alias("repeats"),
            max_by("next_node", "created_at").alias("next_node"),
        )
        .filter(col("repeats") >= min_repeats)
    )
