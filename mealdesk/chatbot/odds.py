"""Absorbing Markov chain model of the chatbot, ending in an agent request or an exit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mealdesk.chatbot.steps import in_same_visit, with_adjacent_steps
from mealdesk.functions.columns import sum_if
from mealdesk.functions.nodes import is_agent_request
from mealdesk.operators.fixed_point import solve_fixed_point
from mealdesk.operators.joins import lookup
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import materialize


def bot_escalation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's eventual agent request probability and expected remaining transitions.

    Transition probabilities are proportional to observed counts. Every order's step sequence is
    finite, so the chain is absorbing and the linear system has a unique solution.
    """
    transitions = (
        with_adjacent_steps(
            read_table(spark, data_dir, "bot_events"), "tab_id", {"next": 1}
        )
        .filter(~is_agent_request())
        .groupBy(
            col("node").alias("id"), in_same_visit("next")["node"].alias("other_id")
        )
        .count()
        .transform(materialize, "node_moves")
    )
    one_step_stats = transitions.groupBy("id").agg(
        F.sum("count").alias("visits"),
        (sum_if(is_agent_request("other_id"), "count") / F.sum("count")).alias(
            "request_probability"
        ),
        lit(1.0).alias("expected_moves"),
    )
    visits = one_step_stats.select("id", "visits")
    edges = lookup(
        transitions.filter(~is_agent_request("other_id")), visits, ["id"]
    ).select("id", "other_id", (col("count") / col("visits")).alias("weight"))
    solution = solve_fixed_point(one_step_stats.drop("visits"), edges)
    return visits.join(solution, "id").withColumnRenamed("id", "node")
