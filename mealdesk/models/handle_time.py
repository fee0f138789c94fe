"""Agent handle times, adjusted for issue difficulty."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    ln,
    struct,
    to_json,
    zeroifnull,
)

from mealdesk.operators.joins import lookup
from mealdesk.plans.chats import agent_chats
from mealdesk.plans.tags import asof_latest_tag
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import materialize

# The linear system has one unknown per tag label. At this limit its matrix takes 8 MB.
MAX_ISSUES = 1_000


def _solve_issue_effects(agents: DataFrame, penalty: float) -> DataFrame:
    """Solve the normal equations for the issue effects by eliminating the agent effects.

    The reduced system (the Schur complement) has one unknown per tag label, regardless of the
    number of agents. Two issues are coupled through the agents who handled both.
    """
    agent_issues = agents.select("*", inline("cells"))
    weight = col("n") / (col("chats") + penalty)
    issues = agent_issues.groupBy("id").agg(
        (F.sum("n") + penalty).alias("mass"),
        F.sum(col("cell_excess") - weight * col("excess")).alias("unexplained"),
    )
    issues = issues.limit(MAX_ISSUES + 1).toArrow().to_pandas().set_index("id")
    if len(issues) > MAX_ISSUES:
        raise ValueError(f"The tag dictionary has more than {MAX_ISSUES} labels in use")
    coupling = (
        agent_issues.select("id", weight.alias("pull"), explode("cells").alias("other"))
        .groupBy("id", col("other.id").alias("other_id"))
        .agg(F.sum(col("pull") * col("other.n")).alias("shared"))
        .toArrow()
        .to_pandas()
    )
    matrix = np.diag(issues["mass"])
    get_indexer = issues.index.get_indexer
    matrix[get_indexer(coupling["id"]), get_indexer(coupling["other_id"])] -= coupling[
        "shared"
    ]
    effects = np.linalg.solve(matrix, issues["unexplained"])
    table = pa.table({"id": pa.array(issues.index, pa.string()), "effect": effects})
    return broadcast(agents.sparkSession.createDataFrame(table))


def adjusted_agent_handle_time(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Return each agent's raw and issue-adjusted handle time relative to the geometric mean.

    Log handle time is modelled as the overall mean plus an agent effect plus an issue effect, using
    ridge regression with the given ``penalty``. An ``adjusted_factor`` above 1 means the agent is
    slower than others on the same issues.
    """
    chats, *tag_tables = read_tables(
        spark, data_dir, "chat_history", "order_tags", "tag_labels"
    )
    # Encode as JSON so that a null tag also gets a non-null issue id.
    issue_id = to_json(struct("tags")).alias("id")
    agent_issues = (
        asof_latest_tag(agent_chats(chats.where(col("aht") > 0)), *tag_tables)
        .groupBy("agent_id", issue_id)
        .agg(count("*").alias("n"), F.sum(ln("aht")).alias("log_sum"))
        .transform(materialize, "agent_issues")
    )
    log_mean = agent_issues.agg(zeroifnull(F.sum("log_sum") / F.sum("n"))).first()[0]
    agent_issues = agent_issues.withColumn(
        "cell_excess", col("log_sum") - col("n") * log_mean
    )
    totals = [F.sum("n").alias("chats"), F.sum("cell_excess").alias("excess")]
    issue_stats = collect_list(struct("id", "n", "cell_excess")).alias("cells")
    effects = _solve_issue_effects(
        agent_issues.groupBy("agent_id").agg(*totals, issue_stats), penalty
    )

    agent_residual = col("excess") - col("due_to_issues")
    return (
        lookup(agent_issues, effects, ["id"])
        .groupBy("agent_id")
        .agg(*totals, F.sum(col("n") * col("effect")).alias("due_to_issues"))
        .select(
            "agent_id",
            "chats",
            exp(col("excess") / col("chats")).alias("raw_factor"),
            exp(agent_residual / (col("chats") + penalty)).alias("adjusted_factor"),
        )
    )
