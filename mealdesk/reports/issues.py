"""Issue classification reports: chatbot node and tag agreement, tag changes and co-occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    row_number,
    struct,
    when,
)

from mealdesk.functions.columns import all_present, non_negative
from mealdesk.plans.bot_steps import asof_latest_node, issue_trail
from mealdesk.plans.chats import agent_chats
from mealdesk.plans.tags import asof_latest_tag, decode_tags, read_tagged_chats
from mealdesk.sources.tables import read_tables


def node_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the issue chosen in the chatbot with the agent's tag, to find misleading menus."""
    issue_events = issue_trail(
        *read_tables(spark, data_dir, "bot_events", "issue_nodes")
    )

    def sum_chats_by(*partition_cols: str) -> Column:
        """Sum chats over a window. Its input is small: at most one row per (node, tag) pair."""
        return F.sum("chats").over(Window.partitionBy(*partition_cols))

    rank_window = Window.partitionBy("node").orderBy(desc("chats"), "tags")
    return (
        asof_latest_node(read_tagged_chats(spark, data_dir), issue_events)
        .filter(all_present("node", "tags"))
        .groupBy("node", "tags")
        .agg(count("*").alias("chats"))
        .withColumn("node_share", col("chats") / sum_chats_by("node"))
        .withColumn("lift", col("node_share") * sum_chats_by() / sum_chats_by("tags"))
        .withColumn("is_top", row_number().over(rank_window) == 1)
    )


def tag_changes_during_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat count and mean handle time by the order's tag at assignment and at resolution.

    Frequent transitions with long handle times show which issues are initially misclassified.
    """
    chats, *tag_tables = read_tables(
        spark, data_dir, "chat_history", "order_tags", "tag_labels"
    )
    is_closed = col("assigned_at") <= col("resolved_at")
    return (
        agent_chats(chats.filter(col("tab_id").isNotNull() & is_closed))
        .transform(asof_latest_tag, *tag_tables, at="assigned_at", into="opening_tag")
        .transform(asof_latest_tag, *tag_tables, into="closing_tag")
        .groupBy("opening_tag", "closing_tag")
        .agg(count("*").alias("chats"), avg(non_negative("aht")).alias("mean_aht"))
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two labels occur on the same order, and which tends to be added first.

    Labels are first deduplicated per order, so the label lookup table bounds an order's pair
    count regardless of its number of tag records. Pairs are aggregated before any further shuffle.
    """
    order_labels = (
        decode_tags(*read_tables(spark, data_dir, "order_tags", "tag_labels"))
        .filter(all_present("tab_id", "label"))
        .groupBy("tab_id", "label")
        .agg(F.min("added_on").alias("at"))
    )
    orders = order_labels.groupBy("tab_id").agg(
        collect_list(struct("label", "at")).alias("labels")
    )
    pairs = (
        orders.select("labels", explode("labels").alias("a"))
        .select(
            "a", explode("labels").alias("b"), array_min("labels.label").alias("least")
        )
        .groupBy(col("a.label").alias("label_a"), col("b.label").alias("label_b"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("a.at") < col("b.at")).alias("a_first"),
            count_if(col("a.label") == col("least")).alias("a_is_least"),
        )
    )

    # A self-pair holds that label's order count. Each order has exactly one minimum label, so
    # summing a_is_least over the self-pairs gives the total order count.
    is_self_pair = col("label_a") == col("label_b")

    def sum_self_pairs(column: str, *partition_cols: str) -> Column:
        return F.sum(when(is_self_pair, col(column))).over(
            Window.partitionBy(*partition_cols)
        )

    support_b = sum_self_pairs("order_count", "label_b") / sum_self_pairs("a_is_least")
    return (
        pairs.withColumn(
            "confidence", col("order_count") / sum_self_pairs("order_count", "label_a")
        )
        .withColumn("lift", col("confidence") / support_b)
        .filter(~is_self_pair)
        .drop("a_is_least")
    )
