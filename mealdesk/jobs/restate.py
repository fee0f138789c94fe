"""Restate the partitions affected by late-arriving chat updates, regardless of age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from mealdesk.functions.columns import row_digest
from mealdesk.jobs.build import fact_table, repair_facts, store_facts
from mealdesk.jobs.updates import (
    apply_updates,
    get_superseded_chats,
    get_latest_updates,
)
from mealdesk.operators.joins import union_all
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.plans.chats import CHAT_KEY
from mealdesk.plans.facts import counted_facts
from mealdesk.sources.day_table import DayPartitionedTable, collect_distinct_days
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.tables import Sources, read_table
from mealdesk.sources.workspace import materialize


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each day's row counts before and after, and the number of rows added and removed.

    Only row hashes are shuffled. Adding zero to double columns normalizes -0.0 to 0.0.
    """
    columns = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in before.drop("row_computed_at").dtypes
    ]
    combined = union_all(
        [before.withColumn("is_new", lit(False)), after.withColumn("is_new", lit(True))]
    )
    count_delta = col("after") - col("before")
    return (
        combined.groupBy("dt", row_digest(*columns))
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy("dt")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
        )
    )


def restate(
    sources: Sources, updates: DataFrame, window: DayRange, table: DayPartitionedTable
) -> DataFrame:
    """Apply ``updates`` to a table built over ``window`` and return change counts for every day.

    Only partitions containing a chat's latest update or a superseded chat are rewritten, and their
    facts for other chats are retained. New facts use the chatbot steps and orders of the whole
    window, so the result matches a full rebuild if the table was built from the same ``sources``.
    """
    table.recover()
    latest_updates = materialize(get_latest_updates(updates), "winners")
    affected_chats = union_all(
        [latest_updates, get_superseded_chats(sources.chat_history, latest_updates)]
    )
    days = collect_distinct_days(affected_chats.filter(window.covers()))

    facts_before = materialize(table.read(days), "facts_before")
    should_recompute = build_bloom_filter(latest_updates.select(*CHAT_KEY))
    chats = apply_updates(sources.chat_history.filter(should_recompute), latest_updates)
    chats = materialize(chats.filter(col("dt").isin(*days)), "redone_chats")
    repair_facts(
        table, should_recompute, counted_facts(sources.with_chats(chats), window), days
    )

    unchanged_by_day = table.read(set(table.days()) - set(days)).groupBy("dt")
    unchanged_counts = unchanged_by_day.agg(
        count("*").alias("rows_before"), count("*").alias("rows_after")
    )
    return union_all(
        [compare_days(facts_before, table.read(days)), unchanged_counts]
    ).fillna(0)


def restate_late_days(
    spark: SparkSession, data_dir: str, window: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the fact table, apply late chat updates, and return per-day change counts."""
    sources = Sources.read(spark, data_dir)
    table = fact_table(spark)
    store_facts(sources, window, table)
    return restate(sources, read_table(spark, data_dir, "chat_updates"), window, table)
