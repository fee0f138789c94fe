"""Column-level change statistics for the chat update feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from mealdesk.functions.columns import sum_if
from mealdesk.jobs.updates import get_latest_updates
from mealdesk.operators.copies import count_duplicates
from mealdesk.operators.joins import lookup
from mealdesk.plans.chats import CHAT_KEY
from mealdesk.sources.tables import read_tables


def chat_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chat column, count the updated rows where it is filled, changed or set to null.

    This shows which columns in recent partitions are still subject to change.
    """
    history, updates = read_tables(spark, data_dir, "chat_history", "chat_updates")
    latest_updates = get_latest_updates(updates).select(
        *CHAT_KEY, struct("*").alias("new")
    )

    def diff_column(name: str) -> Column:
        old, new = col(name), col("new")[name]
        return struct(
            lit(name).alias("column_name"),
            (old.isNull() & new.isNotNull()).alias("filled"),
            (old != new).alias("altered"),
            (old.isNotNull() & new.isNull()).alias("erased"),
        )

    columns = history.drop(*CHAT_KEY).columns
    return (
        lookup(count_duplicates(history), latest_updates, CHAT_KEY, "inner")
        .select("copies", inline(array(*map(diff_column, columns))))
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("replaced_rows"),
            *(
                sum_if(change, "copies").alias(change)
                for change in ("filled", "altered", "erased")
            ),
        )
    )
