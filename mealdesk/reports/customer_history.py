"""What was known about a customer at the moment when their chat reached an agent."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct, when

from mealdesk.functions.ratings import csat_score
from mealdesk.functions.segments import is_known_user
from mealdesk.operators.joins import union_all
from mealdesk.operators.sequences import RunningAggregate, with_running_aggregates
from mealdesk.plans.chats import CHAT_IDS, agent_chats, filter_agent_chats
from mealdesk.plans.orders import with_order_times
from mealdesk.session import estimate_partitions
from mealdesk.sources.tables import read_tables

_COUNT_COLUMNS = ["placed_orders", "rejected_orders", "late_orders", "earlier_sessions"]

# Each order or chat puts at most six narrow rows on the timeline.
SOURCE_ROWS_PER_TASK = 100_000


def _get_first_event_times(chats: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order or session of a known customer, when it began to count in each of the counts."""
    delivered_late = when(
        col("delivered_at") >= col("est_del_time"), col("delivered_at")
    )
    of_orders = (
        with_order_times(orders.dropna(subset="tab_id"))
        .groupBy("user_id", "tab_id")
        .agg(
            F.min("created_at").alias("placed_orders"),
            F.min("rejected_at").alias("rejected_orders"),
            F.min(delivered_late).alias("late_orders"),
        )
    )
    of_sessions = (
        chats.dropna(subset="session_id")
        .groupBy("user_id", "session_id")
        .agg(F.min("assigned_at").alias("earlier_sessions"))
    )
    return union_all([of_orders, of_sessions]).filter(is_known_user())


def customer_history_at_contact(
    spark: SparkSession, data_dir: str, recent: timedelta = timedelta(days=60)
) -> DataFrame:
    """Each agent chat with its customer's record at assignment, for routing and goodwill.

    It counts the orders placed, rejected and delivered late, and the sessions begun, from
    ``recent`` before the assignment until just before it. ``last_csat`` is the latest rating before
    it, however old; of tied ones the lowest. All are null without a known customer or a time.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    handled = filter_agent_chats(chats)

    def change(after: timedelta, by: int) -> Column:
        return struct((col("since") + after).alias("at"), lit(by).alias("change"))

    changes = (
        _get_first_event_times(handled, orders)
        .unpivot("user_id", _COUNT_COLUMNS, "kind", "since")
        .dropna()
        .select(
            "user_id",
            "kind",
            inline(array(change(timedelta(0), 1), change(recent, -1))),
        )
    )
    ratings = (
        handled.filter(is_known_user())
        .select(
            "user_id", col("rated_at").alias("at"), (-csat_score()).alias("lowness")
        )
        .dropna()
        .distinct()
        .select("user_id", "at", struct("at", "lowness").alias("rating"))
    )
    contacts = agent_chats(chats).select(
        *CHAT_IDS, when(is_known_user(), col("assigned_at")).alias("at")
    )

    totals = {
        name: RunningAggregate(
            F.sum, when(col("kind") == name, col("change")).otherwise(0)
        )
        for name in _COUNT_COLUMNS
    }
    totals["rating"] = RunningAggregate(F.max, col("rating"))
    # A chat comes before what happens at its very moment. Only chats have a dt.
    timeline = union_all([contacts, changes, ratings])
    chats_first = [asc_nulls_last("dt")]
    partitions = estimate_partitions(
        spark, orders.count() + chats.count(), SOURCE_ROWS_PER_TASK
    )
    return (
        with_running_aggregates(
            timeline, ["user_id"], "at", totals, chats_first, partitions=partitions
        )
        .filter(col("dt").isNotNull())
        .select(*CHAT_IDS, *_COUNT_COLUMNS, (-col("rating.lowness")).alias("last_csat"))
    )
