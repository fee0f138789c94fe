"""Enrich chats with order details, customer segments and the order's lifecycle stage."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from mealdesk.functions.milestones import MILESTONE_SOURCES
from mealdesk.functions.segments import (
    bucket_order_value,
    default_segment,
    delivery_mode,
    karma_segment,
    reached_flag,
)
from mealdesk.functions.stages import classify_stage
from mealdesk.operators.copies import count_duplicates, restore_duplicates
from mealdesk.operators.joins import left_join
from mealdesk.plans.chats import CHAT_IDS, agent_chats
from mealdesk.plans.orders import with_order_times
from mealdesk.sources.schemas import CHAT_FACTS, CHAT_HISTORY, ORDER_HISTORY
from mealdesk.sources.tables import read_tables

# Order columns required for segments, and for the lifecycle stage and SLA breach, respectively.
SEGMENT_INPUTS = [
    *("order_user_id", "user_karma_score", "ps_segment", "logistics_partner_id"),
    *("rider_assigned_at", "linked_at", "user_paid_amount"),
]
LIFECYCLE_INPUTS = [
    *MILESTONE_SOURCES,
    *("rejected_at", "order_status", "logistics_partner_id"),
    *("est_pickup_time", "est_ddt", "est_del_time"),
]

# The fact table needs both sets, plus the order columns it passes through.
_ORDER_OUTPUT_COLUMNS = sorted(
    (set(ORDER_HISTORY.names) & set(CHAT_FACTS.names)) - set(CHAT_HISTORY.names)
)
FACT_INPUTS = list(
    dict.fromkeys([*_ORDER_OUTPUT_COLUMNS, *SEGMENT_INPUTS, *LIFECYCLE_INPUTS])
)


def order_details(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return distinct order details for joining to chats, with duplicates counted in ``copies``.

    Includes milestones, deadlines, ``order_user_id``, ``order_status`` and the other order columns,
    or only ``tab_id`` and ``columns`` if given. ``has_order`` is always true.
    """
    details = with_order_times(orders.drop("dt")).drop(
        "pickup_eta", "kpt", "edt", "ddt"
    )
    details = details.withColumnsRenamed(
        {"user_id": "order_user_id", "status": "order_status"}
    )
    projected = details if columns is None else details.select("tab_id", *columns)
    return count_duplicates(projected).withColumn("has_order", lit(True))


def enrich_with_orders(
    chats: DataFrame, orders: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Left join distinct agent chats to the output of ``order_details``.

    Multiple order rows fan out a chat. Identical ones yield a single row, counted in ``copies``.
    """
    details = order_details(orders, columns)
    return left_join(agent_chats(chats), details, ["tab_id"], row_keys=chats)


def with_segments(chat_orders: DataFrame) -> DataFrame:
    """Add customer segments, delivery mode, value bucket and order progress at chat landing time.

    For chats with no matching order, ``karma_score`` is 'uncategorized' and the rest are null.
    """
    return chat_orders.withColumns(_segment_columns())


@cache
def _segment_columns() -> dict[str, Column]:
    order_exprs = {
        "ps_segment": default_segment(),
        "driver_partner": delivery_mode(),
        "fe_assigned_flag": reached_flag("rider_assigned_at"),
        "order_acceptance_flag": reached_flag("linked_at"),
        "order_value_bucket": bucket_order_value(col("user_paid_amount")),
    }
    columns = {
        name: when(col("has_order"), value) for name, value in order_exprs.items()
    }
    return {"karma_score": karma_segment(), **columns}


def with_order_stage(chat_orders: DataFrame) -> DataFrame:
    """Add ``order_stage``: the order's lifecycle stage when the chat was assigned to an agent."""
    return chat_orders.withColumn("order_stage", _stage_at_assignment())


@cache
def _stage_at_assignment() -> Column:
    return classify_stage(col("assigned_at"))


def chat_order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent chat with the segments of its order."""
    tables = read_tables(spark, data_dir, "chat_history", "order_history")
    segments = with_segments(enrich_with_orders(*tables, SEGMENT_INPUTS)).select(
        *CHAT_IDS,
        "karma_score",
        "ps_segment",
        "driver_partner",
        "fe_assigned_flag",
        "order_acceptance_flag",
        "order_value_bucket",
        "copies",
    )
    return restore_duplicates(segments)


def read_staged_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all agent chats with order lifecycle, stage and ``copies``, with no lookback limit."""
    tables = read_tables(spark, data_dir, "chat_history", "order_history")
    return with_order_stage(enrich_with_orders(*tables, LIFECYCLE_INPUTS))


def chat_order_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent chat with the lifecycle stage of its order at assignment."""
    chats_with_stage = read_staged_chats(spark, data_dir)
    return restore_duplicates(
        chats_with_stage.select(*CHAT_IDS, "order_stage", "copies")
    )
