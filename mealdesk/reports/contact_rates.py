"""Support contact rates by order segment and lateness, and time to first contact."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    product,
    zeroifnull,
)

from mealdesk.functions.columns import all_present, clamp, non_negative
from mealdesk.functions.times import exact_seconds, units_between
from mealdesk.operators.joins import lookup, union_all
from mealdesk.plans.chats import agent_chats, get_assignment_times, filter_agent_chats
from mealdesk.plans.orders import with_order_times
from mealdesk.sources.tables import read_tables

SEGMENT_DIMENSIONS = ["city_name", "platform", "payment_method_type", "ps_segment"]

# Lateness buckets in minutes; the first and last are open-ended.
LATENESS_BANDS = range(-30, 61, 5)


def contact_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with chatbot or agent contact and compute the agent contact rate per segment.

    An order with conflicting rows is counted once under each of its dimension values.
    """
    chats, orders, events = read_tables(
        spark, data_dir, "chat_history", "order_history", "bot_events"
    )
    contacts = union_all(
        [
            events.select("tab_id", lit(False).alias("by_agent")),
            filter_agent_chats(chats).select("tab_id", lit(True).alias("by_agent")),
        ]
    )
    channels = contacts.groupBy("tab_id").agg(
        bool_or(~col("by_agent")).alias("bot"), bool_or("by_agent").alias("agent")
    )
    return (
        orders.filter(col("tab_id").isNotNull())
        .select("tab_id", *SEGMENT_DIMENSIONS)
        .distinct()
        .transform(lookup, channels, ["tab_id"])
        .unpivot(["tab_id", "bot", "agent"], SEGMENT_DIMENSIONS, "dimension", "value")
        .distinct()
        .groupBy("dimension", "value")
        .agg(
            count("*").alias("order_count"),
            count_if("bot").alias("bot_orders"),
            count_if("agent").alias("agent_orders"),
            count_if(col("bot") & ~col("agent")).alias("bot_only_orders"),
        )
        .withColumn("contact_rate", col("agent_orders") / col("order_count"))
    )


def contact_rate_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent contact rate, chat count and handle time per delivery lateness bucket."""
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    width = LATENESS_BANDS.step
    bucket = (
        floor(F.max(exact_seconds("est_del_time", "delivered_at")) / (60 * width))
        * width
    )
    clamped_bucket = clamp(bucket, LATENESS_BANDS[0], LATENESS_BANDS[-1]).cast("int")
    lateness = (
        with_order_times(orders)
        .filter(all_present("tab_id", "delivered_at", "est_del_time"))
        .groupBy("tab_id")
        .agg(clamped_bucket.alias("late_from_minutes"))
    )
    chat_totals = (
        agent_chats(chats)
        .groupBy("tab_id")
        .agg(
            count("*").alias("chats"),
            F.sum(non_negative("aht")).alias("handle_seconds"),
        )
    )
    return (
        lateness.join(chat_totals, "tab_id", "left")
        .groupBy("late_from_minutes")
        .agg(
            count("*").alias("order_count"),
            count("chats").alias("contacted"),
            (count("chats") / count("*")).alias("contact_rate"),
            F.sum(zeroifnull("chats")).alias("chats"),
            F.sum(zeroifnull("handle_seconds")).alias("handle_seconds"),
        )
    )


def time_to_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of time from order creation to first chat.

    Orders delivered or rejected before any contact are right-censored. The unpartitioned windows
    process only one row per minute of wait time.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    order_intervals = (
        orders.filter(col("tab_id").isNotNull())
        .groupBy("tab_id")
        .agg(
            F.min("created_at").alias("start"),
            F.min(least("delivered_at", "complete_at", "rejected_at")).alias("end"),
        )
        .filter(col("end") >= col("start"))
    )
    first_contacts = (
        lookup(get_assignment_times(chats), order_intervals, ["tab_id"], "inner")
        .filter(col("assigned_at").between(col("start"), col("end")))
        .groupBy("tab_id")
        .agg(F.min("assigned_at").alias("contact_at"))
    )
    wait_minute = units_between(
        "start", coalesce("contact_at", "end"), timedelta(minutes=1)
    )
    at_risk = F.sum("leaving").over(Window.orderBy(desc("wait_minute")))
    conditional_survival = 1 - col("contacted") / col("at_risk")
    return (
        order_intervals.join(first_contacts, "tab_id", "left")
        .groupBy(wait_minute.alias("wait_minute"))
        .agg(count("*").alias("leaving"), count("contact_at").alias("contacted"))
        .select(
            "wait_minute",
            at_risk.alias("at_risk"),
            "contacted",
            (col("leaving") - col("contacted")).alias("closed"),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(Window.orderBy("wait_minute")),
        )
    )
