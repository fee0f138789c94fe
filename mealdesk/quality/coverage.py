"""Diagnose missing partitions, duplicate rows and unmatched orders from the fact table sources."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from mealdesk.operators.copies import count_duplicates
from mealdesk.plans.chats import CHAT_KEY, agent_chats, filter_agent_chats, has_chat_key
from mealdesk.plans.validation import (
    NIGHTLY_RULES,
    count_order_rows,
    compute_daily_metrics,
    with_fact_counts,
    with_missing_days,
    with_quality_flags,
)
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.tables import (
    ORDER_LOOKBACK_DAYS,
    read_tables,
    scan_lookback,
    scan_window,
)


def calendar_quality_report(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Run the daily quality checks for every calendar day in ``period``.

    Unlike in the nightly validation, days with no fact rows are reported as failures, and
    timestamps after the cutoff pass the freshness checks.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    order_counts = count_order_rows(scan_lookback(orders, period))
    metrics = compute_daily_metrics(
        with_fact_counts(agent_chats(scan_window(chats, period)), order_counts)
    )
    rules = replace(NIGHTLY_RULES, allow_after_cutoff=True)
    return with_quality_flags(with_missing_days(metrics, period), rules)


def duplicate_chat_keys(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the chat keys that produce excess rows in the fact table.

    Multiple ``versions`` indicate conflicting chat rows, and more ``fact_rows`` than versions
    indicate duplicate orders. All rows with an incomplete key count as ``surplus``.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    versions = count_duplicates(filter_agent_chats(chats))
    return (
        with_fact_counts(versions, count_order_rows(scan_lookback(orders, period)))
        .groupBy("dt", *CHAT_KEY)
        .agg(
            F.sum("copies").alias("source_rows"),
            count("*").alias("versions"),
            F.sum("fact_rows").alias("fact_rows"),
        )
        .withColumn("surplus", col("fact_rows") - has_chat_key().cast("int"))
        .filter(col("surplus") > 0)
    )


def unmatched_chat_reasons(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Count agent chats per day by order match status, with a reason for unmatched chats."""
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    in_lookback = period.with_lookback(ORDER_LOOKBACK_DAYS).covers()
    order_states = orders.groupBy("tab_id").agg(
        bool_or(in_lookback).alias("in_reach"),
        bool_or(in_lookback & col("clubbing_flag").isNotNull()).alias("has_data"),
    )
    reason = (
        when(col("tab_id").isNull(), "no_order_id")
        .when(col("in_reach").isNull(), "unknown_order")
        .when(~col("in_reach"), "outside_lookback")
        .when(~col("has_data"), "flag_missing")
        .otherwise("matched")
    )
    return (
        agent_chats(chats)
        .groupBy("dt", "tab_id")
        .count()
        .join(order_states, "tab_id", "left")
        .groupBy("dt", reason.alias("reason"))
        .agg(F.sum("count").alias("chats"), count("tab_id").alias("order_ids"))
        .withColumn(
            "share", col("chats") / F.sum("chats").over(Window.partitionBy("dt"))
        )
    )
