"""Order milestone quality checks: source agreement and reasons for missing order stages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from mealdesk.functions.columns import all_present, first_match
from mealdesk.functions.milestones import MILESTONE_SOURCES
from mealdesk.functions.segments import has_delivery_partner, is_self_delivered
from mealdesk.functions.times import exact_seconds
from mealdesk.plans.chat_orders import read_staged_chats
from mealdesk.sources.tables import read_table


def milestone_source_agreement(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Measure coverage and agreement of primary and fallback sources per partner and milestone.

    ``mean_offset_seconds`` is the mean of the fallback minus the primary timestamp, over rows
    where both are present and agree within ``tolerance``. An offset biases every breach check
    that relies on the fallback.
    """

    def compare_sources(milestone: str, primary: str, fallback: str) -> Column:
        return struct(
            lit(milestone).alias("milestone"),
            col(primary).isNotNull().alias("in_primary"),
            col(fallback).isNotNull().alias("in_fallback"),
            exact_seconds(primary, fallback).alias("offset"),
        )

    comparisons = [
        compare_sources(name, *cols)
        for name, cols in MILESTONE_SOURCES.items()
        if len(cols) > 1
    ]
    in_primary = col("in_primary")
    in_fallback = col("in_fallback")
    within_tolerance = F.abs("offset") <= tolerance.total_seconds()
    return (
        read_table(spark, data_dir, "order_history")
        .select("logistics_partner_id", inline(array(*comparisons)))
        .groupBy("logistics_partner_id", "milestone")
        .agg(
            count_if(~in_primary & ~in_fallback).alias("unrecorded"),
            count_if(in_primary & ~in_fallback).alias("primary_only"),
            count_if(~in_primary & in_fallback).alias("fallback_only"),
            count_if(within_tolerance).alias("agreeing"),
            count_if(~within_tolerance).alias("disagreeing"),
            avg(when(within_tolerance, col("offset"))).alias("mean_offset_seconds"),
        )
    )


def unstaged_chat_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's fact rows with an order stage, and those without one by reason."""

    def is_partner_milestone_missing(milestone: str) -> Column:
        return has_delivery_partner() & col(milestone).isNull()

    assigned_at = col("assigned_at")
    has_known_delivery_mode = coalesce(
        has_delivery_partner() | is_self_delivered(), lit(False)
    )
    reason = first_match(
        [
            (col("order_stage").isNotNull(), "staged"),
            (col("has_order").isNull(), "no_order"),
            (assigned_at.isNull(), "no_chat_time"),
            (assigned_at <= col("created_at"), "chat_before_order"),
            (~all_present("created_at", "linked_at"), "no_acceptance"),
            (~has_known_delivery_mode, "unknown_partner"),
            (is_partner_milestone_missing("rider_assigned_at"), "no_rider_assignment"),
            (is_partner_milestone_missing("picked_at"), "no_pickup"),
            (
                is_partner_milestone_missing("arrived_at")
                & (assigned_at < col("picked_at")),
                "no_arrival",
            ),
            (~all_present("est_ddt", "est_del_time"), "no_estimate"),
            (is_partner_milestone_missing("delivered_at"), "no_delivery"),
        ]
    ).otherwise("on_a_boundary")
    return (
        read_staged_chats(spark, data_dir)
        .groupBy("dt", reason.alias("reason"))
        .agg(F.sum("copies").alias("fact_rows"))
        .withColumn(
            "share",
            col("fact_rows") / F.sum("fact_rows").over(Window.partitionBy("dt")),
        )
    )
