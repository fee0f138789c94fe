"""Measure drift between daily runs and a backfill, and in the weekly issue distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    date_diff,
    date_sub,
    exists,
    explode,
    lag,
    ln,
    map_from_entries,
    min_by,
    sequence,
    size,
    struct,
    try_element_at,
    zeroifnull,
)

from mealdesk.functions.columns import sum_if
from mealdesk.functions.times import from_dt, to_dt, week_start
from mealdesk.operators.joins import lookup
from mealdesk.plans.bot_steps import asof_latest_node, filter_issue_nodes, issue_trail
from mealdesk.plans.chats import agent_chats, may_be_contacted
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, shift_day
from mealdesk.sources.tables import ORDER_LOOKBACK_DAYS, Sources, read_tables


def run_window_drift(
    spark: SparkSession,
    data_dir: str,
    period: DayRange = REPORTING_PERIOD,
    num_days: int = 2,
) -> DataFrame:
    """Count, per day, the nodes and orders that daily runs miss or change versus a full backfill.

    Each partition is last written by the daily run whose window starts on that day. All runs are
    simulated at once by replicating each chatbot event for every run that reads it.
    """
    sources = Sources.read(spark, data_dir)
    full = sources.for_run(period)
    rolling = sources.for_run(
        DayRange(period.start, shift_day(period.end, num_days - 1))
    )

    run_starts = sequence(date_sub("day", num_days - 1), "day")
    events_by_run = (
        rolling.bot_events.withColumn("day", from_dt())
        .withColumn("day", explode(run_starts))
        .drop("dt")
    )
    order_days = rolling.order_history.groupBy("tab_id").agg(
        collect_set(from_dt()).alias("days")
    )
    is_candidate = may_be_contacted(full.chat_history)
    full_trail = issue_trail(full.bot_events, full.issue_nodes).filter(is_candidate)
    rolling_trail = issue_trail(events_by_run, full.issue_nodes, ["day"]).filter(
        is_candidate
    )
    comparison = (
        agent_chats(full.chat_history)
        .groupBy(from_dt().alias("day"), "tab_id", "assigned_at")
        .count()
        .transform(asof_latest_node, full_trail)
        .withColumnRenamed("node", "full_node")
        .transform(asof_latest_node, rolling_trail, ["day"])
        .transform(lookup, order_days.filter(is_candidate), ["tab_id"])
    )

    def in_daily_window(order_day: Column) -> Column:
        return date_diff(order_day, "day").between(-ORDER_LOOKBACK_DAYS, num_days - 1)

    node = col("node")
    full_node = col("full_node")
    matched_in_full = to_dt(array_min("days")) <= period.end
    return comparison.groupBy(to_dt("day").alias("dt")).agg(
        F.sum("count").alias("chats"),
        sum_if(node.isNull() & full_node.isNotNull(), "count").alias("node_lost"),
        sum_if(node.isNotNull() & ~node.eqNullSafe(full_node), "count").alias(
            "node_changed"
        ),
        sum_if(matched_in_full & ~exists("days", in_daily_window), "count").alias(
            "order_lost"
        ),
    )


def issue_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week drift in chatbot issues and the issue with the largest increase.

    ``psi`` is the population stability index over all issue nodes, with add-one smoothing so that
    no share is zero.
    """
    events, issue_nodes = read_tables(spark, data_dir, "bot_events", "issue_nodes")
    weekly_counts = (
        filter_issue_nodes(events.filter(col("created_at").isNotNull()), issue_nodes)
        .distinct()
        .groupBy(week_start("created_at").alias("week_start"), "node")
        .count()
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("event_count"),
            map_from_entries(collect_list(struct("node", "count"))).alias("counts"),
        )
    )
    prev_week = lag(struct(*weekly_counts.columns)).over(Window.orderBy("week_start"))
    by_node = (
        weekly_counts.withColumn("before", prev_week)
        .filter(date_diff("week_start", "before.week_start") == 7)
        .withColumn("nodes", issue_nodes.agg(collect_list("node")).scalar())
        .withColumn("node", explode("nodes"))
    )

    curr_count = zeroifnull(try_element_at("counts", "node"))
    prev_count = zeroifnull(try_element_at("before.counts", "node"))
    curr_share = (curr_count + 1) / (col("event_count") + size("nodes"))
    prev_share = (prev_count + 1) / (col("before.event_count") + size("nodes"))
    return by_node.groupBy("week_start", "event_count").agg(
        F.sum((curr_share - prev_share) * ln(curr_share / prev_share)).alias("psi"),
        min_by("node", struct(prev_count - curr_count, "node")).alias("top_riser"),
    )
