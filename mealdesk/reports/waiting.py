"""Reports on support queue depth and response times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    hour,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from mealdesk.functions.columns import sum_if
from mealdesk.functions.times import MICROSECOND, midnight, units_between, whole_seconds
from mealdesk.operators.joins import union_all
from mealdesk.operators.percentiles import summarize_histogram
from mealdesk.plans.chats import agent_chats
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, parse_day
from mealdesk.sources.tables import read_table


def queue_depth(
    spark: SparkSession,
    data_dir: str,
    period: DayRange = REPORTING_PERIOD,
    step: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Snapshot the queue every ``step``: waiting chats, in-progress chats and the longest wait.

    Instead of being exploded across the snapshots it spans, a chat emits +1 on entering a state
    and -1 on leaving it. The deltas are aggregated, so the windows process one row per snapshot.
    """
    period_start = midnight(lit(parse_day(period.start)))
    snapshot_count = timedelta(days=len(period)) // step

    def build_delta(
        time_col: str,
        waiting: Column | int,
        in_progress: Column | int,
        wait_start: Column,
    ) -> Column:
        next_snapshot_id = units_between(
            period_start, col(time_col) + (step - MICROSECOND), step
        )
        return struct(
            least(greatest(next_snapshot_id, lit(0)), lit(snapshot_count)).alias("id"),
            lit(waiting).alias("waiting"),
            lit(in_progress).alias("in_progress"),
            wait_start.alias("since"),
        )

    waited = (col("landed_at") < col("assigned_at")).cast("int")
    handled = (col("assigned_at") < col("resolved_at")).cast("int")
    chat_deltas = array(
        build_delta("landed_at", waited, 0, lit(None)),
        build_delta(
            "assigned_at", -waited, handled, when(waited == 1, col("landed_at"))
        ),
        build_delta("resolved_at", 0, -handled, lit(None)),
    )
    chats = agent_chats(read_table(spark, data_dir, "chat_history"))

    # If any chat is waiting at a snapshot, the longest active wait is the earliest-starting one
    # among those that end after the snapshot.
    cumulative_window = Window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lookahead_window = Window.orderBy(desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    longest_wait = when(col("waiting") > 0, whole_seconds("since", "mark"))
    return (
        union_all([chats.select(inline(chat_deltas)), spark.range(snapshot_count)])
        .groupBy("id")
        .agg(
            F.sum(zeroifnull("waiting")).alias("waiting"),
            F.sum(zeroifnull("in_progress")).alias("in_progress"),
            F.min("since").alias("since"),
        )
        .withColumns(
            {
                "mark": period_start + col("id") * lit(step),
                "waiting": F.sum("waiting").over(cumulative_window),
                "in_progress": F.sum("in_progress").over(cumulative_window),
                "since": F.min("since").over(lookahead_window),
            }
        )
        .filter(col("id") < snapshot_count)
        .select(
            "mark", "waiting", "in_progress", longest_wait.alias("longest_wait_seconds")
        )
    )


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of first response time in seconds, by channel and hour of day."""
    histogram = (
        agent_chats(read_table(spark, data_dir, "chat_history"))
        .filter(col("landed_at").isNotNull() & (col("frt") >= 0))
        .groupBy("channel_id", hour("landed_at").alias("hour_of_day"), "frt")
        .count()
    )
    group_cols = ["channel_id", "hour_of_day"]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    within_minute_count = sum_if(col("frt") <= 60, "count")
    return summarize_histogram(
        histogram,
        group_cols,
        "frt",
        percentiles,
        F.sum("count").alias("chats"),
        F.max("frt").alias("max_frt"),
        (within_minute_count / F.sum("count")).alias("within_minute_share"),
    ).select(*group_cols, "chats", *percentiles, "max_frt", "within_minute_share")
