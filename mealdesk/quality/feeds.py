"""Source feed health checks: column profiles, gaps between events, and arrival lag."""

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    format_string,
    lit,
    posexplode,
    struct,
    trim,
)

from mealdesk.functions.columns import sum_if
from mealdesk.functions.times import day_of, from_dt, whole_seconds
from mealdesk.operators.copies import count_duplicates
from mealdesk.operators.joins import union_all
from mealdesk.operators.sequences import with_lag_lead
from mealdesk.sources.schemas import TEXT
from mealdesk.sources.tables import read_table

DATED_SOURCES = ["chat_history", "order_history", "bot_events"]

# Maps each feed to its source table and the timestamp column used to detect activity.
FEEDS = {
    "chat_assigned": ("chat_history", "assigned_at"),
    "chat_rated": ("chat_history", "rated_at"),
    "order_created": ("order_history", "created_at"),
    "bot_step": ("bot_events", "created_at"),
}


def _count_values(df: DataFrame) -> Iterator[DataFrame]:
    """Count the occurrences of each distinct value per day and column.

    Columns of the same type are processed in one pass. Day and column are part of every value's
    grouping key, so they are encoded as integers for the aggregation.
    """
    columns_by_type = defaultdict(list)
    for field in df.drop("dt").schema:
        columns_by_type[field.dataType].append(field.name)
    for data_type, names in columns_by_type.items():
        exploded_values = posexplode(array(*names)).alias("place", "value")
        is_blank = trim("value") == "" if data_type == TEXT else lit(False)
        yield count_duplicates(
            df.select(col("dt").cast("int"), exploded_values)
        ).select(
            "dt",
            lit(names)[col("place")].alias("column_name"),
            "copies",
            col("value").isNull().alias("is_null"),
            is_blank.alias("is_blank"),
        )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, blank and distinct counts per day and column."""
    return (
        union_all(_count_values(df))
        .groupBy("dt", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            sum_if("is_null", "copies").alias("null_count"),
            sum_if("is_blank", "copies").alias("blank_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
        .withColumn("dt", format_string("%08d", "dt"))
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the dated sources to detect feeds that send nulls or constants."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("source"), "*"
        )
        for name in DATED_SOURCES
    )


def feed_silence_gaps(
    spark: SparkSession, data_dir: str, long_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find the longest gap between consecutive events per feed and day.

    This catches outages that an end-of-day freshness check would miss. A gap is attributed to the
    day it starts, and ties are broken by earliest start.
    """
    events = union_all(
        read_table(spark, data_dir, table).select(
            lit(feed).alias("feed"), col(ts).alias("at")
        )
        for feed, (table, ts) in FEEDS.items()
    )
    gaps = with_lag_lead(
        events.dropna().distinct(), ["feed"], "at", {"next": 1}, ["at"]
    )
    duration = col("next.at") - col("at")
    sort_key = struct(-duration, col("at").alias("start"), col("next.at").alias("end"))
    return (
        gaps.filter(col("next").isNotNull())
        .groupBy("feed", day_of("at").alias("day"))
        .agg(
            F.min(sort_key).alias("gap"),
            count_if(duration > long_gap).alias("long_gaps"),
        )
        .select(
            "feed",
            "day",
            col("gap.start").alias("gap_start"),
            col("gap.end").alias("gap_end"),
            whole_seconds("gap.start", "gap.end").alias("gap_seconds"),
            "long_gaps",
        )
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's distinct rows by arrival lag in days, to size the daily run's window."""
    lags = {
        "chat_history": date_diff(from_dt(), day_of("assigned_at")),
        "chat_updates": date_diff(day_of("received_at"), from_dt()),
        "order_history": date_diff(from_dt(), day_of("created_at")),
        "bot_events": date_diff(from_dt(), day_of("created_at")),
    }
    row_lags = union_all(
        read_table(spark, data_dir, name)
        .distinct()
        .select(lit(name).alias("source"), lag.alias("lag_days"))
        for name, lag in lags.items()
    )
    source_window = Window.partitionBy("source")
    cumulative_rows = F.sum("row_count").over(source_window.orderBy("lag_days"))
    return (
        row_lags.groupBy("source", "lag_days")
        .agg(count("lag_days").alias("row_count"))
        .filter(col("row_count") > 0)
        .withColumn(
            "cumulative_share", cumulative_rows / F.sum("row_count").over(source_window)
        )
    )
