"""Single-pass, bounded-memory sketch estimates of metrics whose exact values need a shuffle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from mealdesk.functions.columns import all_present
from mealdesk.functions.milestones import milestone
from mealdesk.functions.times import day_of, week_start, whole_seconds
from mealdesk.operators.joins import union_all
from mealdesk.plans.bot_steps import filter_issue_nodes
from mealdesk.sources.tables import read_table, read_tables
from mealdesk.sources.workspace import new_scratch_path

# 2 ** 14 HyperLogLog registers take about 8 kB and give a standard error of 0.8%.
_USER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the error in an ID's count is below 0.03% of the total row count.
_TRACKED_IDS = 10_000

# Limits the fan-in of both merge levels to about a thousand, given a million sketches.
_MERGE_GROUPS = 1_024

HEAVY_KEY_FIELDS = [
    ("bot_events", "user_id"),
    ("bot_events", "tab_id"),
    ("chat_history", "tab_id"),
    ("order_history", "res_id"),
]


def build_daily_user_sketches(events: DataFrame, issue_nodes: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL ``sketch`` of users per issue node and day."""
    return (
        filter_issue_nodes(
            events.filter(all_present("user_id", "created_at")), issue_nodes
        )
        .groupBy("node", day_of("created_at").alias("day"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_user_sketches`` output into daily, weekly and overall estimates."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    periods = array(
        build_period("day", col("day")),
        build_period("week", week_start("day")),
        build_period("all", lit(None)),
    )
    return (
        sketches.select("*", inline(periods))
        .groupBy("node", "grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def approx_distinct_bot_users(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct users per issue and period."""
    sketches = build_daily_user_sketches(
        *read_tables(spark, data_dir, "bot_events", "issue_nodes")
    )
    path = output_path or new_scratch_path(spark, "user_sketches")
    sketches.write.parquet(path)
    return roll_up_user_sketches(spark.read.schema(sketches.schema).parquet(path))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery time in seconds, per city and week."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    delivered_at = milestone("delivered_at")
    delivery_seconds = whole_seconds("created_at", delivered_at)
    estimates = percentile_approx(
        delivery_seconds, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "order_history")
        .filter(delivered_at >= col("created_at"))
        .groupBy("city_name", week_start("created_at").alias("week_start"))
        .agg(
            count("*").alias("order_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values of ``column`` estimated to make up at least ``min_share`` of its non-null rows.

    Each input split produces a sketch. A two-level merge keeps any one task from receiving all
    of them.
    """
    max_tracked = lit(_TRACKED_IDS)
    top_k = lit(math.ceil(1 / min_share))
    sketch = call_function("approx_top_k_accumulate", col(column), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        df.filter(col(column).isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .agg(top_items.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find hot user, order and restaurant keys, such as shared accounts and test orders."""
    return union_all(
        find_heavy_hitters(
            read_table(spark, data_dir, table), column, min_share
        ).select(lit(f"{table}.{column}").alias("field"), "*")
        for table, column in HEAVY_KEY_FIELDS
    )
