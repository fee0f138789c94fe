"""Spike detection for hourly chat volume per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, sqrt, unix_date, zeroifnull

from mealdesk.functions.times import day_of, hour_start
from mealdesk.operators.joins import lookup
from mealdesk.plans.chats import agent_chats
from mealdesk.sources.tables import read_tables


def chat_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    deviations: int = 3,
    min_chats: int = 5,
) -> DataFrame:
    """Compare each city's hourly chat count with the same hour of the preceding ``baseline_days``.

    An hour is a spike if it has at least ``min_chats`` and is strictly more than ``deviations``
    standard deviations above the mean. The comparison uses exact integer arithmetic, so a count
    equal to that threshold is never flagged.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    order_cities = (
        orders.groupBy("tab_id").agg(F.min("city_name").alias("city_name")).dropna()
    )
    hourly_counts = (
        agent_chats(chats)
        .filter(col("assigned_at").isNotNull())
        .transform(lookup, order_cities, ["tab_id"], "inner")
        .groupBy("city_name", hour_start("assigned_at").alias("hour_start"))
        .agg(F.count("*").alias("chats"))
    )
    baseline_window = (
        Window.partitionBy("city_name", hour("hour_start"))
        .orderBy(unix_date(day_of("hour_start")))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("chats").cast("decimal(15, 0)")
    baseline_sum = zeroifnull(F.sum(count).over(baseline_window))
    sum_of_squares = zeroifnull(F.sum(count * count).over(baseline_window))

    # Scale the excess over the mean by baseline_days, and the variance by baseline_days squared.
    scaled_excess = count * baseline_days - baseline_sum
    scaled_variance = sum_of_squares * baseline_days - baseline_sum * baseline_sum
    is_spike = (
        (count >= min_chats)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > scaled_variance * deviations**2)
    )
    return hourly_counts.withColumns(
        {
            "baseline_mean": baseline_sum.cast("double") / baseline_days,
            "baseline_sd": sqrt(scaled_variance) / baseline_days,
            "is_spike": is_spike,
        }
    )
