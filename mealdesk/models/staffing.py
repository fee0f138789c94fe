"""Forecast agent chat volume for staffing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_diff,
    explode,
    hour,
    lit,
    percentile,
    sequence,
    sqrt,
    weekday,
    zeroifnull,
)

from mealdesk.functions.columns import all_present
from mealdesk.functions.times import day_of, hour_start, midnight
from mealdesk.plans.chats import agent_chats
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, parse_day
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import materialize

LAST_WEEK = DayRange.ending(REPORTING_PERIOD.end, 7)

_LATEST_WEIGHT = 1_000


def forecast_hourly_chats(
    spark: SparkSession,
    data_dir: str,
    horizon: DayRange = LAST_WEEK,
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast agent chat volume per channel and hour of ``horizon`` from all earlier chats.

    Each daily total is the weighted median of past non-empty days on the same weekday, falling back
    to all past non-empty days. The median is robust to one-off spikes and missing data. Totals are
    allocated by hour and channel share. A day's weight decays exponentially with a half-life of
    ``half_life_days``, but never reaches zero.
    """
    hourly_counts = (
        agent_chats(read_table(spark, data_dir, "chat_history"))
        .filter(all_present("channel_id", "assigned_at"))
        .groupBy("channel_id", hour_start("assigned_at").alias("hour_start"))
        .count()
        .transform(materialize, "hourly_chats")
    )
    day = day_of("hour_start")
    age_days = date_diff(lit(parse_day(horizon.start)), day)
    weight = 1 + _LATEST_WEIGHT * F.pow(lit(0.5), age_days / half_life_days)
    history = hourly_counts.filter(age_days > 0).withColumn("weight", weight)

    def compute_shares(group_col: Column, output_col: str) -> DataFrame:
        volume = F.sum(col("count") * col("weight")).alias("chats")
        share = col("chats") / F.sum("chats").over(Window.partitionBy())
        return (
            history.groupBy(group_col)
            .agg(volume)
            .withColumn(output_col, share)
            .drop("chats")
        )

    # Downweight low-volume days, so a few misdated chats don't count as much as a full day.
    frequency = ceil(col("weight") * sqrt("chats"))
    weighted_median = percentile("chats", 0.5, frequency).alias("day_total")
    daily_counts = history.groupBy(day.alias("day"), "weight").agg(
        F.sum("count").alias("chats")
    )
    weekday_totals = daily_counts.groupBy(weekday("day").alias("weekday")).agg(
        weighted_median
    )
    day_total = coalesce("day_total", daily_counts.agg(weighted_median).scalar())
    hours_ahead = explode(sequence(lit(0), lit(24 * len(horizon) - 1)))
    first_hour = midnight(lit(parse_day(horizon.start)))
    forecast = day_total * col("hour_share") * col("channel_share")
    return (
        compute_shares(col("channel_id"), "channel_share")
        .withColumn("ahead", hours_ahead)
        .withColumn("hour_start", first_hour + col("ahead") * lit(timedelta(hours=1)))
        .withColumns({"weekday": weekday(day), "hour": hour("hour_start")})
        .join(weekday_totals, "weekday", "left")
        .join(
            compute_shares(hour("hour_start").alias("hour"), "hour_share"),
            "hour",
            "left",
        )
        .join(hourly_counts, ["channel_id", "hour_start"], "left")
        .select(
            "channel_id",
            "hour_start",
            zeroifnull("count").alias("actual"),
            zeroifnull(forecast).alias("forecast"),
        )
    )
