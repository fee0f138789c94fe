"""Reports on agent chat volume, quality and concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from mealdesk.functions.columns import non_negative
from mealdesk.functions.ratings import csat_score
from mealdesk.functions.times import (
    EPOCH,
    MICROS_PER_SECOND,
    MICROSECOND,
    time_literal,
    units_between,
    week_start,
)
from mealdesk.operators.intervals import earliest_peak, count_open_intervals
from mealdesk.operators.joins import lookup
from mealdesk.plans.chats import agent_chats, filter_agent_chats
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import materialize


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily agent metrics: volume, speed, timely replies, reopens, CSAT and volume rank."""
    has_valid_reply_counts = col("good_irs").between(0, col("total_irs"))
    timely_replies = F.sum(when(has_valid_reply_counts, col("good_irs")).cast("double"))
    total_replies = F.sum(when(has_valid_reply_counts, col("total_irs")).cast("double"))
    scores = (
        agent_chats(read_table(spark, data_dir, "chat_history"))
        .groupBy("dt", "agent_id")
        .agg(
            count("*").alias("chats"),
            count_distinct("session_id").alias("sessions"),
            avg(non_negative("aht")).alias("mean_aht"),
            avg(non_negative("agent_frt")).alias("mean_agent_frt"),
            try_divide(timely_replies, total_replies).alias("timely_share"),
            count_if(col("reopen_flag") == 1).alias("reopened"),
            avg(csat_score()).alias("mean_csat"),
        )
    )
    return _with_volume_rank(materialize(scores, "agent_scores"))


def _with_volume_rank(scores: DataFrame) -> DataFrame:
    """Rank agents by chat count within each day.

    Only the distinct chat counts are sorted, so the sort stays small as the number of agents grows.
    """
    volume_window = Window.partitionBy("dt").orderBy(desc("chats"))
    higher_ranked_count = F.sum("count").over(volume_window) - col("count")
    ranks = (
        scores.groupBy("dt", "chats")
        .count()
        .select(
            "dt", "chats", (higher_ranked_count + 1).cast("int").alias("volume_rank")
        )
    )
    return lookup(scores, ranks, ["dt", "chats"])


def agent_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent chats and time with at least one open chat, per agent and day."""
    chats = agent_chats(read_table(spark, data_dir, "chat_history"))
    valid_chats = chats.filter(col("resolved_at") > col("assigned_at"))
    open_counts = count_open_intervals(
        valid_chats, ["agent_id", "dt"], "assigned_at", "resolved_at"
    )

    # Total duration is the sum of the end times minus the sum of the start times.
    micros = units_between(time_literal(EPOCH), "at", MICROSECOND).cast(
        "decimal(18, 0)"
    )
    net_chats_ended = col("closed") - col("opened")
    was_busy = col("open") + net_chats_ended > 0
    is_busy = col("open") > 0
    net_busy_periods_ended = was_busy.cast("int") - is_busy.cast("int")
    return open_counts.groupBy("agent_id", "dt").agg(
        F.sum("opened").alias("chats"),
        F.max("open").alias("peak_open"),
        earliest_peak().alias("peak_at"),
        (F.sum(micros * net_chats_ended).cast("double") / MICROS_PER_SECOND).alias(
            "chat_seconds"
        ),
        (
            F.sum(micros * net_busy_periods_ended).cast("double") / MICROS_PER_SECOND
        ).alias("busy_seconds"),
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` chats per agent and week for quality review.

    The chats with the lowest hashes are selected, so the sample is deterministic for a given input
    and ``seed``. Spark keeps only ``size`` rows per group before the ranking shuffle.
    """
    group_key = ["agent_id", "week_start"]
    chat_key = ["session_id", "assigned_at"]
    candidates = (
        filter_agent_chats(read_table(spark, data_dir, "chat_history"))
        .select("agent_id", *chat_key)
        .dropna()
        .distinct()
        .withColumn("week_start", week_start("assigned_at"))
    )
    hash_window = Window.partitionBy(*group_key).orderBy(
        xxhash64(lit(seed), "agent_id", *chat_key), *chat_key
    )
    sample = candidates.withColumn("slot", row_number().over(hash_window)).filter(
        col("slot") <= size
    )
    populations = candidates.groupBy(*group_key).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(size))
    return sample.join(populations, group_key).select(
        *group_key, "slot", *chat_key, "population", weight.alias("weight")
    )
