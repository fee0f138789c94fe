"""Live dashboards over the chat stream: daily data quality flags and per-channel load."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull

from mealdesk.functions.columns import non_negative
from mealdesk.functions.times import exact_seconds, to_dt
from mealdesk.operators.joins import union_all
from mealdesk.plans.chats import CHAT_KEY, filter_agent_chats, has_chat_key
from mealdesk.plans.validation import (
    DAILY_METRICS,
    QUALITY_REPORT,
    count_order_rows,
    with_fact_counts,
    with_quality_flags,
)
from mealdesk.sources.day_table import collect_distinct_days
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.order_index import OrderIndex
from mealdesk.sources.schemas import BIGINT, DOUBLE, INT, TEXT, TIME, build_schema
from mealdesk.sources.tables import read_table, read_tables, scan_lookback, scan_window
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.job import StreamJob, deduplicate_stream
from mealdesk.streaming.replay import replay

CHANNEL_LOAD = build_schema(
    window_start=TIME,
    channel_id=INT,
    chats=BIGINT,
    mean_wait_seconds=DOUBLE,
    long_waits=BIGINT,
    dt=TEXT,
)

LONG_WAIT = timedelta(minutes=1)


def _merge_daily_metrics(partial_metrics: DataFrame) -> DataFrame:
    """Merge partial aggregates over disjoint sets of chats into one row per day."""
    count_columns = ["total_count", "distinct_chat_count", "orders_count"]
    return partial_metrics.groupBy("dt").agg(
        *(F.sum(zeroifnull(name)).alias(name) for name in count_columns),
        *(F.max(name).alias(name) for name in ["chat_assigned_at", "chat_rated_at"]),
    )


class QualityFlags(StreamJob):
    """Incrementally updates the nightly quality report as chats arrive; ``orders`` is static.

    The stream deduplicates both chat rows and chat keys. This makes even the distinct count
    additive across batches, so each batch only stores its partial aggregates and re-aggregates
    the affected days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, window: DayRange
    ) -> None:
        super().__init__(spark, folder)
        self.shares = self.table("batch_measures", DAILY_METRICS)
        self.report = self.table("quality_report", QUALITY_REPORT)
        self._orders = OrderIndex(
            count_order_rows(scan_lookback(orders, window)), "order_counts"
        )
        self._window = window

    def prepare(self, chats: DataFrame) -> DataFrame:
        chats = filter_agent_chats(scan_window(chats, self._window))
        new_rows = deduplicate_stream(chats).select(
            "dt", "tab_id", "assigned_at", "rated_at"
        )
        new_keys = deduplicate_stream(
            chats.filter(has_chat_key()).select("dt", *CHAT_KEY)
        )
        return union_all(
            [
                new_rows.withColumn("is_key", lit(False)),
                new_keys.select("dt", lit(True).alias("is_key")),
            ]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        chats = batch.filter(~col("is_key"))
        row_metrics = with_fact_counts(chats, self._orders.around(chats)).select(
            "dt",
            col("fact_rows").alias("total_count"),
            col("rows_with_order").alias("orders_count"),
            col("assigned_at").alias("chat_assigned_at"),
            col("rated_at").alias("chat_rated_at"),
        )
        key_metrics = batch.filter("is_key").select(
            "dt", lit(1).alias("distinct_chat_count")
        )
        self.shares.append_batch(
            _merge_daily_metrics(union_all([row_metrics, key_metrics])), batch_id
        )
        self.report.write(
            with_quality_flags(
                _merge_daily_metrics(self.shares.read(collect_distinct_days(batch)))
            )
        )

    def result(self) -> DataFrame:
        return self.report.read()


class ChannelLoad(StreamJob):
    """Tracks chat volume and queue wait per channel in 1-hour windows sliding every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.board = self.table("channel_load", CHANNEL_LOAD)

    def prepare(self, chats: DataFrame) -> DataFrame:
        wait_seconds = non_negative(exact_seconds("landed_at", "assigned_at"))
        return (
            deduplicate_stream(
                filter_agent_chats(chats).filter(col("landed_at").isNotNull())
            )
            .groupBy(F.window("landed_at", "1 hour", "15 minutes"), "channel_id")
            .agg(
                count("*").alias("chats"),
                avg(wait_seconds).alias("mean_wait_seconds"),
                count_if(wait_seconds > LONG_WAIT.total_seconds()).alias("long_waits"),
            )
            .withColumns(
                {"window_start": col("window.start"), "dt": to_dt("window.start")}
            )
            .drop("window")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.board.replace_keys(
            batch.select("window_start", "channel_id"),
            batch,
            collect_distinct_days(batch),
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("dt")


def stream_quality_flags(
    spark: SparkSession, data_dir: str, window: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Replay the chat history through ``QualityFlags``, and return the report."""
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    job = QualityFlags(spark, new_scratch_path(spark, "quality_flags"), orders, window)
    replay(job, chats, period=window)
    return job.result()


def stream_chat_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chat history through ``ChannelLoad``, and return the windowed metrics."""
    job = ChannelLoad(spark, new_scratch_path(spark, "channel_load"))
    replay(job, read_table(spark, data_dir, "chat_history"))
    return job.result()
