"""Compact the small per-batch files of a streaming table's closed partitions into another table."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from mealdesk.functions.times import to_dt
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, shift_day
from mealdesk.sources.schemas import TEXT, extend_schema
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.ingest import ChatIngest
from mealdesk.streaming.replay import replay_months

TARGET_FILE_BYTES = 64 * 2**20

# Skip the most recent partitions, which are still receiving most of their rows.
OPEN_DAYS = 2


def compacted_schema(landing_schema: StructType) -> StructType:
    """Append ``compacted_for``, the end date of the last run that added rows to the partition."""
    return extend_schema(landing_schema, compacted_for=TEXT)


def get_partition_stats(compacted: DayPartitionedTable) -> DataFrame:
    """Return ``rows``, ``day_files``, ``bytes`` and ``compacted_for`` for each day partition."""
    return (
        compacted.read_with_files()
        .groupBy("dt", "compacted_for", "file_path", "file_size")
        .count()
        .groupBy("dt", "compacted_for")
        .agg(
            F.sum("count").alias("rows"),
            count("*").cast("int").alias("day_files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def compact_days(
    source: DayPartitionedTable,
    target: DayPartitionedTable,
    end_dt: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the closed partitions that have new rows, and return their days.

    A partition is closed if it precedes the ``OPEN_DAYS`` days ending at ``end_dt``. Each ends up
    with no more files than its size requires at ``target_file_bytes`` per file. ``source`` is never
    modified, and pending work is derived from the two tables, so an interrupted run can be retried.
    """
    closed_days = [day for day in source.days() if day <= shift_day(end_dt, -OPEN_DAYS)]
    file_stats = (
        source.read_with_files(closed_days)
        .groupBy("dt", "file_path", "file_size")
        .count()
    )
    source_stats = (
        file_stats.groupBy("dt").agg(F.sum("count"), F.sum("file_size")).collect()
    )
    target_counts = {
        stats.dt: stats.rows for stats in get_partition_stats(target).collect()
    }
    changed_day_sizes = {
        day: size
        for day, row_count, size in source_stats
        if row_count != target_counts.get(day)
    }
    plan = {
        day: (end_dt, size // target_file_bytes)
        for day, size in changed_day_sizes.items()
    }
    _copy_partitions(source, target, plan)

    # Large files compress better than the source files, so a partition may still have too many.
    while recompaction_plan := {
        stats.dt: (stats.compacted_for, stats.bytes // target_file_bytes)
        for stats in get_partition_stats(target).collect()
        if stats.dt in closed_days
        and (stats.day_files - 1) * target_file_bytes >= stats.bytes
    }:
        _copy_partitions(source, target, recompaction_plan)
    return sorted(changed_day_sizes)


def _copy_partitions(
    source: DayPartitionedTable,
    target: DayPartitionedTable,
    plan: Mapping[str, tuple[str, int]],
) -> None:
    """Copy the days in ``plan``, which maps each to its ``compacted_for`` and maximum file count."""
    if not plan:
        return
    map_entries = (
        (
            lit(day),
            struct(lit(run_dt).alias("run"), lit(max(max_files, 1)).alias("files")),
        )
        for day, (run_dt, max_files) in plan.items()
    )
    day_plan = create_map(*chain.from_iterable(map_entries))[col("dt")]
    file_bucket = pmod(xxhash64(*source.schema.names), day_plan["files"])
    num_partitions = (
        sum(max_files for _, max_files in plan.values())
        + source.spark.sparkContext.defaultParallelism
    )
    df = source.read(plan).withColumn("compacted_for", day_plan["run"])
    target.write_as_partitioned(df.repartition(num_partitions, "dt", file_bucket))


def compact_streamed_days(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Ingest chat arrivals month by month, compacting after every month except the first.

    A single-month period is also compacted. Returns the compacted table, with each partition's
    file count as ``day_files``.
    """
    job = ChatIngest(spark, new_scratch_path(spark, "chat_ingest"))
    compacted = job.table("compacted_chats", compacted_schema(job.landed.schema))
    arrivals = read_table(spark, data_dir, "chat_arrivals")
    for month in replay_months(
        job, arrivals, period=period, arrival_day=to_dt("received_at")
    ):
        if month.start > period.start or month == period:
            compact_days(job.landed, compacted, month.end)
    file_counts = broadcast(get_partition_stats(compacted).select("dt", "day_files"))
    return (
        compacted.read()
        .join(file_counts, "dt")
        .select(*compacted.schema.names, "day_files")
    )
