"""Measure the rows and bytes that jobs shuffle, using Spark's event log."""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_rows(
    spark: SparkSession, log_dir: Path, jobs: Mapping[str, Callable[[], DataFrame]]
) -> Counter:
    """Run ``jobs`` concurrently and return the shuffle records written, keyed by job name.

    The event log is written to ``log_dir``, which must be empty.
    """
    return _measure_shuffle(spark, log_dir, jobs, "Shuffle Records Written")


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, jobs: Mapping[str, Callable[[], DataFrame]]
) -> Counter:
    """Like ``measure_shuffle_rows``, but return the compressed shuffle bytes written."""
    return _measure_shuffle(spark, log_dir, jobs, "Shuffle Bytes Written")


def _measure_shuffle(
    spark: SparkSession,
    log_dir: Path,
    jobs: Mapping[str, Callable[[], DataFrame]],
    metric: str,
) -> Counter:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "jobs",
        attempt_id,
        log_uri,
        _configure_plain_event_log(context.getConf()),
        context.hadoopConfiguration(),
    )

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty("counted_job", name)
        jobs[name]().write.format("noop").mode("overwrite").save()

    listener.start()
    context.listenerBus().addToEventLogQueue(listener)
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(run_job, jobs))
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    job_by_stage, totals = {}, Counter()
    with (log_dir / "jobs").open() as lines:
        for line in lines:
            if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
                stage = json.loads(line)
                job_by_stage[stage["Stage Info"]["Stage ID"]] = stage["Properties"].get(
                    "counted_job"
                )
            elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
                task = json.loads(line)
                write_metrics = task.get("Task Metrics", {}).get(
                    "Shuffle Write Metrics", {}
                )
                totals[job_by_stage.get(task["Stage ID"])] += write_metrics.get(
                    metric, 0
                )
    return totals


def _configure_plain_event_log(conf):
    conf.set("spark.eventLog.compress", "false")
    return conf.set("spark.eventLog.rolling.enabled", "false")
