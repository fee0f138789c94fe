"""Helpers for creating and configuring Spark sessions."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # The jobs rely on adaptive query execution to handle skewed join keys and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Query plans are large, so cache generated code and reduce explain, debugging and UI overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    # Each job runs in its own application. With per-session class loaders, executors would look up
    # unknown class names over the network whenever they compile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for the jobs. Master and sizing come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("mealdesk")
    return builder.config(map={**JOB_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session, tuned so that small tables still use all ``cores``."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a partition count that uses all cores and caps tasks at about ``rows_per_task``."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Extend the workers' PYTHONPATH so they can import this package even if it isn't installed."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths.append(str(Path(__file__).resolve().parents[1]))
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
