"""Milestones, deadlines and the first SLA breach of each order."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from mealdesk.functions.breaches import (
    ACCEPT_SECONDS,
    ASSIGN_SECONDS,
    attribute_breach,
    breach_seconds,
    bucket_breach_time,
    service_steps,
)
from mealdesk.functions.milestones import (
    MILESTONE_SOURCES,
    estimate_deadlines,
    estimate_pickup,
    milestone,
)
from mealdesk.sources.schemas import ORDER_TIMES
from mealdesk.sources.tables import read_table


def with_order_times(orders: DataFrame) -> DataFrame:
    """Coalesce both systems' timestamps into one per milestone and add the ``est_`` deadlines."""
    source_cols = {
        source for sources in MILESTONE_SOURCES.values() for source in sources
    }
    pickup = estimate_pickup(col("est_arrival_time"), col("est_kitchen_prep_time"))
    timed_orders = orders.withColumns(_order_times()).drop(
        *source_cols - MILESTONE_SOURCES.keys()
    )
    return timed_orders.withColumn("est_pickup_time", pickup)


# Cached: these expressions take hundreds of JVM calls to build, and streaming replans every batch.
@cache
def _order_times() -> dict[str, Column]:
    """Build milestone and deadline columns, skipping self-aliases, which prevent shuffle reuse."""
    derived = (name for name, sources in MILESTONE_SOURCES.items() if sources != [name])
    return {name: milestone(name) for name in derived} | estimate_deadlines()


@cache
def _breach_columns(accept_seconds: int, assign_seconds: int) -> dict[str, Column]:
    steps = service_steps(accept_seconds, assign_seconds)
    return {
        "breach": attribute_breach(steps),
        "breach_seconds": breach_seconds(steps, col("breach")),
        "breach_time": bucket_breach_time(col("breach_seconds")),
    }


def with_breach(
    timed_orders: DataFrame,
    accept_seconds: int = ACCEPT_SECONDS,
    assign_seconds: int = ASSIGN_SECONDS,
) -> DataFrame:
    """Add the first SLA breach as ``breach``, ``breach_seconds`` and ``breach_time``."""
    for name, column in _breach_columns(accept_seconds, assign_seconds).items():
        timed_orders = timed_orders.withColumn(name, column)
    return timed_orders


def get_latest_order_rows(
    orders: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Apply ``with_breach`` and return ``columns`` from the most recently updated row per key."""
    with_updated_at = orders.withColumn("updated_at", greatest(*ORDER_TIMES))
    enriched = with_breach(with_order_times(with_updated_at))
    latest = F.max(struct("updated_at", *columns)).alias("latest")
    return (
        enriched.groupBy(*keys).agg(latest).select(*keys, "latest.*").drop("updated_at")
    )


def order_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's coalesced milestones and its five deadlines."""
    return with_order_times(read_table(spark, data_dir, "order_history")).select(
        "tab_id",
        *MILESTONE_SOURCES,
        "rejected_at",
        "est_arrival_time",
        "est_kitchen_prep_time",
        "est_pickup_time",
        "est_ddt",
        "est_del_time",
    )


def order_sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's first SLA breach and its duration."""
    orders = with_breach(with_order_times(read_table(spark, data_dir, "order_history")))
    return orders.select("tab_id", "dt", "breach", "breach_seconds", "breach_time")
