"""Order table cleanup: quarantine invalid rows and deduplicate to one row per order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    greatest,
    sort_array,
    struct,
    when,
)

from mealdesk.functions.columns import is_finite
from mealdesk.functions.milestones import MILESTONE_SOURCES, REJECTED_STATUS, milestone
from mealdesk.operators.copies import count_duplicates
from mealdesk.operators.joins import lookup
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.schemas import (
    BIGINT,
    INT,
    ORDER_HISTORY,
    ORDER_TIMES,
    TEXT,
    TIME,
    extend_schema,
)
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import new_scratch_path

INVALID_ORDERS = extend_schema(ORDER_HISTORY, copies=BIGINT, faults=TEXT)

LATEST_ORDERS = extend_schema(
    ORDER_HISTORY,
    last_event_at=TIME,
    filled_times=INT,
    source_rows=BIGINT,
    versions=BIGINT,
)


def _is_out_of_order() -> Column:
    timestamps = array_compact(array(*(milestone(name) for name in MILESTONE_SOURCES)))
    return timestamps != sort_array(timestamps)


def with_validation_errors(orders: DataFrame) -> DataFrame:
    """Return distinct order rows with ``copies`` and ``faults`` (empty for valid rows)."""
    versions = count_duplicates(orders)
    duplicate_ids = orders.groupBy("tab_id").count().filter(col("count") > 1)
    amount = col("user_paid_amount")
    is_rejected = col("status").eqNullSafe(REJECTED_STATUS)
    checks = {
        "no_id": col("tab_id").isNull(),
        "no_creation": col("created_at").isNull(),
        "out_of_order": _is_out_of_order(),
        "rejection_mismatch": is_rejected != col("rejected_at").isNotNull(),
        "bad_amount": (amount < 0) | ~is_finite(amount),
        "conflict": col("count") > col("copies"),
    }
    errors = concat_ws(
        ",", *(when(condition, error) for error, condition in checks.items())
    )
    return lookup(versions, duplicate_ids, ["tab_id"]).select(
        *versions.columns, errors.alias("faults")
    )


def quarantine_invalid_orders(
    orders: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write distinct rows to a new directory at ``path`` and return the valid and invalid rows.

    A single write produces both the ``verdict=clean`` and ``verdict=quarantine`` partitions, so a
    failure can't leave a row in both or in neither.
    """
    verdict = when(col("faults") == "", "clean").otherwise("quarantine")
    with_validation_errors(orders).withColumn("verdict", verdict).write.partitionBy(
        "verdict"
    ).parquet(path)
    stored = orders.sparkSession.read.schema(
        extend_schema(INVALID_ORDERS, verdict=TEXT)
    ).parquet(path)
    is_valid = col("verdict") == "clean"
    valid_orders = stored.filter(is_valid).select(*ORDER_HISTORY.names)
    return valid_orders, stored.filter(~is_valid).select(*INVALID_ORDERS.names)


def order_milestone_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return order rows with an invalid ID, milestones, status or amount."""
    orders = read_table(spark, data_dir, "order_history")
    _, invalid_orders = quarantine_invalid_orders(
        orders, new_scratch_path(spark, "checked_orders")
    )
    return invalid_orders.select("tab_id", "dt", "faults", "copies")


def get_latest_order_versions(orders: DataFrame) -> DataFrame:
    """Return the row with the latest event for each order, with its row and version counts."""
    progress_columns = {
        "last_event_at": greatest(*ORDER_TIMES),
        "filled_times": sum(col(name).isNotNull().cast("int") for name in ORDER_TIMES),
    }
    sort_columns = [*progress_columns, "dt", "status"]
    other_columns = [
        name for name in orders.columns if name not in (*sort_columns, "tab_id")
    ]
    return (
        count_duplicates(orders.filter(col("tab_id").isNotNull()))
        .withColumns(progress_columns)
        .groupBy("tab_id")
        .agg(
            F.max(struct(*sort_columns, *other_columns)).alias("chosen"),
            F.sum("copies").alias("source_rows"),
            count("*").alias("versions"),
        )
        .select("tab_id", "chosen.*", "source_rows", "versions")
    )


def latest_order_versions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the latest version of each order, so that joins with chats don't fan out."""
    table = DayPartitionedTable(
        spark, destination or new_scratch_path(spark, "latest_orders"), LATEST_ORDERS
    )
    table.replace_all(
        get_latest_order_versions(read_table(spark, data_dir, "order_history"))
    )
    return table.read().select(
        "tab_id",
        "dt",
        "status",
        "last_event_at",
        "filled_times",
        "source_rows",
        "versions",
    )
