"""Reports on restaurant SLA breaches and concurrent order load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from mealdesk.functions.breaches import ACCEPTANCE_BREACH, KITCHEN_BREACH
from mealdesk.functions.columns import all_present, normalize_text
from mealdesk.operators.intervals import count_open_intervals
from mealdesk.operators.joins import lookup
from mealdesk.plans.orders import with_breach, with_order_times
from mealdesk.sources.tables import read_table


def worst_kitchens_per_city(
    spark: SparkSession, data_dir: str, places: int = 5, min_orders: int = 10
) -> DataFrame:
    """Rank each city's restaurants by acceptance and kitchen breach rate, with latest names."""
    orders = read_table(spark, data_dir, "order_history").filter(
        all_present("res_id", "city_name")
    )
    timestamped_name = when(
        col("res_name").isNotNull(), struct("created_at", "res_name")
    )
    rank_window = Window.partitionBy("city").orderBy(
        desc("fault_rate"), desc("order_count"), "res_id"
    )
    return (
        with_breach(with_order_times(orders.distinct()))
        .groupBy(normalize_text("city_name").alias("city"), "res_id")
        .agg(
            F.max(timestamped_name)["res_name"].alias("res_name"),
            count("*").alias("order_count"),
            count_if(col("breach").isin(ACCEPTANCE_BREACH, KITCHEN_BREACH)).alias(
                "at_fault"
            ),
        )
        .filter(col("order_count") >= min_orders)
        .withColumn("fault_rate", col("at_fault") / col("order_count"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "city",
            "place",
            "res_id",
            "res_name",
            "order_count",
            "at_fault",
            "fault_rate",
        )
    )


def kitchen_load_at_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurant's other open orders at the time each order was accepted.

    This distinguishes overloaded kitchens from slow ones. An order is open from acceptance until
    pickup or rejection. It never counts as open if that end time is null or not after acceptance.
    """
    orders = (
        read_table(spark, data_dir, "order_history")
        .filter(all_present("res_id", "tab_id"))
        .groupBy("res_id", "tab_id")
        .agg(
            F.min("linked_at").alias("accepted_at"),
            F.min(least("picked_at", "shipped_at", "rejected_at")).alias("left_at"),
        )
        .filter(col("accepted_at").isNotNull())
    )
    interval_end = greatest("accepted_at", "left_at")
    open_counts = count_open_intervals(orders, ["res_id"], "accepted_at", interval_end)
    self_count = (interval_end > col("accepted_at")).cast("int")
    return lookup(
        orders,
        open_counts.withColumnRenamed("at", "accepted_at"),
        ["res_id", "accepted_at"],
    ).select(*orders.columns, (col("open") - self_count).alias("open_orders"))
