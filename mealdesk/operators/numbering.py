"""Assign global row numbers in sort order without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)


def sort_and_number(
    df: DataFrame, *sort_cols: Column, name: str = "position"
) -> DataFrame:
    """Globally sort a materialized table and prepend a 1-based row number column.

    Ties are broken by each row's position in the source files, so even a long run of equal values
    is spread across many partitions. Rows are shuffled once, and no sorted copy is persisted.
    """
    sorted_df = df.withColumn("_tie", monotonically_increasing_id()).orderBy(
        *sort_cols, "_tie"
    )
    id_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = _pin_partition_bounds(sorted_df.drop("_tie").withColumns(id_cols))

    rows_before = F.sum("size").over(Window.orderBy("_part")) - col("size")
    partition_offsets = (
        indexed.groupBy("_part")
        .agg(count("*").alias("size"), F.min("_id").alias("first_id"))
        .select("_part", (rows_before + 1 - col("first_id")).alias("_shift"))
    )
    numbered = indexed.join(broadcast(partition_offsets), "_part")
    return numbered.select((col("_id") + col("_shift")).alias(name), *df.columns)


def _pin_partition_bounds(sorted_df: DataFrame) -> DataFrame:
    """Keep a sorted DataFrame's range partition bounds stable across actions.

    A DataFrame resamples its bounds for each action, which would invalidate the row numbers. Its
    RDD retains them, even when recomputing lost partitions. This is equivalent to
    ``createDataFrame(sorted_df.rdd)``, but runs in the JVM to avoid serializing rows to Python.
    """
    spark = sorted_df.sparkSession
    jdf = sorted_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
