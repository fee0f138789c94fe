"""Per-key running totals that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from mealdesk.functions.columns import ColumnOrName
from mealdesk.session import get_shuffle_partitions


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    stretch: Column,
    weight: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``weight`` per key, sorted by ``order``.

    ``stretch`` numbers consecutive range buckets of that sort order. Buckets are summed in
    parallel, and only their totals are combined per key. ``df`` is read twice.
    """
    bucket_key = struct(*keys, stretch.alias("_stretch"))
    bucketed = df.withColumns({"_cell": bucket_key, "_weight": weight.cast("long")})

    def sum_preceding(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(running_window) - col("_weight")

    key_window = Window.partitionBy(*(col("_cell")[key] for key in keys)).orderBy(
        "_cell._stretch"
    )
    bucket_offsets = (
        bucketed.groupBy("_cell")
        .agg(F.sum("_weight").alias("_weight"))
        .select("_cell", sum_preceding(key_window).alias("_start"))
    )
    offset = col("_start") + sum_preceding(Window.partitionBy("_cell").orderBy(*order))
    return (
        bucketed.join(bucket_offsets, "_cell")
        .withColumn(name, offset)
        .drop("_cell", "_weight", "_start")
    )


def hash_range_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to an ordered range bucket, with at least one per shuffle partition."""
    return shiftright(hash_col, 64 - get_shuffle_partitions(spark).bit_length())
