"""Exact percentiles from histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` per key, along with any other ``aggregates``.

    ``histogram`` has the row ``count`` for each key and value. ``percentiles`` maps output column
    names to integer percentages P; each is the value at rank ceil(P * n / 100) among the key's n
    non-null values. Only distinct values are sorted, so for durations in whole seconds the cost
    per key depends on their range rather than the row count.
    """
    weight = when(col(value_col).isNotNull(), col("count"))
    key_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_up_to_here": F.sum(weight).over(key_window.orderBy(value_col)),
            "_total": F.sum(weight).over(key_window),
        }
    )

    def percentile(percentage: int) -> Column:
        reaches_rank = col("_up_to_here") * 100 >= col("_total") * percentage
        return F.min(when(reaches_rank, col(value_col)))

    columns = [
        percentile(percentage).alias(name) for name, percentage in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*aggregates, *columns)
