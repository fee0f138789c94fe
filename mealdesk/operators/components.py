"""Connected components of a graph, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and each step is a partial aggregation plus a
skew-tolerant join, so neither long chains nor high-degree nodes become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from mealdesk.operators.joins import lookup
from mealdesk.sources.workspace import IterationCheckpoint


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` of an edge list to its ``component``, the smallest node connected to it.

    Each component's smallest node is omitted from the result, as are isolated nodes.
    """
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpoint = IterationCheckpoint("edges")
    edges = checkpoint.store(oriented_edges.filter("high > low").distinct())
    while True:
        edges = checkpoint.store(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    is_non_min = col("low") != col("least")
    return (
        lookup(edges, _find_min_neighbours(edges), ["high"])
        .groupBy(
            when(is_non_min, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
        )
        .agg(bool_or(col("moved") | is_non_min).alias("moved"))
    )
