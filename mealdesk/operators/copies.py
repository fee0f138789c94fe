"""Deduplicate rows before expensive operations and restore the duplicates afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from mealdesk.session import get_shuffle_partitions

CHUNK_ROWS = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def restore_duplicates(df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``copies`` times.

    Only rows with more than ``chunk_rows`` copies are chunked and shuffled, so a row with billions
    of duplicates is expanded across many tasks rather than from a single array.
    """
    is_oversized = col("copies") > chunk_rows
    chunks = split_into_chunks(df.filter(is_oversized), chunk_rows)
    repartitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return repeat_rows(
        df.filter(~is_oversized).unionByName(repartitioned.drop("chunk"))
    )


def split_into_chunks(df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Split each row into rows with ``copies`` of at most ``chunk_rows``, keyed by ``chunk``."""
    copies = col("copies")
    chunks = df.withColumn("chunk", explode(sequence(lit(0), copies, lit(chunk_rows))))
    return chunks.withColumn("copies", least(copies - col("chunk"), lit(chunk_rows)))


def repeat_rows(chunks: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times without a shuffle. Assumes ``copies`` is small."""
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return chunks.withColumn("copies", exploded_copies).drop("copies")
