"""Detect hot keys, whose rows must be spread across tasks rather than collected into one array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

MAX_LISTED_ROWS = 500

_NUM_BUCKETS = 2**16


def may_be_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate for keys that may occur more than ``MAX_LISTED_ROWS`` times in ``df``.

    It is true for every hot key, with false positives for keys in the same hash bucket. Keys are
    counted eagerly. Only bucket IDs are collected to the driver, however many keys are hot.
    """
    bucket = f"pmod(hash({key}), {_NUM_BUCKETS})"
    hot_keys = df.groupBy(key).count().filter(col("count") > MAX_LISTED_ROWS)
    hot_buckets = ", ".join(
        str(row[0]) for row in hot_keys.selectExpr(bucket).distinct().collect()
    )
    return expr(f"{bucket} IN ({hot_buckets})") if hot_buckets else lit(False)
