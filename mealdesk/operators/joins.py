"""Equi-joins structured so that adaptive query execution (AQE) can split skewed partitions.

Spark splits a skewed join partition only if both sides come directly from a shuffle, and in a
left join only on the left side. These joins don't force a broadcast, but Spark still chooses one
when runtime statistics show that a side is small.

Skew is measured in compressed bytes, which underestimates duplicate rows. Callers that don't need
the duplicates should deduplicate before joining.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mealdesk.functions.columns import all_present


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has one row per key.

    Equivalent to ``rows.join(table, keys, how)``. However, a lookup table is usually aggregated on
    ``keys``, and Spark would fuse that aggregation with a plain join, preventing skew splitting.

    Rows with a null join key never match, so they needn't be co-located. If there may be many, set
    ``spread_by`` to the columns used to salt them across all partitions.
    """
    table = table.filter(all_present(*keys))
    if not spread_by:
        return join_null_safe(rows, table, keys, how)
    salt = when(all_present(*keys), F.hash(*keys)).otherwise(F.hash(*spread_by))
    salted_dfs = rows.withColumn("_spread", salt), table.withColumn(
        "_spread", F.hash(*keys)
    )
    return join_null_safe(*salted_dfs, ["_spread", *keys], how).drop("_spread")


def left_join(
    rows: DataFrame,
    counted: DataFrame,
    keys: Sequence[str],
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to the output of ``count_duplicates``, tolerating skew on either side.

    Each result row represents ``copies`` rows of the plain join. It runs as an inner join after
    padding ``counted`` with a null row for each missing key. Rows with a null key bypass the join.
    ``row_keys`` is an optional, cheaper DataFrame that contains every key in ``rows``.
    """
    has_key = all_present(*keys)
    counted = counted.filter(has_key)
    left_keys = (rows if row_keys is None else row_keys).filter(has_key).select(*keys)
    # Selecting "copies" lets Spark reuse the right side's shuffle instead of rescanning it.
    missing_keys = (
        union_all([left_keys, counted.select(*keys, "copies")])
        .groupBy(*keys)
        .agg(F.max("copies").alias("copies"))
        .filter(col("copies").isNull())
    )
    joined = join_null_safe(
        rows.filter(has_key), union_all([counted, missing_keys]), keys, "inner"
    )
    return union_all([joined, rows.filter(~has_key)]).fillna({"copies": 1})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, so null keys match each other.

    Null-safe join keys hash differently from grouping keys, so each side gets its own shuffle.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_on = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_on, how).drop(
        *right_keys.values()
    )
