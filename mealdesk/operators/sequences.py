"""Skew-tolerant window functions over each key's rows in time order.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task, so hot keys such as
logged-out users, test orders and large restaurants cause stragglers. These operators split each
key's timeline into short time slices, process the slices in parallel, and shuffle only a few rows
per slice back together by key. The results are identical to those of the plain window.

Duplicate rows land in the same slice, so callers should deduplicate first.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lead,
    lit,
    struct,
    when,
)

from mealdesk.functions.columns import ColumnOrName, any_present
from mealdesk.functions.times import tumbling_window_start

SLICE_WIDTH = timedelta(minutes=10)

# Most orders complete within a day, so at this width they carry no state between slices.
ORDER_SLICE_WIDTH = timedelta(days=1)


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``. ``combine`` is ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[ColumnOrName], Column]
    value: Column


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    offsets: Mapping[str, int],
    columns: Sequence[str],
    ties: Sequence[str] = (),
    keep: Column | None = None,
    untimed_slice: Column | None = None,
) -> DataFrame:
    """Add ``lag`` and ``lead`` structs of ``columns``, partitioned by ``keys``.

    ``offsets`` maps each new column name to a row offset, e.g. ``{"previous": -1, "next": 1}``.
    The struct is null if there is no row at that offset. Rows are ordered by ``at`` (nulls last),
    then by ``ties`` (nulls first), and this order must be unique. Null is treated as a regular key.

    ``keep`` filters the result, and a selective filter skips most of the second pass. Rows with a
    null timestamp share one slice per key unless ``untimed_slice`` splits them further. That
    expression must preserve the sort order, e.g. by range-bucketing the first tiebreaker column.
    """
    slices = {"_slice": tumbling_window_start(at, SLICE_WIDTH)}
    if untimed_slice is not None:
        slices["_untimed_slice"] = when(col(at).isNull(), untimed_slice)
    sort_cols = [asc_nulls_last(at), *ties]
    slice_window = Window.partitionBy(*slices, *keys).orderBy(*sort_cols)

    def has_row_at(offset: int) -> Column:
        return lead(lit(True), offset, False).over(slice_window)

    def lead_in_slice(offset: int) -> Column:
        values = (lead(name, offset).over(slice_window).alias(name) for name in columns)
        return when(has_row_at(offset), struct(*values))

    max_offset = max(abs(offset) for offset in offsets.values())
    sliced = df.withColumns(slices).select(
        "*",
        *(lead_in_slice(offset).alias(name) for name, offset in offsets.items()),
        (has_row_at(-max_offset) & has_row_at(max_offset)).alias("_is_inner"),
    )

    # A neighbour in another slice is also a boundary row, so only those need to be co-located.
    is_inner = col("_is_inner")
    boundary_window = Window.partitionBy(
        *keys, when(is_inner, F.hash(*slices))
    ).orderBy(*sort_cols)
    filled = {
        name: coalesce(name, lead(struct(*columns), offset).over(boundary_window))
        for name, offset in offsets.items()
    }
    if keep is None:
        result = sliced.filter(is_inner).unionByName(
            sliced.filter(~is_inner).withColumns(filled)
        )
    else:
        result = sliced.filter(~is_inner | keep).withColumns(filled).filter(keep)
    return result.drop(*slices, "_is_inner")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[ColumnOrName] = (),
    include_current: bool = True,
    backwards: bool = False,
    width: timedelta = SLICE_WIDTH,
    partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows, ordered by ``at`` and then by ``ties``.

    With ``backwards``, they run in descending time order. Rows with a null timestamp are excluded
    from the aggregates and get null results. Null is treated as a regular key.

    ``width`` sets the time slice width and ``partitions`` sets the number of sort tasks; neither
    affects the result. By default Spark sizes partitions by compressed bytes, which can give each
    task millions of narrow rows.
    """

    def maybe_repartition(input_df: DataFrame, *cols: str) -> DataFrame:
        return (
            input_df.repartition(partitions, *cols) if partitions and cols else input_df
        )

    direction = desc if backwards else asc
    is_null_time = col(at).isNull()
    values = {name: when(~is_null_time, agg.value) for name, agg in aggregates.items()}
    agg_exprs = {name: agg.combine(name) for name, agg in aggregates.items()}
    sliced = df.withColumns({"_slice": tumbling_window_start(at, width), **values})
    agg_input = (
        maybe_repartition(sliced.filter(~is_null_time), *keys, "_slice")
        if partitions
        else sliced
    )

    # Seed each slice with a carry-over row holding the aggregates of all preceding slices.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        agg_input.groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .transform(maybe_repartition, *keys)
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        .filter(any_present(*aggregates))
        .withColumn("_is_carried", lit(True))
    )

    running_window = (
        Window.partitionBy("_slice", *keys, "_salt")
        .orderBy(asc_nulls_last("_is_carried"), direction(at), *ties)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        sliced.withColumn("_salt", when(is_null_time, F.hash("*")))
        .unionByName(carry_over, allowMissingColumns=True)
        .transform(maybe_repartition, "_slice", *keys, "_salt")
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(col("_is_carried").isNull())
        .drop("_slice", "_salt", "_is_carried")
    )
