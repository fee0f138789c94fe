"""Helpers for writing column expressions."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return col(column) if isinstance(column, str) else column


def all_present(*columns: ColumnOrName) -> Column:
    """Check whether all ``columns`` are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def any_present(*columns: ColumnOrName) -> Column:
    """Check whether at least one of ``columns`` is non-null."""
    return reduce(operator.or_, (as_column(column).isNotNull() for column in columns))


def first_match(rules: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or null if none match."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, when(*first))


def sum_if(condition: ColumnOrName, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(as_column(condition), as_column(amount)).otherwise(0))


def non_negative(column: ColumnOrName) -> Column:
    """Replace negative values with null. The feeds use them as sentinels for unknown durations."""
    value = as_column(column)
    return when(value >= 0, value)


def is_finite(column: ColumnOrName) -> Column:
    """Check whether a number is neither infinite nor NaN. Spark sorts NaN above infinity."""
    return F.abs(column) < float("inf")


def normalize_text(column: ColumnOrName) -> Column:
    """Trim and lowercase text so that variants of the same name match."""
    return F.lower(trim(column))


def row_digest(*columns: ColumnOrName) -> Column:
    """Compute a 32-byte SHA-256 digest of the names and values of ``columns``."""
    row_json = to_json(
        struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(row_json, 256))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bisect(bounds: Sequence[int], value: ColumnOrName) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value`` using binary search."""
    # Sending one JSON string to the JVM is much faster than sending a literal per bound.
    bounds_array = from_json(lit(json.dumps(list(bounds))), "array<bigint>")
    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = get(bounds_array, index + step - 1) <= as_column(value)
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance_index)
