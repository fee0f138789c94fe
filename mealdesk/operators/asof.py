"""As-of join: match each row to the nearest earlier or later event with the same key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, struct

from mealdesk.functions.columns import all_present
from mealdesk.operators.joins import union_all
from mealdesk.operators.sequences import (
    SLICE_WIDTH,
    RunningAggregate,
    with_running_aggregates,
)


def get_latest_value(
    df: DataFrame, keys: Sequence[str], value_col: str, at: str
) -> DataFrame:
    """Return the latest non-null ``at`` and its value per key. Ties go to the greatest value."""
    latest = F.max(struct(at, value_col)).alias("latest")
    return (
        df.filter(col(at).isNotNull())
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_at: str,
    event_at: str,
    into: str,
    forward: bool = False,
    inclusive: bool = True,
    has_copies: bool = True,
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Join each row to its key's latest event at or before ``row_at``, with unbounded lookback.

    ``forward=True`` matches the earliest event at or after instead, and ``inclusive=False``
    excludes exact timestamp matches. The struct column ``into`` holds the event's timestamp and
    other non-key columns, or null if there is no match. Null keys and timestamps never match.
    Timestamp ties go to the greatest event (the least if ``forward``), compared column by column.

    Rows and events are unioned into one time-sliced timeline rather than joined pairwise, so the
    cost is linear in both inputs and each row is returned exactly once. If events are already
    deduplicated, ``has_copies=False`` saves a shuffle. ``width`` is the time slice width.
    """
    agg_func = F.min if forward else F.max
    payload_cols = [name for name in events.columns if name not in (*keys, event_at)]
    events = events.filter(all_present(*keys, event_at))
    timeline_cols = [*keys, col(event_at).alias("_at"), lit(True).alias("_is_event")]
    event = struct(event_at, *payload_cols)
    if has_copies:
        candidates = events.groupBy(*timeline_cols).agg(agg_func(event).alias(into))
    else:
        candidates = events.select(*timeline_cols, event.alias(into))
    probes = rows.withColumns({"_at": col(row_at), "_is_event": lit(False)})
    timeline = with_running_aggregates(
        union_all([probes, candidates]),
        keys,
        "_at",
        {into: RunningAggregate(agg_func, col(into))},
        ties=[desc("_is_event") if inclusive else asc("_is_event")],
        backwards=forward,
        width=width,
    )
    return timeline.filter(~col("_is_event")).drop("_at", "_is_event")
