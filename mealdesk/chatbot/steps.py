"""Convert chatbot events into deduplicated, ordered steps."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mealdesk.functions.columns import all_present
from mealdesk.operators.sequences import with_lag_lead

# Inactivity timeout: a longer gap between steps ends the visit.
VISIT_GAP = timedelta(minutes=30)

_STEP_COLUMNS = ["created_at", "node"]


def distinct_steps(events: DataFrame, key: str) -> DataFrame:
    """Deduplicate events on ``key``, timestamp and node, dropping rows where any is null."""
    return (
        events.select(key, *_STEP_COLUMNS)
        .filter(all_present(key, *_STEP_COLUMNS))
        .distinct()
    )


def with_adjacent_steps(
    events: DataFrame, key: str, offsets: Mapping[str, int], keep: Column | None = None
) -> DataFrame:
    """Add lag/lead steps ordered by timestamp then node, optionally filtering rows by ``keep``."""
    steps = distinct_steps(events, key)
    return with_lag_lead(
        steps, [key], "created_at", offsets, _STEP_COLUMNS, ties=["node"], keep=keep
    )


def in_same_visit(step_col: str) -> Column:
    """Return a step added by ``with_adjacent_steps``, or null if the gap exceeds ``VISIT_GAP``."""
    gap = F.abs(col(step_col)["created_at"] - col("created_at"))
    return when(gap <= VISIT_GAP, col(step_col))
