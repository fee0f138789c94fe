"""Order milestone timestamps and their estimated deadlines.

All expressions here read the raw columns of the order history.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

REJECTED_STATUS = 7

# The milestones in lifecycle order, each with its source columns in order of preference.
MILESTONE_SOURCES = {
    "created_at": ["created_at"],
    "linked_at": ["linked_at"],
    "rider_assigned_at": ["assigned_at", "driver_assigned_at"],
    "arrived_at": ["reached_shop_at", "arrived_at"],
    "picked_at": ["picked_at", "shipped_at"],
    "delivered_at": ["delivered_at", "complete_at"],
}

PICKUP_GRACE = timedelta(minutes=2)

# Estimates whose magnitude exceeds this are treated as corrupt.
_MAX_ESTIMATE_MINUTES = 1_000_000


def milestone(name: str) -> Column:
    """Return the milestone's timestamp from its first non-null source column."""
    return coalesce(*MILESTONE_SOURCES[name])


def _add_minutes(start_col: str, estimate_col: str) -> Column:
    """Add an estimate to ``start_col`` in whole minutes, rounding half away from zero."""
    minutes = when(F.abs(estimate_col) <= _MAX_ESTIMATE_MINUTES, col(estimate_col))
    return col(start_col) + F.round(minutes).cast("int") * lit(timedelta(minutes=1))


def estimate_deadlines() -> dict[str, Column]:
    """Estimate the rider arrival deadline, the food prep deadline and both delivery deadlines.

    The rider ETA is relative to the primary system's assignment time, so no fallback is used.
    """
    return {
        "est_arrival_time": _add_minutes("assigned_at", "pickup_eta"),
        "est_kitchen_prep_time": _add_minutes("linked_at", "kpt"),
        "est_ddt": _add_minutes("linked_at", "ddt"),
        "est_del_time": _add_minutes("linked_at", "edt"),
    }


def estimate_pickup(
    rider_eta: Column, prep_eta: Column, grace: timedelta = PICKUP_GRACE
) -> Column:
    """Return the later of the two ETAs plus a grace period, or null if ``prep_eta`` is null."""
    return when(prep_eta.isNotNull(), greatest(rider_eta, prep_eta) + grace)
