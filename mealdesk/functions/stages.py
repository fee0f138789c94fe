"""Classify an order's lifecycle stage as of a given timestamp.

The expressions read the columns that ``plans.chat_orders.enrich_with_orders`` provides.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from mealdesk.functions.milestones import REJECTED_STATUS
from mealdesk.functions.segments import has_delivery_partner, is_self_delivered

# The published stage labels. "fe" = rider, "ddt" = delivery checkpoint, "edt" = delivery deadline.
AWAITING_ACCEPTANCE = "before acceptance"
ACCEPTED = "after acceptance before ddt"
AWAITING_RIDER = "after acceptance and before rider assignment"
RIDER_APPROACHING = "after rider assignment and before fe arrival"
RIDER_WAITING = "after fe arrival before pickup"
ON_THE_WAY = "after pickup before ddt"
PAST_CHECKPOINT = "after ddt before edt"
OVERDUE = "after edt before delivery"
DELIVERED = "after delivery(before rejection or no rejection)"
REJECTED = "after rejection"


def classify_stage(at: Column) -> Column:
    """Return the order's stage as of ``at``, or null if it can't be derived from the milestones.

    A waiting stage is assigned only if its end time is recorded. An order with the rejected
    status counts as rejected at any time after it stopped awaiting acceptance.
    """
    accepted_at = col("linked_at")
    return (
        when(
            (at > col("created_at")) & (at < _wait_end_time("linked_at")),
            AWAITING_ACCEPTANCE,
        )
        .when(
            (at >= col("rejected_at")) | (col("order_status") == REJECTED_STATUS),
            REJECTED,
        )
        .when(at >= col("delivered_at"), DELIVERED)
        .when(
            is_self_delivered() & (at >= accepted_at),
            _classify_by_deadlines(at, ACCEPTED, OVERDUE),
        )
        .when(has_delivery_partner() & (at > accepted_at), _rider_stage(at))
    )


def _wait_end_time(milestone: str) -> Column:
    """Return the milestone's timestamp, falling back to the rejection time."""
    return coalesce(milestone, "rejected_at")


def _classify_by_deadlines(
    at: Column, on_time_label: str, overdue_label: Column | str
) -> Column:
    """Classify ``at`` as before, between or after the two delivery deadlines."""
    checkpoint = col("est_ddt")
    deadline = col("est_del_time")
    past_checkpoint = when(at <= deadline, PAST_CHECKPOINT).when(
        at > deadline, overdue_label
    )
    return when(at <= checkpoint, on_time_label).when(at > checkpoint, past_checkpoint)


def _rider_stage(at: Column) -> Column:
    """Return the stage of an accepted order that is delivered by a partner's rider."""
    overdue_label = when(at <= _wait_end_time("delivered_at"), OVERDUE)
    assigned_stage = (
        when(at <= _wait_end_time("arrived_at"), RIDER_APPROACHING)
        .when(
            (at > col("arrived_at")) & (at < _wait_end_time("picked_at")), RIDER_WAITING
        )
        .when(
            at > col("picked_at"), _classify_by_deadlines(at, ON_THE_WAY, overdue_label)
        )
    )
    unassigned_stage = when(at <= _wait_end_time("rider_assigned_at"), AWAITING_RIDER)
    return when(at > col("rider_assigned_at"), assigned_stage).otherwise(
        unassigned_stage
    )
