"""SLA deadlines and attribution of each order's first breach.

The expressions read the columns that ``plans.orders.with_order_times`` provides.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, floor, lit, when

from mealdesk.functions.columns import first_match
from mealdesk.functions.segments import has_delivery_partner
from mealdesk.functions.times import whole_seconds

# SLAs for order acceptance and rider assignment, in seconds from order creation.
ACCEPT_SECONDS = 120
ASSIGN_SECONDS = 300

# The published breach labels, in lifecycle order.
ACCEPTANCE_BREACH = "acceptance_breach"
ASSIGNMENT_BREACH = "fe_assignment_breach"
ARRIVAL_BREACH = "fe_arrival_breach"
KITCHEN_BREACH = "kpt_breach"
DELIVERY_BREACH = "edt_breach"
BREACHES = [
    ACCEPTANCE_BREACH,
    ASSIGNMENT_BREACH,
    ARRIVAL_BREACH,
    KITCHEN_BREACH,
    DELIVERY_BREACH,
]
NO_BREACH = "No-breach"


@dataclass(frozen=True)
class ServiceStep:
    """An independent SLA check. ``missed`` is null when the step can't be evaluated."""

    label: str
    missed: Column
    seconds_late: Column


def service_steps(
    accept_seconds: int = ACCEPT_SECONDS, assign_seconds: int = ASSIGN_SECONDS
) -> list[ServiceStep]:
    """Return the five SLA checks in lifecycle order.

    Reaching a milestone exactly at its deadline counts as a breach. If an order was rejected
    before a milestone, its rejection time is used instead.
    """

    def build_step(label: str, milestone: str, deadline: Column) -> ServiceStep:
        reached_at = coalesce(milestone, "rejected_at")
        return ServiceStep(
            label, reached_at >= deadline, whole_seconds(deadline, reached_at)
        )

    created_at = col("created_at")
    return [
        build_step(
            ACCEPTANCE_BREACH,
            "linked_at",
            created_at + timedelta(seconds=accept_seconds),
        ),
        build_step(
            ASSIGNMENT_BREACH,
            "rider_assigned_at",
            created_at + timedelta(seconds=assign_seconds),
        ),
        build_step(ARRIVAL_BREACH, "arrived_at", col("est_pickup_time")),
        build_step(KITCHEN_BREACH, "picked_at", col("est_pickup_time")),
        build_step(DELIVERY_BREACH, "delivered_at", col("est_del_time")),
    ]


def attribute_breach(steps: Sequence[ServiceStep]) -> Column:
    """Return the label of the first breached SLA, provided all earlier SLAs are known to be met.

    Self-delivered orders are checked against the first step only, and get null rather than
    ``NO_BREACH`` when they meet it.
    """
    acceptance, *partner_steps = steps
    rules = [(acceptance.missed.isNull(), NO_BREACH)]
    for step in partner_steps:
        rules += [(step.missed, step.label), (step.missed.isNull(), NO_BREACH)]
    partner_breach = first_match(rules).otherwise(NO_BREACH)
    return when(acceptance.missed, acceptance.label).when(
        has_delivery_partner(), partner_breach
    )


def breach_seconds(steps: Sequence[ServiceStep], breach: Column) -> Column:
    """Return the delay in whole seconds for the step identified by ``breach``."""
    return first_match((breach == step.label, step.seconds_late) for step in steps)


def bucket_breach_time(
    seconds: Column, width_minutes: int = 5, cap_minutes: int = 30
) -> Column:
    """Bucket a delay into labels from '0 to 5 minutes' up to '30+ minutes'."""
    lower = floor(seconds / (60 * width_minutes)) * width_minutes
    label = concat(lower, lit(" to "), lower + width_minutes, lit(" minutes"))
    in_range = (lower >= 0) & (lower < cap_minutes)
    return when(in_range, label).when(~in_range, f"{cap_minutes}+ minutes")
