"""Customer and delivery segments of a chat's order.

The expressions read the columns that ``plans.chat_orders.enrich_with_orders`` provides.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit, try_multiply, when

from mealdesk.functions.columns import first_match, is_finite

# All logged-out customers share one user id, and all self-delivering restaurants one partner id.
LOGGED_OUT_USER = 0
SELF_DELIVERY = 0


def is_known_user() -> Column:
    """Check whether ``user_id`` identifies an individual customer."""
    return col("user_id") != LOGGED_OUT_USER


def is_self_delivered() -> Column:
    """Check whether the restaurant delivers the order itself."""
    return col("logistics_partner_id") == SELF_DELIVERY


def has_delivery_partner() -> Column:
    """Check whether a known partner delivers the order.

    A null or negative id counts as neither partner delivery nor self-delivery.
    """
    return col("logistics_partner_id") > SELF_DELIVERY


def karma_segment() -> Column:
    """Return the trust tier of the customer who placed the order."""
    tier = coalesce(F.lower("user_karma_score"), lit("uncategorized"))
    return when(col("order_user_id") == LOGGED_OUT_USER, "loggedout").otherwise(tier)


def default_segment(default: str = "NA") -> Column:
    """Return the customer segment, falling back to ``default`` when it is null."""
    return coalesce("ps_segment", lit(default))


def delivery_mode() -> Column:
    """'nonlogs' if the restaurant delivers, otherwise 'logs', even for an unknown partner."""
    return when(is_self_delivered(), "nonlogs").otherwise("logs")


def reached_flag(milestone: str, at: str = "landed_at") -> Column:
    """Return 0 if ``milestone`` is null or known to be later than ``at``, otherwise 1."""
    is_pending = col(milestone).isNull() | (col(milestone) > col(at))
    return when(is_pending, 0).otherwise(1)


def bucket_order_value(
    amount: Column, width: int = 50, edges: Sequence[int] = (400, 600, 1000)
) -> Column:
    """Bucket an amount, using a fixed ``width`` below the first edge and ``edges`` from there on."""
    bucket_start = try_multiply(floor(amount / width), lit(width))
    buckets = [
        (amount < edges[0], concat(bucket_start, lit("-"), bucket_start + width))
    ]
    buckets += [
        (amount < upper, f"{lower}-{upper}") for lower, upper in pairwise(edges)
    ]
    return when(is_finite(amount), first_match(buckets).otherwise(f"{edges[-1]}+"))
