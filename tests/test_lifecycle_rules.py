"""Test the deadline, stage, breach and segment rules with hand-computed boundary cases."""

import pytest
from pyspark.sql.functions import col

from mealdesk.functions import stages
from mealdesk.functions.breaches import bucket_breach_time
from mealdesk.functions.segments import bucket_order_value
from mealdesk.operators.copies import restore_duplicates
from mealdesk.plans.chat_orders import (
    enrich_with_orders,
    with_order_stage,
    with_segments,
)
from mealdesk.plans.chats import agent_chats
from mealdesk.plans.orders import with_breach, with_order_times
from mealdesk.sources.schemas import CHAT_HISTORY, ORDER_HISTORY
from tests.rows import at, make_chat, frame, make_order, values

# Timestamps are in seconds since order creation.
# Pickup is due at 1080, the checkpoint at 1500 and delivery at 2700.
ON_TIME = {
    "chat": 1000,
    "created_at": 0,
    "linked_at": 60,
    "assigned_at": 200,
    "reached_shop_at": 600,
    "picked_at": 900,
    "delivered_at": 2400,
    "kpt": 15.0,
    "ddt": 24.0,
    "edt": 44.0,
}
NEVER_ACCEPTED = dict.fromkeys(
    ["linked_at", "assigned_at", "reached_shop_at", "picked_at", "delivered_at"]
)
SELF_DELIVERED = {"logistics_partner_id": 0}

STAGE_CASES = {
    "not yet accepted": ({"chat": 30}, stages.AWAITING_ACCEPTANCE),
    "exactly at creation": ({"chat": 0}, None),
    "exactly at acceptance": ({"chat": 60}, None),
    "exactly at acceptance, self-delivered": (
        {"chat": 60, **SELF_DELIVERED},
        stages.ACCEPTED,
    ),
    "exactly at rider assignment": ({"chat": 200}, stages.AWAITING_RIDER),
    "exactly at arrival": ({"chat": 600}, stages.RIDER_APPROACHING),
    "just before pickup": ({"chat": 899}, stages.RIDER_WAITING),
    "exactly at pickup": ({"chat": 900}, None),
    "exactly at the checkpoint": ({"chat": 1500}, stages.ON_THE_WAY),
    "past the checkpoint": ({"chat": 1501}, stages.PAST_CHECKPOINT),
    "past it, self-delivered": (
        {"chat": 1501, **SELF_DELIVERED},
        stages.PAST_CHECKPOINT,
    ),
    "exactly at delivery": ({"chat": 2400}, stages.DELIVERED),
    "late delivery": ({"chat": 2800, "delivered_at": 4500}, stages.OVERDUE),
    "late self-delivery": (
        {"chat": 2800, "delivered_at": None, **SELF_DELIVERED},
        stages.OVERDUE,
    ),
    "overdue and never delivered": ({"chat": 2800, "delivered_at": None}, None),
    "exactly at rejection": (
        {"rejected_at": 1000, "delivered_at": None},
        stages.REJECTED,
    ),
    "rejected status, rejected later": (
        {"status": 7, "rejected_at": 2000},
        stages.REJECTED,
    ),
    "rejected later, never accepted": (
        {"chat": 100, "rejected_at": 500, **NEVER_ACCEPTED},
        stages.AWAITING_ACCEPTANCE,
    ),
    "still pending": ({"chat": 100, **NEVER_ACCEPTED}, None),
    "unknown partner": ({"logistics_partner_id": None}, None),
}

BREACH_CASES = {
    "on time": ({}, ("No-breach", None)),
    "on time, self-delivered": (SELF_DELIVERED, (None, None)),
    "on time, unknown partner": ({"logistics_partner_id": None}, (None, None)),
    "accepted just in time": ({"linked_at": 119.999999}, ("No-breach", None)),
    "accepted on the deadline": ({"linked_at": 120}, ("acceptance_breach", 0)),
    "slow self-deliverer": (
        {"linked_at": 150.9, **SELF_DELIVERED},
        ("acceptance_breach", 30),
    ),
    "rejected unaccepted": (
        {"rejected_at": 500, **NEVER_ACCEPTED},
        ("acceptance_breach", 380),
    ),
    "still pending": (NEVER_ACCEPTED, ("No-breach", None)),
    "rider on the deadline": ({"assigned_at": 300}, ("fe_assignment_breach", 0)),
    "arrival on the deadline": ({"reached_shop_at": 1080}, ("fe_arrival_breach", 0)),
    "slow kitchen": ({"picked_at": 1380}, ("kpt_breach", 300)),
    "late delivery": ({"delivered_at": 4500}, ("edt_breach", 1800)),
    "late self-delivery": ({"delivered_at": 4500, **SELF_DELIVERED}, (None, None)),
    "the first breach wins": (
        {"linked_at": 150, "delivered_at": 4500},
        ("acceptance_breach", 30),
    ),
    "a gap hides later misses": (
        {"reached_shop_at": None, "delivered_at": 4500},
        ("No-breach", None),
    ),
}


def classify_cases(spark, cases):
    """Classify one chat and one order per case, using the case name as the chat's session ID."""
    chats, orders = [], []
    for tab_id, (name, (overrides, _)) in enumerate(cases.items()):
        case = {**ON_TIME, **overrides}
        chats.append(
            make_chat(session_id=name, tab_id=tab_id, assigned_at=at(case.pop("chat")))
        )
        columns = {
            key: at(value) if key.endswith("_at") else value
            for key, value in case.items()
        }
        orders.append(make_order(tab_id=tab_id, **columns))
    tables = frame(spark, chats, CHAT_HISTORY), frame(spark, orders, ORDER_HISTORY)
    return with_breach(with_order_stage(enrich_with_orders(*tables))).collect()


def test_stages(spark):
    actual = {
        row.session_id: row.order_stage for row in classify_cases(spark, STAGE_CASES)
    }
    assert actual == {name: stage for name, (_, stage) in STAGE_CASES.items()}


def test_breaches(spark):
    actual = {
        row.session_id: (row.breach, row.breach_seconds)
        for row in classify_cases(spark, BREACH_CASES)
    }
    assert actual == {name: breach for name, (_, breach) in BREACH_CASES.items()}


@pytest.mark.parametrize(
    ("columns", "pickup_minute"),
    [
        ({"kpt": 10.0, "assigned_at": at(300), "pickup_eta": 20.0}, 27),
        ({"kpt": 10.0, "driver_assigned_at": at(300), "pickup_eta": 20.0}, 12),
        ({"assigned_at": at(300), "pickup_eta": 20.0}, None),
        ({"kpt": 2.5}, 5),
        ({"kpt": -2.5}, -1),
        ({"kpt": float("nan")}, None),
        ({"kpt": 1e300}, None),
    ],
)
def test_pickup_deadline(spark, columns, pickup_minute):
    orders_df = with_order_times(
        frame(spark, [make_order(linked_at=at(0), **columns)], ORDER_HISTORY)
    )
    assert values(orders_df, "est_pickup_time") == [
        pickup_minute and at(60 * pickup_minute)
    ]


def test_order_value_buckets(spark):
    expected = {
        -10.0: "-50-0",
        0.0: "0-50",
        49.99: "0-50",
        50.0: "50-100",
        399.99: "350-400",
        400.0: "400-600",
        600.0: "600-1000",
        1000.0: "1000+",
        float("inf"): None,
        float("-inf"): None,
        None: None,
    }
    amounts_df = spark.createDataFrame(
        [(amount,) for amount in expected], "amount double"
    )
    assert (
        dict(amounts_df.select("amount", bucket_order_value(col("amount"))).collect())
        == expected
    )


def test_breach_time_buckets(spark):
    expected = {
        0: "0 to 5 minutes",
        299: "0 to 5 minutes",
        300: "5 to 10 minutes",
        1799: "25 to 30 minutes",
        1800: "30+ minutes",
        None: None,
    }
    delays_df = spark.createDataFrame(
        [(seconds,) for seconds in expected], "seconds bigint"
    )
    assert (
        dict(delays_df.select("seconds", bucket_breach_time(col("seconds"))).collect())
        == expected
    )


def compute_segments(spark, chats, orders):
    tables = frame(spark, chats, CHAT_HISTORY), frame(spark, orders, ORDER_HISTORY)
    return restore_duplicates(with_segments(enrich_with_orders(*tables)))


def test_chat_without_order_has_only_karma_segment(spark):
    segments_df = compute_segments(
        spark, [make_chat(tab_id=None)], [make_order(tab_id=None)]
    )
    columns = ["karma_score", "ps_segment", "driver_partner", "fe_assigned_flag"]
    assert values(segments_df, *columns) == [("uncategorized", None, None, None)]


def test_order_without_segments_uses_defaults(spark):
    segments_df = compute_segments(
        spark, [make_chat()], [make_order(user_id=0, logistics_partner_id=None)]
    )
    columns = ["karma_score", "ps_segment", "driver_partner"]
    assert values(segments_df, *columns) == [("loggedout", "NA", "logs")]


@pytest.mark.parametrize(
    ("landed", "assigned", "flag"), [(0, 0, 1), (0, 1, 0), (0, None, 0), (None, 1, 1)]
)
def test_rider_assigned_flag_uses_chat_landed_at(spark, landed, assigned, flag):
    segments_df = compute_segments(
        spark, [make_chat(landed_at=at(landed))], [make_order(assigned_at=at(assigned))]
    )
    assert values(segments_df, "fe_assigned_flag") == [flag]


def test_chats_are_deduplicated_but_duplicate_orders_fan_out(spark):
    assert (
        compute_segments(spark, [make_chat(), make_chat()], [make_order()]).count() == 1
    )
    assert (
        compute_segments(spark, [make_chat()], [make_order(), make_order()]).count()
        == 2
    )


def test_keeps_only_chats_with_known_human_agent(spark):
    pairs = [(1, 1), (5, 2), (None, 1), (5, None), (5, 1)]
    chats = [make_chat(agent_id=agent_id, status=status) for agent_id, status in pairs]
    assert values(
        agent_chats(frame(spark, chats, CHAT_HISTORY)), "agent_id", "status"
    ) == [(5, 1)]
