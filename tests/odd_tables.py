"""Generate small random source tables with a high rate of edge cases.

All data is synthetic. IDs have low cardinality and are skewed towards one hot key. Timestamps lie
on a coarse grid around midnights, month ends and a DST transition, so ties and exact boundary
values are common. Any column except ``dt`` may be null, and the tables contain both duplicate rows
and conflicting versions of a row.
"""

import random
from datetime import datetime, timedelta

from mealdesk.functions.nodes import (
    AGENT_NODE,
    AGENT_NODE_VARIANT,
    AGENT_OPTION,
    HELP_NODE,
)
from mealdesk.sources.schemas import ORDER_FLAGS

_BASE_TIMES = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 31, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 3, 23),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 17, 23),
    datetime(2024, 3, 29, 23),
    datetime(2024, 3, 30, 23),
    datetime(2024, 3, 31, 23),
]
_HISTORICAL_TIMES = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 11, 1, 23),
    datetime(2024, 1, 29, 23),
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    " a, b ",
    'say "hi"',
    "back\\slash\\",
    "two\r\nlines\n",
    "É 食 🙁",
]
_NODES = [
    *[HELP_NODE, AGENT_NODE] * 4,
    *["LATE", "MENU"] * 2,
    *[
        "COLD",
        "BILL",
        AGENT_NODE_VARIANT,
        "CHAT_WITH_US :-I have another issue",
        " late",
        "",
    ],
]
_EDGE_CASE_FLOATS = [
    0.0,
    -0.0,
    0.5,
    -2.5,
    2.5,
    2e6,
    float("nan"),
    float("inf"),
    float("-inf"),
]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def id(self, cardinality: int) -> int:
        return 1 if self.random() < 0.3 else self.randrange(cardinality)

    def evening(self, tab_id: int) -> datetime:
        if self.random() < (0.8 if tab_id == 1 else 0.15):
            return self.choice(_BASE_TIMES + _HISTORICAL_TIMES)
        return _BASE_TIMES[tab_id % len(_BASE_TIMES)]

    def after(self, start: datetime, minutes: int, step: int = 1) -> datetime:
        jitter = self.pick(0, 0, 0, 0, 0, 0, 0, 1, -1, 500_000)
        return start + timedelta(
            minutes=self.randrange(-step, minutes, step), microseconds=jitter
        )

    def day(self, event_time: datetime) -> str:
        return f"{event_time + timedelta(days=self.pick(0, 0, 0, 0, 0, 0, 1)):%Y%m%d}"

    def arrival(self, day: str) -> datetime:
        days_late = self.pick(1, 30, 90) if self.random() < 0.02 else 0
        return datetime.strptime(day, "%Y%m%d") + timedelta(days=days_late)

    def with_nulls(self, row: dict) -> dict:
        return {
            k: None if k != "dt" and self.random() < 0.07 else v for k, v in row.items()
        }

    def dirty(self, rows: list[dict]) -> list[dict]:
        versions = [
            self.with_nulls(row) for row in rows + self.sample(rows, len(rows) // 8)
        ]
        with_duplicates = versions + self.choices(versions, k=len(rows) // 6)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_order(dice: _RandomDataGenerator, tab_id: int) -> dict:
    created_at = dice.after(dice.evening(tab_id), 70, step=5)
    max_delays = {
        "linked_at": 3,
        "assigned_at": 7,
        "driver_assigned_at": 7,
        "reached_shop_at": 16,
        "arrived_at": 16,
        "picked_at": 22,
        "shipped_at": 22,
        "delivered_at": 120,
        "complete_at": 120,
    }

    def sample_minutes(base: int) -> float:
        return (
            dice.choice(_EDGE_CASE_FLOATS)
            if dice.random() < 0.15
            else base + dice.pick(0, 0.5, 5)
        )

    return {
        "tab_id": tab_id,
        "user_id": dice.id(12),
        "status": dice.pick(3, 6, 6, 6, 6, 6, 6, 6, 7),
        "reject_message_name": dice.choice(_EDGE_CASE_STRINGS),
        "city_name": dice.pick("Örby", "ÖRBY", " Örby ", "Aston", "aston"),
        "country_name": "Nowhere",
        "res_id": dice.id(9),
        "res_name": dice.choice(_EDGE_CASE_STRINGS),
        "platform": dice.pick("web", "app"),
        **{name: dice.randrange(2) for name in ORDER_FLAGS},
        "user_karma_score": dice.pick("High", "ÉLITE", "Low ", ""),
        "ps_segment": dice.pick("bargain", "NA", ""),
        "payment_method_type": dice.pick("cash", "card"),
        "logistics_partner_id": dice.pick(-1, 0, 0, 1, 1, 1, 1, 2),
        "nps": dice.pick("0", "6", "7", "9", "10", "11", " 9"),
        "user_paid_amount": dice.pick(
            *_EDGE_CASE_FLOATS, -10, 49.99, 50, 399.99, 400, 600, 1000
        ),
        "pickup_eta": sample_minutes(7),
        "kpt": sample_minutes(10),
        "ddt": sample_minutes(25),
        "edt": sample_minutes(40),
        "created_at": created_at,
        **{
            name: dice.after(created_at, max_delay)
            for name, max_delay in max_delays.items()
        },
        "rejected_at": dice.after(created_at, 40) if dice.random() < 0.2 else None,
        "dt": dice.day(created_at),
    }


def _generate_chat(dice: _RandomDataGenerator, tab_id: int) -> dict:
    assigned_at = dice.after(dice.evening(tab_id), 100, step=5)
    duration_columns = ["aht", "lrt", "rt_lrt", "agent_frt", "frt", "frt_timestamp"]
    return {
        "user_id": dice.id(12),
        "session_id": dice.pick("s", "s", "S")
        + str(dice.pick(tab_id, tab_id, dice.id(300))),
        "landed_at": dice.after(assigned_at - timedelta(minutes=10), 12),
        "assigned_at": assigned_at,
        "resolved_at": dice.after(assigned_at, 30, step=5),
        "channel_id": dice.pick(1, 2),
        "agent_id": dice.pick(1, 7, 7, 7, 8, 9, 10),
        "agent_email": "agent@example.com",
        "tl_name": dice.choice(_EDGE_CASE_STRINGS),
        "tl_email": dice.pick("a@example.com", " A@example.com", "É@example.com", " "),
        "resolution_tag": dice.choice(_EDGE_CASE_STRINGS),
        **{
            name: dice.pick(-1, 0, 60, 61, dice.randrange(900))
            for name in duration_columns
        },
        "status": dice.pick(0, 1, 1, 1, 1, 2, 3),
        "reopen_flag": dice.randrange(2),
        "fr_given_by": dice.pick(1, 7),
        "total_irs": dice.randrange(4),
        "good_irs": dice.randrange(-1, 4),
        "tab_id": tab_id,
        "csat": dice.pick("1", "2", "3", "4", "5", " 4", "5.0", "", "NA", None),
        "rated_at": dice.after(assigned_at, 40),
        "dt": dice.day(assigned_at),
    }


def _generate_visit_events(dice: _RandomDataGenerator, tab_id: int) -> list[dict]:
    user_id, node = dice.id(12), dice.choice(_NODES)
    event_time = dice.after(dice.evening(tab_id), 60, step=5)
    events = []
    for _ in range(dice.randrange(1, 12)):
        node = node if dice.random() < 0.4 else dice.choice(_NODES)
        event_time = dice.after(
            event_time + timedelta(minutes=dice.pick(1, 1, 1, 5, 5, 10, 30)), 1
        )
        option = dice.pick(
            AGENT_OPTION, AGENT_OPTION, AGENT_OPTION, "Back", "Yes", None
        )
        step = {"node": node, "user_selected_option": option, "created_at": event_time}
        events.append(
            {"tab_id": tab_id, "user_id": user_id, **step, "dt": dice.day(event_time)}
        )
    return events


def _generate_order_tags(dice: _RandomDataGenerator, tab_id: int) -> dict:
    def generate_tag() -> dict | None:
        code = dice.pick("1", "2", "3", "4", "7", "07", " 7", "43", "")
        added_on = dice.after(dice.evening(tab_id), 100, step=10)
        return (
            dice.with_nulls({"code": code, "added_on": added_on})
            if dice.randrange(15)
            else None
        )

    return {
        "tab_id": tab_id,
        "tag_list": [generate_tag() for _ in range(dice.randrange(6))],
    }


def _generate_chat_updates(
    dice: _RandomDataGenerator, chats: list[dict], num_orders: int
) -> list[dict]:
    targets = dice.sample(chats, 40) + [
        _generate_chat(dice, dice.id(num_orders)) for _ in range(10)
    ]
    updates = []
    for update_id in range(90):
        change = dice.pick(
            {}, {"status": 2}, {"csat": "5"}, {"tab_id": 3}, {"dt": "20240331"}
        )
        target = dice.choice(targets)
        row = dice.with_nulls({**target, **change}) if change else target
        updates.append(
            {**row, "update_id": update_id, "received_at": dice.choice(_BASE_TIMES)}
        )
    return updates + dice.sample(updates, 10)


def _generate_order_updates(
    dice: _RandomDataGenerator, rows: list[dict], make_row, num_orders: int
) -> list[dict]:
    """Generate updates that replace an order's row, insert a new one or restore an old version."""
    updates = []
    for update_id in range(70):
        existing = dice.choice(rows[:25])
        row = dice.pick(
            existing,
            make_row(dice, existing["tab_id"] or 1),
            make_row(dice, dice.id(num_orders)),
        )
        row = dice.pick(row, dice.with_nulls(row))
        updates.append(
            {**row, "update_id": update_id, "received_at": dice.choice(_BASE_TIMES)}
        )
    return updates + dice.sample(updates, 10)


def generate_edge_case_tables(
    seed: int, num_orders: int = 250
) -> dict[str, list[dict]]:
    """Generate rows for the non-lookup source tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    num_order_ids = num_orders + num_orders // 10
    chats = rng.dirty(
        [_generate_chat(rng, rng.id(num_order_ids)) for _ in range(3 * num_orders)]
    )
    visits = [
        _generate_visit_events(rng, rng.id(num_order_ids))
        for _ in range(2 * num_orders)
    ]
    tables = {
        "order_history": rng.dirty(
            [_generate_order(rng, tab_id) for tab_id in range(num_orders)]
        ),
        "chat_history": chats,
        "chat_updates": _generate_chat_updates(rng, chats, num_orders),
        "bot_events": rng.dirty([step for visit in visits for step in visit]),
        "order_tags": rng.dirty(
            [
                _generate_order_tags(rng, rng.id(num_order_ids))
                for _ in range(num_orders)
            ]
        ),
    }
    received_chats = chats + rng.sample(chats, 50)
    return tables | {
        "order_updates": _generate_order_updates(
            rng, tables["order_history"], _generate_order, num_order_ids
        ),
        "tag_updates": _generate_order_updates(
            rng, tables["order_tags"], _generate_order_tags, num_order_ids
        ),
        "chat_arrivals": [
            {**row, "received_at": rng.arrival(row["dt"])} for row in received_chats
        ],
    }
