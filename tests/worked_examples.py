"""Small synthetic inputs and hand-computed expected results for each report and diagnostic.

Rows default to customer 5, order 1, session 's1', agent 9 and Saturday 2024-03-30. Timestamps are
given as offsets in seconds from 10:00 on that day.
"""

from collections.abc import Callable
from datetime import date
from math import log
from typing import NamedTuple

from mealdesk.chatbot import deflection, paths, visits
from mealdesk.functions.nodes import AGENT_NODE, AGENT_NODE_VARIANT
from mealdesk.quality import (
    corrections,
    coverage,
    drift,
    feeds,
    milestones,
    order_rows,
    recovery,
    vocabulary,
)
from mealdesk.reports import (
    agents,
    cases,
    contact_rates,
    customer_history,
    customers,
    deadlines,
    issues,
    kitchens,
    outcomes,
    spikes,
    teams,
    waiting,
)
from tests import rows
from tests.rows import at, make_event, tags

HOUR, DAY = 3600, 86_400
DT = "20240330"
SATURDAY = date(2024, 3, 30)
MONDAY = date(2024, 3, 25)


class Example(NamedTuple):
    """Source ``tables`` and the expected query result after applying the ``where`` filter."""

    tables: dict[str, list[dict]]
    answer: list[tuple]
    where: str


EXAMPLES: dict[Callable, Example] = {}


def example(query, answer, where="true", chats=(), orders=(), steps=(), **extra_tables):
    tables = {
        "chat_history": chats,
        "order_history": orders,
        "bot_events": steps,
        **extra_tables,
    }
    EXAMPLES[query] = Example(tables, answer, where)


def convert_offsets_to_timestamps(columns: dict) -> dict:
    return {
        name: at(value) if name.endswith("_at") else value
        for name, value in columns.items()
    }


def chat(assigned_at=0, **columns) -> dict:
    return rows.make_chat(
        **convert_offsets_to_timestamps({"assigned_at": assigned_at, **columns})
    )


def order(tab_id=1, **columns) -> dict:
    return rows.make_order(tab_id=tab_id, **convert_offsets_to_timestamps(columns))


SLOW_ACCEPTANCE = {"created_at": -100, "linked_at": 50}
FAST_ACCEPTANCE = {"created_at": -100, "linked_at": -90}

example(
    outcomes.stage_issue_cube,
    chats=[
        chat(aht=10, resolved_at=9),
        chat(user_id=0, aht=40, tab_id=2),
        chat(aht=-1, tab_id=2),
    ],
    orders=[order(**SLOW_ACCEPTANCE)] * 2,
    order_tags=[tags(("2", 9))],
    where="level IN (0, 6, 7)",
    answer=[
        (0, "before acceptance", "acceptance_breach", "Spilled", 2, 1, 10.0),
        (0, None, None, None, 2, 2, 40.0),
        (6, None, None, "Spilled", 2, 1, 10.0),
        (6, None, None, None, 2, 2, 40.0),
        (7, None, None, None, 4, 2, 20.0),
    ],
)
example(
    outcomes.satisfaction_by_breach,
    chats=[chat(csat="5"), chat(csat="2"), chat(csat=" 4"), chat(tab_id=None)],
    orders=[order(nps="9", **SLOW_ACCEPTANCE)] * 3
    + [order(nps="6", **SLOW_ACCEPTANCE), order(nps="11", **SLOW_ACCEPTANCE)],
    answer=[
        ("acceptance_breach", "0 to 5 minutes", 15, 10, 3.5, 0.5, 12, 50.0),
        (None, None, 1, 0, None, None, 0, None),
    ],
)
example(
    agents.agent_scorecard,
    chats=[chat(aht=30, agent_frt=-1, good_irs=1, total_irs=4, csat="4", reopen_flag=1)]
    * 2
    + [chat(session_id="S1", aht=0, agent_frt=8, good_irs=5, total_irs=4, csat="5.0")]
    + [
        chat(agent_id=7, session_id=None),
        chat(agent_id=8),
        chat(agent_id=1),
        chat(status=2),
    ],
    answer=[
        (DT, 9, 2, 2, 15.0, 8.0, 0.25, 1, 4.0, 1),
        (DT, 7, 1, 0, None, None, None, 0, None, 2),
        (DT, 8, 1, 1, None, None, None, 0, None, 2),
    ],
)
example(
    agents.agent_concurrency,
    chats=[
        chat(start, resolved_at=end)
        for start, end in [(0, 10), (10, 30), (20, 25), (28, 40.5), (50, 50)]
    ],
    answer=[(9, DT, 4, 2, at(20), 47.5, 40.5)],
)
example(
    teams.agent_team_history,
    chats=[
        chat(t, tl_email=lead) for t, lead in [(0, " A"), (1, "a"), (2, "a"), (2, "b")]
    ]
    + [chat(3, tl_email=" "), chat(4, tl_email="a")],
    answer=[
        (9, 1, "a", at(0), at(2), 2),
        (9, 2, "b", at(2), at(4), 2),
        (9, 3, "a", at(4), None, 1),
    ],
)
example(
    teams.team_handoffs,
    chats=[chat(0, tl_email="A "), chat(5, tl_email="a"), chat(15, agent_id=7)]
    + [chat(16, tl_email="a"), chat(21.5, agent_id=8), chat(30, session_id="S1")],
    answer=[("a", None, 2, 1, 7.75), (None, "a", 1, 1, 1.0)],
)
example(
    teams.first_contact_resolution,
    chats=[
        chat(resolved_at=5),
        chat(session_id="open"),
        chat(session_id="again", reopen_flag=1),
    ]
    + [
        chat(session_id="moved"),
        chat(9, session_id="moved", agent_id=7, resolved_at=20),
    ],
    answer=[(MONDAY, None, 4, 1, 1, 1.25, 0.25)],
)
example(
    waiting.queue_depth,
    chats=[
        chat(300, landed_at=-10.5, resolved_at=600),
        chat(301, landed_at=0, resolved_at=0),
    ],
    where="waiting + in_progress > 0 OR mark = '2024-01-01'",
    answer=[
        (at(0), 2, 0, 10),
        (at(300), 1, 1, 300),
        (at(-89 * DAY - 10 * HOUR), 0, 0, None),
    ],
)
example(
    waiting.response_time_percentiles,
    chats=[
        chat(n, landed_at=0, frt=frt)
        for n, frt in enumerate([-1, 0, 60, 60, 61, 90, 500])
    ],
    answer=[(None, 10, 6, 60, 500, 500, 500, 0.5)],
)
example(
    customers.rolling_contacting_users,
    chats=[
        chat(agent_id=1),
        chat(user_id=0),
        chat(-6 * DAY, user_id=6),
        chat(user_id=9),
    ],
    steps=[
        make_event("A", -days_ago * DAY, user_id=user)
        for user, days_ago in [(7, 7), (8, 28), (9, 200)]
    ],
    where="day IN ('2024-01-01', '2024-03-30')",
    answer=[(SATURDAY, 2, 3, 4, 1), (date(2024, 1, 1), 0, 0, 0, 0)],
)
example(
    customers.repeat_contact_rate,
    chats=[chat(resolved_at=10), chat(10, session_id="b"), chat(20)]
    + [chat(10 + 72 * HOUR, session_id="c", tab_id=2, resolved_at=73 * HOUR)],
    order_tags=[tags(("1", 0))],
    answer=[("Late", 1, 1, 0, 1.0), (None, 1, 0, 0, 0.0)],
)
example(
    customers.frequent_complainers,
    chats=[
        chat(-days_ago * DAY, tab_id=i)
        for i, days_ago in [(1, 30), (1, 5), (2, 20), (3, 10), (4, 0)]
    ]
    + [chat(user_id=0, tab_id=tab_id) for tab_id in range(3)],
    orders=[
        order(i, created_at=-days_ago * DAY)
        for i, days_ago in [(1, 40), (2, 39), (2, 11), (3, 10), (4, 9)]
    ],
    answer=[(5, 4, 3, at(-10 * DAY), 2)],
)
example(
    customers.reorder_after_support,
    chats=[
        chat(csat="5"),
        chat(csat="2"),
        chat(tab_id=2, csat="NA"),
        chat(tab_id=3, status=2),
    ],
    orders=[order(1, created_at=-60 * DAY), order(1, created_at=-59 * DAY, status=7)]
    + [order(2, created_at=-46 * DAY, linked_at=0, edt=1.0, delivered_at=60)]
    + [order(3, created_at=-13 * DAY), order(4, created_at=-12 * DAY)],
    answer=[
        ("rejected", "unhappy", 1, 1, 1.0),
        ("late", "unrated", 1, 0, 0.0),
        ("other", "none", 1, 1, 1.0),
    ],
)
example(
    customer_history.customer_history_at_contact,
    chats=[chat(), chat(user_id=0), chat(-9, session_id="b", csat="5", rated_at=0)]
    + [chat(None, csat=csat, rated_at=-99 * DAY) for csat in ("4", "2", "0")],
    orders=[
        order(1, created_at=-60 * DAY, rejected_at=0),
        order(2, created_at=-60 * DAY - 1),
    ]
    + [
        order(3, linked_at=-65, edt=1.0, delivered_at=delivered)
        for delivered in (-20, -5)
    ],
    answer=[
        (5, "s1", at(0), 1, DT, 1, 0, 1, 1, 2),
        (5, "b", at(-9), 1, DT, 2, 0, 0, 0, 2),
        (0, "s1", at(0), 1, DT, None, None, None, None, None),
        *[(5, "s1", None, 1, DT, None, None, None, None, None)] * 3,
    ],
)
example(
    contact_rates.contact_rate_by_segment,
    chats=[chat(), chat(tab_id=2, agent_id=1)],
    orders=[order(1, platform="web"), order(1), order(2, platform="web"), order(None)],
    steps=[make_event(None, None), make_event("A", 0, tab_id=2)],
    where="dimension IN ('platform', 'ps_segment')",
    answer=[
        ("platform", "web", 2, 2, 1, 1, 0.5),
        ("platform", None, 1, 1, 1, 0, 1.0),
        ("ps_segment", None, 2, 2, 1, 1, 0.5),
    ],
)
example(
    contact_rates.contact_rate_by_lateness,
    chats=[chat(aht=40), chat(aht=-1)],
    orders=[
        order(tab_id, linked_at=-60, edt=1.0, delivered_at=seconds_late)
        for tab_id, seconds_late in [
            (1, -900),
            (1, 299),
            (2, 0),
            (3, -1),
            (4, DAY),
            (5, -DAY),
        ]
    ],
    answer=[
        (0, 2, 1, 0.5, 2, 40),
        *((bucket, 1, 0, 0.0, 0, 0) for bucket in (-5, 60, -30)),
    ],
)
example(
    contact_rates.time_to_first_contact,
    chats=[chat(-1), chat(119), chat(400, tab_id=2), chat(300, tab_id=3)],
    orders=[
        order(i, created_at=0, complete_at=t)
        for i, t in enumerate([-1, 900, 60, 300, 600])
    ],
    answer=[(1, 4, 1, 1, 0.75), (5, 2, 1, 0, 0.375), (10, 1, 0, 1, 0.375)],
)
example(
    deadlines.city_daily_breaches,
    orders=[order(city_name=" Örby", **SLOW_ACCEPTANCE)] * 2
    + [
        order(i, city_name="ÖRBY", created_at=-days_ago * DAY)
        for i, days_ago in enumerate([0, 6, 6, 7])
    ],
    where="day = '2024-03-30'",
    answer=[("örby", SATURDAY, 2, 1, 0, 0, 0, 0, 0.5, 0.25)],
)
example(
    deadlines.order_phase_durations,
    orders=[
        order(created_at=0, linked_at=t, driver_assigned_at=20)
        for t in (None, -1, 10.9, 21)
    ],
    answer=[
        (1, "accept", 4, 1, 1, 2, 15.5, 10, 21),
        (1, "assign", 3, 0, 1, 2, 15.0, 9, 21),
        (1, "approach", 4, 4, 0, 0, None, None, None),
    ],
)
example(
    deadlines.hidden_deadline_misses,
    orders=[order(edt=1.0, delivered_at=70.5, **FAST_ACCEPTANCE)] * 2,
    answer=[
        ("No-breach", "acceptance_breach", 2, 0, 0, None),
        ("No-breach", "fe_assignment_breach", 0, 0, 2, None),
        ("No-breach", "fe_arrival_breach", 0, 0, 2, None),
        ("No-breach", "kpt_breach", 0, 0, 2, None),
        ("No-breach", "edt_breach", 0, 2, 0, 100.0),
    ],
)
example(
    deadlines.sla_threshold_sweep,
    orders=[order(created_at=0, linked_at=t, assigned_at=300) for t in (90, 130)],
    where="accept_seconds IN (90, 180) AND assign_seconds IN (300, 420)",
    answer=[
        (90, 300, "acceptance_breach", 2, 1, 20.0),
        (90, 420, "acceptance_breach", 2, 1, 20.0),
        (180, 300, "fe_assignment_breach", 2, 1, 0.0),
        (180, 420, "No-breach", 2, 2, None),
    ],
)
example(
    kitchens.worst_kitchens_per_city,
    orders=[
        order(
            n,
            res_id=res_id,
            city_name="A",
            res_name=f"n{n % 10}",
            **(FAST_ACCEPTANCE, SLOW_ACCEPTANCE)[n < slow_count],
        )
        for res_id, slow_count, order_count in [
            (1, 9, 9),
            (2, 1, 10),
            (3, 2, 20),
            (4, 5, 10),
        ]
        + [(res_id, 0, 10) for res_id in (7, 6, 5)]
        for n in range(order_count)
    ],
    answer=[
        ("a", 1, 4, "n9", 10, 5, 0.5),
        ("a", 2, 3, "n9", 20, 2, 0.1),
        ("a", 3, 2, "n9", 10, 1, 0.1),
        ("a", 4, 5, "n9", 10, 0, 0.0),
        ("a", 5, 6, "n9", 10, 0, 0.0),
    ],
)
example(
    kitchens.kitchen_load_at_acceptance,
    orders=[
        order(tab_id, res_id=8, linked_at=accepted, shipped_at=shipped)
        for tab_id, accepted, shipped in [
            (1, 0, 50),
            (1, 3, 10),
            (2, 0, 20),
            (3, 5, None),
        ]
        + [(4, 10, 11)]
    ],
    answer=[
        (8, 1, at(0), at(10), 1),
        (8, 2, at(0), at(20), 1),
        (8, 3, at(5), None, 2),
        (8, 4, at(10), at(11), 1),
    ],
)
example(
    cases.order_case_timeline,
    chats=[chat(), chat(csat="1")],
    orders=[order(created_at=-9.5), order(2, created_at=0)],
    steps=[make_event("A", 0), make_event(None, 0), make_event("B", None)],
    order_tags=[tags(("07", 30))],
    answer=[
        (1, 1, at(-9.5), "order", "created_at", None),
        (1, 2, at(0), "bot", None, 9),
        (1, 3, at(0), "bot", "A", 0),
        (1, 4, at(0), "chat", "assigned_at", 0),
        (1, 5, at(30), "tag", "07", 30),
    ],
)
example(
    cases.support_cases,
    chats=[
        chat(t, session_id=s, tab_id=t)
        for s, t in [("a", 1), ("b", 1), ("b", 2), ("C", 2)]
    ]
    + [chat(None, session_id=session, tab_id=None) for session in "de"],
    answer=[
        *((s, "C", 3, 2, 4, at(1)) for s in "abC"),
        *((s, s, 1, 0, 1, None) for s in "de"),
    ],
)
example(
    issues.node_tag_agreement,
    chats=[chat(tab_id=tab_id, resolved_at=0) for tab_id in range(5)],
    steps=[
        make_event(node, 0, tab_id=i)
        for i, node in enumerate(["LATE"] * 2 + ["COLD"] * 3)
    ],
    order_tags=[tags((code, 0), tab_id=tab_id) for tab_id, code in enumerate("1333")],
    answer=[
        ("LATE", "Late", 1, 0.5, 2.0, True),
        ("LATE", "cold", 1, 0.5, 2 / 3, False),
        ("COLD", "cold", 2, 1.0, 4 / 3, True),
    ],
)
example(
    issues.tag_changes_during_chat,
    chats=[
        chat(resolved_at=9, aht=9),
        chat(-5, resolved_at=0, aht=-1),
        chat(resolved_at=-1),
    ],
    order_tags=[tags(("1", 0), ("2", 9))],
    answer=[("Late", "Spilled", 1, 9.0), (None, "Late", 1, None)],
)
example(
    issues.tag_cooccurrence,
    order_tags=[tags(("1", 9), ("2", 5)), tags(("7", 0)), tags(("1", None), tab_id=2)]
    + [tags(("3", 0), tab_id=3), tags(("43", 0), tab_id=4)],
    answer=[("Late", "Spilled", 1, 1, 0.5, 1.5), ("Spilled", "Late", 1, 0, 1.0, 1.5)],
)
example(
    spikes.chat_spike_alerts,
    chats=[chat(n - days_ago * DAY) for days_ago in range(15, 30) for n in range(4)]
    + [chat(n) for n in range(8)]
    + [chat(HOUR + n) for n in range(5)],
    orders=[order(city_name="a"), order(city_name="B")],
    where="hour_start >= '2024-03-30'",
    answer=[("B", at(0), 8, 2.0, 2.0, False), ("B", at(HOUR), 5, 0.0, 0.0, True)],
)
example(
    visits.bot_sessions,
    steps=[make_event("MENU", 0)] * 2
    + [
        make_event("LATE", 1800),
        make_event("COLD", 1800, tab_id=2),
        make_event(AGENT_NODE, 3601, tab_id=None),
    ],
    answer=[
        (5, at(0), at(1800), 3, 2, "COLD", False),
        (5, at(3601), at(3601), 1, 0, None, True),
    ],
)
example(
    paths.bot_node_transitions,
    steps=[
        make_event(node, t)
        for node, t in [("B", 0), ("A", 0), ("A", 0), ("A", 1800), ("B", 3601)]
    ],
    answer=[
        ("A", "B", 1, 0.5, 0.0),
        ("B", "A", 1, 0.5, 1800.0),
        ("A", None, 1, 0.5, None),
        ("B", None, 1, 0.5, None),
    ],
)
example(
    paths.top_escalation_paths,
    steps=[
        make_event(node, t, tab_id=tab_id)
        for tab_id in (1, 2, 3)
        for t, node in enumerate("XBC")
    ]
    + [
        make_event(AGENT_NODE, t, tab_id=tab_id)
        for tab_id, t in [(1, 3), (1, 4), (2, 1800), (3, 1801)]
    ],
    answer=[(1, "X", "B", "C", 2, 2), (2, "B", "C", AGENT_NODE, 1, 1)],
)
example(
    paths.bot_loops,
    steps=[make_event("A", t) for t in (-1801, 0, 1, 1801, 1802)]
    + [make_event("B", t) for t in (3602, 3603, 3604, 3604)],
    answer=[(1, "A", at(0), at(1802), 4, "B")],
)
example(
    deflection.bot_deflection_by_issue,
    chats=[chat(1800), chat(1801)],
    steps=[
        make_event("LATE", 0),
        make_event("LATE", 1700),
        make_event("LATE", DAY),
        make_event("COLD", -1),
    ],
    answer=[("LATE", MONDAY, 2, 1, 0.5, 1800.0), ("COLD", MONDAY, 1, 0, 1.0, None)],
)
example(
    deflection.bot_escalation_funnel,
    chats=[chat(DAY), chat(DAY + 1, tab_id=2), chat(9, tab_id=3), chat(9, tab_id=4)],
    steps=[make_event(AGENT_NODE_VARIANT, 0, tab_id=tab_id) for tab_id in (1, 2)]
    + [
        make_event(AGENT_NODE, 0, tab_id=3),
        make_event("LATE", 1, tab_id=3),
        make_event(AGENT_NODE, 0, tab_id=4),
    ],
    answer=[(SATURDAY, 4, 3, 2, 1)],
)
example(
    coverage.calendar_quality_report,
    chats=[
        chat(14 * HOUR - 1, rated_at=12 * HOUR - 13),
        chat(tab_id=2),
        chat(None, tab_id=None),
    ],
    orders=[order()] * 3 + [order(2, dt="20231101")],
    where="dt >= '20240330'",
    answer=[
        (DT, 5, 2, at(14 * HOUR - 1), at(12 * HOUR - 13), 3, 0, 0, 1, 1),
        ("20240331", 0, 0, None, None, 0, 0, 1, 1, 1),
    ],
)
example(
    coverage.duplicate_chat_keys,
    chats=[chat(), chat(), chat(tab_id=2), chat(None, tab_id=2), chat(1, tab_id=2)],
    orders=[order()] * 2,
    answer=[(DT, 5, "s1", at(0), 3, 2, 3, 2), (DT, 5, "s1", None, 1, 1, 1, 1)],
)
example(
    coverage.unmatched_chat_reasons,
    chats=[chat(tab_id=tab_id) for tab_id in (None, 1, 2, 3, 4)],
    orders=[order(1), order(1, clubbing_flag=None), order(2, clubbing_flag=None)]
    + [order(2, dt="20231101"), order(3, dt="20240401")],
    answer=[
        (DT, "no_order_id", 1, 0, 0.2),
        (DT, "matched", 1, 1, 0.2),
        (DT, "flag_missing", 1, 1, 0.2),
        (DT, "outside_lookback", 1, 1, 0.2),
        (DT, "unknown_order", 1, 1, 0.2),
    ],
)
example(
    recovery.recover_chat_orders,
    chats=[chat(t, tab_id=None) for t in (0, 1801, DAY + 1)] + [chat()],
    orders=[order(8, created_at=1801 - DAY), order(7, created_at=0)],
    steps=[
        make_event("A", t, tab_id=i)
        for i, t in [(1, -1801), (6, -1800), (3, -5), (3, 0), (2, 0)]
    ],
    answer=[
        (5, "s1", at(0), DT, "bot_step", 3, 3),
        (5, "s1", at(1801), DT, "recent_order", 7, 2),
        (5, "s1", at(DAY + 1), DT, "none", None, 0),
    ],
)
example(
    order_rows.order_milestone_quarantine,
    orders=[order(None, status=7)] * 2
    + [
        order(1, **FAST_ACCEPTANCE),
        order(1, shipped_at=-95, user_paid_amount=float("nan"), **FAST_ACCEPTANCE),
    ]
    + [order(2, **FAST_ACCEPTANCE)] * 2,
    answer=[
        (None, DT, "no_id,no_creation,rejection_mismatch", 2),
        (1, DT, "conflict", 1),
        (1, DT, "out_of_order,bad_amount,conflict", 1),
    ],
)
example(
    order_rows.latest_order_versions,
    orders=[
        order(rejected_at=50, status=7),
        order(status=3, **SLOW_ACCEPTANCE),
        order(None),
    ]
    + [order(dt="20240331", picked_at=0, **FAST_ACCEPTANCE)] * 2,
    answer=[(1, DT, 3, at(50), 2, 4, 3)],
)
example(
    feeds.source_column_profile,
    orders=[order(kpt=kpt) for kpt in (0.0, -0.0, float("nan"), float("nan"), None)],
    steps=[make_event(node, 0) for node in ("", "  ", "\t", "A", "a", "a", None)],
    where="column_name IN ('kpt', 'node', 'dt')",
    answer=[
        ("order_history", DT, "kpt", 5, 1, 0, 2),
        ("bot_events", DT, "node", 7, 1, 2, 5),
    ],
)
example(
    feeds.feed_silence_gaps,
    chats=[chat(0, rated_at=5), chat(DAY + 0.5, status=2)],
    steps=[make_event("A", t) for t in (0, 3600, 7201, 10_802, 10_802)],
    answer=[
        ("chat_assigned", SATURDAY, at(0), at(DAY + 0.5), DAY, 1),
        ("bot_step", SATURDAY, at(3600), at(7201), 3601, 2),
    ],
)
example(
    feeds.arrival_lag_profile,
    chats=[chat(t) for t in (DAY, 0, 0, 1, -11 * HOUR, None)],
    chat_updates=[rows.update(1, dt="20240320")],
    answer=[
        ("chat_history", -1, 1, 0.25),
        ("chat_history", 0, 2, 0.75),
        ("chat_history", 1, 1, 1.0),
        ("chat_updates", 10, 1, 1.0),
    ],
)
example(
    drift.run_window_drift,
    chats=[chat(tab_id=tab_id) for tab_id in (1, 2, 3)],
    orders=[order(1, dt="20240129"), order(2, dt="20240130"), order(3, dt="20231101")],
    steps=[make_event("LATE", -5, tab_id=tab_id, dt="20240329") for tab_id in (1, 2)]
    + [make_event("COLD", -9, tab_id=tab_id, dt="20240331") for tab_id in (2, 3)],
    answer=[(DT, 3, 1, 1, 1)],
)
example(
    drift.issue_mix_drift,
    steps=[
        make_event("LATE", -7 * DAY),
        make_event("COLD", 0),
        make_event("COLD", 0),
        make_event("MENU", 0),
    ]
    + [make_event("AIR", 14 * DAY)],
    answer=[(MONDAY, 1, log(2) / 3, "COLD")],
)
example(
    vocabulary.unknown_vocabulary,
    steps=[
        make_event("la te", 0),
        make_event("la te", 5, tab_id=2),
        make_event("", None),
        make_event("LATE", 0),
    ],
    order_tags=[tags((" 07", 3), (" 07", 3), ("7", 0), (None, 0), tab_id=None)],
    answer=[
        ("node", "la te", 2, 2, at(0), at(5), "LATE"),
        ("node", "", 1, 1, None, None, None),
        ("tag", " 07", 2, 0, at(3), at(3), "7"),
    ],
)
example(
    milestones.milestone_source_agreement,
    orders=[
        order(picked_at=picked, shipped_at=shipped)
        for picked, shipped in [
            (None, None),
            (0, None),
            (None, 0),
            (0, 60),
            (0, -10),
            (0, 61),
        ]
    ],
    where="milestone = 'picked_at'",
    answer=[(1, "picked_at", 1, 1, 1, 2, 1, 25.0)],
)
example(
    milestones.unstaged_chat_reasons,
    chats=[chat(), chat(-100, tab_id=2), chat(tab_id=2), chat(tab_id=3)],
    orders=[
        order(**SLOW_ACCEPTANCE),
        order(**SLOW_ACCEPTANCE),
        order(2, **FAST_ACCEPTANCE),
    ],
    answer=[
        (DT, "staged", 2, 0.4),
        (DT, "chat_before_order", 1, 0.2),
        (DT, "no_rider_assignment", 1, 0.2),
        (DT, "no_order", 1, 0.2),
    ],
)
example(
    corrections.chat_update_changes,
    chats=[chat(aht=5), chat(aht=5), chat(csat="1"), chat(1)],
    chat_updates=[rows.update(2, csat="5"), rows.update(1, aht=7)],
    where="column_name IN ('aht', 'csat', 'status')",
    answer=[("aht", 3, 0, 0, 2), ("csat", 3, 2, 1, 0), ("status", 3, 0, 0, 0)],
)
