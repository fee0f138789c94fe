"""Test escalation probabilities and frequent sequences against brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product, zip_longest

import pytest

from mealdesk.chatbot.odds import bot_escalation_odds
from mealdesk.chatbot.patterns import frequent_bot_sequences
from mealdesk.functions.nodes import AGENT_NODE
from tests.odd_tables import generate_edge_case_tables
from tests.rows import make_event


def group_steps_by_order(events):
    steps_by_order = defaultdict(set)
    for row in events:
        if None not in (row["tab_id"], row["created_at"], row["node"]):
            steps_by_order[row["tab_id"]].add((row["created_at"], row["node"]))
    return [sorted(steps) for steps in steps_by_order.values()]


def test_escalation_odds_match_fixed_point_iteration(spark, odd_dir):
    transitions = defaultdict(Counter)
    for steps in group_steps_by_order(generate_edge_case_tables(seed=1)["bot_events"]):
        for (time, node), next_step in zip_longest(steps, steps[1:]):
            same_session = next_step and next_step[0] - time <= timedelta(minutes=30)
            if not node.startswith(AGENT_NODE):
                transitions[node][next_step[1] if same_session else None] += 1

    def expected_next_value(node, value_fn):
        return (
            sum(count * value_fn(dst) for dst, count in transitions[node].items())
            / transitions[node].total()
        )

    probs, lengths = {}, {}
    for _ in range(500):
        for node in transitions:
            probs[node] = expected_next_value(
                node, lambda dst: probs.get(dst, dst not in (None, *transitions))
            )
            lengths[node] = 1 + expected_next_value(
                node, lambda dst: lengths.get(dst, 0)
            )

    actual = {
        row.node: tuple(row[1:])
        for row in bot_escalation_odds(spark, odd_dir).collect()
    }
    assert actual == {
        n: pytest.approx((transitions[n].total(), probs[n], lengths[n]))
        for n in transitions
    }


def contains_pattern(steps, pattern):
    matched_at = None
    for target in pattern:
        times = [
            time
            for time, node in steps
            if node == target and (not matched_at or time > matched_at)
        ]
        if not times:
            return False
        matched_at = times[0]
    return True


@pytest.mark.parametrize("min_support_pct", [2, 12])
def test_frequent_sequences_match_brute_force(spark, make_dir, min_support_pct):
    rng = random.Random(5)
    nodes = ["A", "B", "C", "a", ""]
    events = [
        make_event("RARE", 0, tab_id=-1),
        make_event("A", None),
        make_event("A", 0, tab_id=None),
    ]
    for tab_id in range(149):
        weights = [rng.random() ** 4 for _ in range(len(nodes) + 1)]
        for node in rng.choices(
            [*nodes, None], weights, k=rng.choice([1, 3, 6, 12, 60])
        ):
            events.append(make_event(node, rng.randrange(25), tab_id=tab_id))

    orders = group_steps_by_order(events)
    expected = {}
    for length in (2, 3, 4):
        for pattern in product(nodes, repeat=length):
            count = sum(contains_pattern(steps, pattern) for steps in orders)
            if count * 100 >= len(orders) * min_support_pct:
                expected[(*pattern, None, None)[:4]] = (count, count / len(orders))

    data_dir = make_dir(bot_events=events)
    actual = frequent_bot_sequences(spark, data_dir, min_support_pct).collect()
    assert len(actual) == len(expected)
    assert {tuple(row[:4]): tuple(row[4:]) for row in actual} == expected


def test_too_many_candidate_patterns_raises_instead_of_truncating(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("mealdesk.chatbot.patterns.MAX_CANDIDATES", 20)
    with pytest.raises(ValueError, match="More than 20 candidate"):
        frequent_bot_sequences(spark, odd_dir)


@pytest.mark.parametrize("query", [bot_escalation_odds, frequent_bot_sequences])
def test_empty_event_log_returns_no_rows(spark, make_dir, query):
    assert query(spark, make_dir()).isEmpty()
