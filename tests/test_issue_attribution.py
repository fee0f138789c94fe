"""Test how tags and chatbot steps are attributed to chats, using hand-computed cases."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr, map_from_entries

from mealdesk.functions.nodes import (
    AGENT_NODE,
    AGENT_NODE_VARIANT,
    AGENT_OPTION,
    HELP_NODE,
)
from mealdesk.plans.bot_steps import bot_issue_events
from mealdesk.plans.facts import chat_facts
from mealdesk.plans.tags import chat_latest_tag, explode_tags
from mealdesk.sources.days import DayRange
from mealdesk.sources.schemas import CHAT_FACTS, ORDER_TAGS
from mealdesk.sources.tables import Sources
from tests.comparison import assert_same_rows
from tests.rows import at, make_chat, make_event, frame, make_order, tags, values


def make_agent_request(seconds, **columns):
    return make_event(AGENT_NODE, seconds, user_selected_option=AGENT_OPTION, **columns)


@pytest.mark.parametrize(
    ("entries", "label"),
    [
        pytest.param(
            [("1", 0), ("2", 600), ("3", 601)], "Spilled", id="set at the close"
        ),
        pytest.param(
            [("1", 0), ("43", 300)], None, id="unlisted code hides an earlier one"
        ),
        pytest.param([("3", 0), ("2", 0), ("43", 0)], "cold", id="tie"),
        pytest.param([("1", -90 * 86_400), ("2", None)], "Late", id="however old"),
    ],
)
def test_latest_tag(spark, make_dir, entries, label):
    data_dir = make_dir(
        chat_history=[make_chat(resolved_at=at(600))], order_tags=[tags(*entries)]
    )
    assert values(chat_latest_tag(spark, data_dir), "tags") == [label]


def test_null_ids_and_timestamps_match_no_tag(spark, make_dir):
    data_dir = make_dir(
        chat_history=[
            make_chat(resolved_at=None),
            make_chat(resolved_at=at(600), tab_id=None),
        ],
        order_tags=[tags(("1", 0)), tags(("1", 0), tab_id=None)],
    )
    assert values(chat_latest_tag(spark, data_dir), "tags") == [None, None]


def test_explode_tags_supports_map_type(spark):
    array_df = frame(
        spark, [tags(("1", 0), ("2", 60)), tags(), {"tab_id": 2}], ORDER_TAGS
    )
    entries = expr("transform(tag_list, e -> (e.code, struct(e.added_on AS added_on)))")
    map_df = array_df.withColumn("tag_list", map_from_entries(entries))
    assert_same_rows(explode_tags(map_df), explode_tags(array_df))


@pytest.mark.parametrize(
    ("events", "kept"),
    [
        pytest.param(
            [make_event(HELP_NODE, 0), make_agent_request(5, tab_id=2)],
            [2],
            id="across orders",
        ),
        pytest.param(
            [make_event(HELP_NODE, -86_400), make_agent_request(5)],
            [1],
            id="across days",
        ),
        pytest.param(
            [make_event(HELP_NODE, 0), make_event("MENU", 1), make_agent_request(5)],
            [],
            id="step between",
        ),
        pytest.param(
            [make_event(HELP_NODE, 0, user_id=6), make_agent_request(5)],
            [],
            id="another user",
        ),
        pytest.param(
            [make_event(HELP_NODE, 0), make_agent_request(5), make_agent_request(5)],
            [1],
            id="copy follows itself",
        ),
        pytest.param(
            [make_event(HELP_NODE, 0), make_agent_request(None)],
            [1],
            id="no time sorts last",
        ),
        pytest.param(
            [
                make_event(HELP_NODE, 0),
                make_event(AGENT_NODE, 5),
                make_agent_request(5),
            ],
            [],
            id="option tie",
        ),
        pytest.param(
            [make_event(AGENT_NODE_VARIANT, 0)] * 2, [1, 1], id="variant needs no offer"
        ),
        pytest.param(
            [make_event(AGENT_NODE_VARIANT.replace("  ", " "), 0)], [], id="one space"
        ),
    ],
)
def test_escalations(spark, make_dir, events, kept):
    actual = values(
        bot_issue_events(spark, make_dir(bot_events=events)), "tab_id", "node"
    )
    assert actual == [(tab_id, AGENT_NODE) for tab_id in kept]


def test_run_uses_in_range_bot_events_and_sixty_day_order_lookback(spark, make_dir):
    data_dir = make_dir(
        chat_history=[
            make_chat(tab_id=1),
            make_chat(tab_id=2),
            make_chat(tab_id=3, dt="20240329"),
        ],
        order_history=[
            make_order(tab_id=1, dt="20240130"),
            make_order(tab_id=2, dt="20240129"),
        ],
        bot_events=[
            make_event("LATE", -5, tab_id=1, dt="20240329"),
            make_event("COLD", -5, tab_id=2),
        ],
    )
    computed_at = datetime(2024, 3, 10, 2, 30)
    facts_df = chat_facts(
        Sources.read(spark, data_dir), DayRange("20240330", "20240331"), computed_at
    )
    assert facts_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CHAT_FACTS
    ]
    assert values(facts_df, "tab_id", "order_status", "node", "row_computed_at") == [
        (1, 6, None, computed_at),
        (2, None, "COLD", computed_at),
    ]
