"""Tests for tool call linking, ordering, validation and serialisation. All chats are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import lit, parse_json, try_parse_json

from mealdesk.llm.json_schema import conforms_to_schema
from mealdesk.llm.tool_calls import format_messages
from mealdesk.session import session_settings
from tests.comparison import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose, table

LOG_SCHEMA = "conv_id long, turn long, role string, text string"
FIND_TOOL_SCHEMA = {
    "type": "object",
    "description": "Looks for dishes.",
    "properties": {
        "dish": {
            "type": "string",
            "minLength": 2,
            "maxLength": 6,
            "pattern": "^[a-zé]",
        },
        "count": {"type": "integer", "minimum": 1, "maximum": 9},
        "diet": {"enum": ["vegan", None, 1]},
        "near": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": ["number", "boolean"]},
        },
        "prices": {"type": "object", "additionalProperties": {"type": "number"}},
    },
    "required": ["dish"],
    "additionalProperties": False,
}
TOOLS = {"find": FIND_TOOL_SCHEMA, "ping": {}}


def make_tool_call(call_id, name="ping", **fields) -> str:
    return (
        f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields})}</tool_call>"
    )


def result(call_id, content="done") -> str:
    return json.dumps({"id": call_id, "content": content})


def make_random_graph() -> dict[str, list[str]]:
    rng = random.Random(3)
    dependencies = {
        f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.2] for n in range(30)
    }
    return dict(rng.sample(list(dependencies.items()), len(dependencies)))


CONVERSATIONS = {
    "sound": [
        ("user", 'Soup, "please"'),
        ("tool", result("b", {"z": 1.50, "a": [1, None]})),
        (
            " Assistant",
            make_tool_call("b", depends_on=["a"])
            + "Looking."
            + make_tool_call("a", "find", arguments='{ "dish":"soup", "count": 2 }'),
        ),
        ("user", "Thanks"),
        ("tool", result("a")),
    ],
    "graph": [
        (
            "assistant",
            "".join(
                make_tool_call(call_id, depends_on=deps)
                for call_id, deps in make_random_graph().items()
            ),
        )
    ],
    "earlier": [
        ("assistant", make_tool_call("a")),
        ("assistant", make_tool_call("b", depends_on=["a", None])),
    ]
    + [("tool", result("a")), ("tool", result("b"))],
    "quoted_by_user": [("user", make_tool_call("a"))],
    "odd_texts": [("user", text) for text in [*EDGE_CASE_TEXTS, make_prose(1, 50_000)]],
    "malformed_call": [
        ("assistant", '<tool_call>{"id": </tool_call><tool_call>7</tool_call>')
    ],
    "unknown_tool": [("assistant", make_tool_call("a", "fly")), ("tool", result("a"))],
    "invalid_arguments": [
        ("assistant", make_tool_call("a", "find")),
        ("tool", result("a")),
    ],
    "duplicate_call": [("assistant", make_tool_call("a") * 2), ("tool", result("a"))],
    "unanswered_call": [("assistant", make_tool_call("a"))],
    "unmet_dependency": [
        ("assistant", make_tool_call("a", depends_on=["b"])),
        ("assistant", make_tool_call("b")),
    ]
    + [("tool", result("a")), ("tool", result("b"))],
    "dependency_cycle": [
        ("assistant", make_tool_call("a", depends_on=["a"]) + make_tool_call("b"))
    ]
    + [("tool", result("a")), ("tool", result("b"))],
    "malformed_result": [("tool", "{"), ("tool", None)],
    "orphan_result": [("tool", result("a"))],
    "duplicate_result": [
        ("assistant", make_tool_call("a")),
        ("tool", result("a")),
        ("tool", result("a", 2)),
    ],
}
NAMES = list(CONVERSATIONS)
ROWS = [
    (conv_id, 700 * turn, role, text)
    for conv_id, messages in enumerate(CONVERSATIONS.values())
    for turn, (role, text) in enumerate(messages)
]
NULL_ID_ROWS = [
    (None, None, None, None),
    (None, 1, "user", "tie a"),
    (None, 1, "user", "tie b"),
]


@pytest.fixture(scope="module")
def formatted(spark):
    """Format a log with every row duplicated and return each conversation's messages in order."""
    rows = format_messages(
        table(spark, (ROWS + NULL_ID_ROWS) * 2, LOG_SCHEMA), TOOLS
    ).collect()
    by_name = {name: [] for name in [*NAMES, None]}
    for row in sorted(rows, key=lambda row: row.position):
        by_name[None if row.conv_id is None else NAMES[row.conv_id]].append(row)
    return by_name


def test_assigns_one_sequential_position_per_message(formatted):
    for name, messages in {**CONVERSATIONS, None: NULL_ID_ROWS}.items():
        assert [row.position for row in formatted[name]] == list(range(len(messages)))


def test_results_follow_their_calls_in_canonical_form(formatted):
    assert [row.message for row in formatted["sound"]] == [
        '{"content":"Soup, \\"please\\"","role":"user"}',
        '{"content":"Looking.","role":"assistant","tool_calls":['
        '{"arguments":{"count":2,"dish":"soup"},"id":"a","name":"find"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"ping"}]}',
        '{"content":"done","name":"find","role":"tool","tool_call_id":"a"}',
        '{"content":{"a":[1,null],"z":1.5},"name":"ping","role":"tool","tool_call_id":"b"}',
        '{"content":"Thanks","role":"user"}',
    ]


def test_orders_calls_by_topological_level(formatted):
    graph, expected = make_random_graph(), []
    sorter = TopologicalSorter(graph)
    sorter.prepare()
    while ready := sorter.get_ready():
        expected += [name for name in graph if name in ready]
        sorter.done(*ready)
    (message,) = formatted["graph"]
    assert [
        call["id"] for call in json.loads(message.message)["tool_calls"]
    ] == expected


def test_reports_exactly_the_expected_problems(formatted):
    actual = {
        name: {p for row in rows for p in row.problems}
        for name, rows in formatted.items()
    }
    problems = {name: {name} for name in NAMES[NAMES.index("malformed_call") :]}
    assert actual == {
        **dict.fromkeys(actual, set()),
        **problems,
        "graph": {"unanswered_call"},
    }


def test_text_round_trips_through_serialisation(formatted):
    for name in ("odd_texts", "quoted_by_user"):
        contents = [json.loads(row.message)["content"] for row in formatted[name]]
        assert contents == [text or "" for _, text in CONVERSATIONS[name]]


def test_all_null_row_sorts_last(formatted):
    assert formatted[None][-1].message == '{"content":"","role":"unknown"}'


def test_preserves_malformed_call_verbatim(formatted):
    (message,) = formatted["malformed_call"]
    assert json.loads(message.message)["tool_calls"] == [
        {"unparsed": '{"id": '},
        {"unparsed": "7"},
    ]


def test_texts_are_shuffled_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(format_messages(table(spark, ROWS[:5], LOG_SCHEMA), {}))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum("text#" in columns or "first#" in columns for columns in shuffle_inputs)
        == 1
    )


def test_empty_log_returns_no_messages(spark):
    assert format_messages(table(spark, [], LOG_SCHEMA), {}).isEmpty()


def test_validates_arguments_against_every_schema_keyword(spark):
    valid = [{}, {"count": 9.0}, {"diet": None}, {"diet": 1}, {"near": [1e300, True]}]
    valid += [{"dish": "éclair"}, {"prices": {"a b": 1, "c": 2.5}}]
    invalid = [{"dish": dish} for dish in (7, None, "x", "lasagne", "Soup")]
    invalid += [{"count": count} for count in (0, 10, 1.5, "2", True)]
    invalid += [
        {"diet": "1"},
        {"near": [1, 2, 3]},
        {"near": ["1"]},
        {"near": [None]},
        {"near": {}},
    ]
    invalid += [{"prices": {"a": "1"}}, {"colour": "red"}]
    cases = [(json.dumps({"dish": "soup", **overrides}), True) for overrides in valid]
    cases += [
        (json.dumps({"dish": "soup", **overrides}), False) for overrides in invalid
    ]
    cases += [(text, False) for text in ("{}", "[]", '"soup"', "null", "{", None)]
    validated_df = table(spark, cases, "text string, expected boolean").select(
        "text",
        "expected",
        conforms_to_schema(try_parse_json("text"), FIND_TOOL_SCHEMA).alias("found"),
    )
    assert [
        row.text for row in validated_df.collect() if row.found is not row.expected
    ] == []


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(parse_json(lit("1")), {"properties": {"a": {"oneOf": []}}})
