"""Test skew handling in the order join.

Regular keys are joined in one shuffle and hot keys across many tasks, with identical results.
"""

import re

import pytest

from mealdesk.operators import crowds
from mealdesk.plans.facts import chat_facts, counted_facts, get_order_references
from mealdesk.session import session_settings
from mealdesk.sources.days import REPORTING_PERIOD
from mealdesk.sources.tables import Sources
from mealdesk.statements import load_statement
from tests.comparison import assert_matches_sql, physical_plan
from tests.rows import make_chat, make_event, make_order, tags, values


@pytest.fixture(scope="module")
def crowded(spark, make_dir):
    """Build sources where orders 1-4 are each a hot key in a different table and order 5 is not."""
    row_indices = range(crowds.MAX_LISTED_ROWS)
    data_dir = make_dir(
        chat_history=[
            *(make_chat(tab_id=n) for n in range(1, 6)),
            *(make_chat(aht=n) for n in row_indices),
        ],
        order_history=[make_order(tab_id=2, res_id=n) for n in row_indices],
        order_tags=[tags(*(("1", n) for n in row_indices), tab_id=3)],
        bot_events=[make_event("LATE", n, tab_id=4) for n in row_indices],
    )
    return Sources.read(spark, data_dir)


def test_detects_hot_keys_in_any_source_table(crowded):
    order_refs_df = get_order_references(crowded)
    hot_keys_df = order_refs_df.filter(
        crowds.may_be_hot_key(order_refs_df, "tab_id")
    ).distinct()
    assert values(hot_keys_df, "tab_id") == [1, 2, 3, 4]


def test_hot_and_regular_keys_share_wide_scans(spark, crowded):
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, static_plan_conf):
        plan = physical_plan(counted_facts(crowded, REPORTING_PERIOD), "simple")
    assert len(re.findall("- Exchange ", plan)) < 20
    for column in ("res_name", "user_selected_option"):
        assert len(re.findall(rf"FileScan parquet \[[^]]*{column}", plan)) == 1


@pytest.mark.parametrize("listed_share", [0.0, 0.5, 1.0])
def test_facts_are_independent_of_hot_key_threshold(
    spark, odd_dir, monkeypatch, listed_share
):
    sources = Sources.read(spark, odd_dir)
    key_counts_df = (
        get_order_references(sources.for_run(REPORTING_PERIOD))
        .groupBy("tab_id")
        .count()
    )
    threshold = (
        key_counts_df.approxQuantile("count", [listed_share], 0)[0]
        if listed_share
        else 0
    )
    monkeypatch.setattr(crowds, "MAX_LISTED_ROWS", threshold)
    facts_df = chat_facts(sources, REPORTING_PERIOD)
    assert_matches_sql(
        facts_df, load_statement("build_chat_facts"), odd_dir, ["row_computed_at"]
    )
