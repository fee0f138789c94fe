"""Test that replaying the full history through each stream matches its reference SQL."""

from functools import partial

import pytest

from mealdesk.statements import load_statement
from mealdesk.streaming import (
    acceptance,
    boards,
    bursts,
    escalations,
    handoffs,
    ingest,
    upserts,
)
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_checks_concurrently

STREAMS = [
    ingest.stream_chat_facts,
    upserts.stream_chat_upserts,
    escalations.stream_bot_escalations,
    bursts.stream_order_bot_bursts,
    handoffs.stream_bot_chat_handoffs,
    boards.stream_quality_flags,
    boards.stream_chat_load_windows,
    acceptance.stream_acceptance_alerts,
    ingest.stream_chat_ingest,
]

BATCH_EQUIVALENTS = {
    "stream_chat_facts": "build_chat_facts",
    "stream_quality_flags": "validate_chat_facts",
}


def check(spark, query, data_dir):
    sql = load_statement(BATCH_EQUIVALENTS.get(query.__name__, query.__name__))
    assert_matches_sql(query(spark, data_dir), sql, data_dir, ["row_computed_at"])


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir):
    """Run each check in its own session, as starting a stream briefly changes the session config."""

    def make_check(query):
        return partial(check, spark.newSession(), query, odd_dir)

    yield from run_checks_concurrently(request, make_check)


@pytest.mark.parametrize("query", STREAMS)
def test_replay_matches_reference_sql(checks, query):
    checks[(query,)].result()
