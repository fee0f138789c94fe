"""Tests for streaming jobs with out-of-order rows, restarts and replayed micro-batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from mealdesk.sources.days import REPORTING_PERIOD
from mealdesk.sources.inbox import Inbox
from mealdesk.sources.schemas import SOURCE_SCHEMAS
from mealdesk.sources.tables import Sources, read_table
from mealdesk.statements import load_statement
from mealdesk.streaming.acceptance import (
    ACCEPTED,
    CREATED,
    MILESTONES,
    REJECTED,
    AcceptanceAlerts,
)
from mealdesk.streaming.boards import ChannelLoad, QualityFlags
from mealdesk.streaming.bursts import OrderBursts
from mealdesk.streaming.escalations import BotEscalations
from mealdesk.streaming.handoffs import BotChatHandoffs
from mealdesk.streaming.ingest import ChatFactsStream, ChatIngest
from mealdesk.streaming.upserts import ChatUpserts
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import at, make_chat, frame, values

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)


def crash_before_commit(job, *streams):
    """Run the job and inject a failure after it writes a batch but before Spark commits it."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(*streams)


@pytest.fixture
def rough_run(spark, tmp_path):
    """Stream the edge-case tables in two arbitrary halves, crashing and restarting on the second."""

    def run(job_class, table_names, *job_args):
        def create_job():
            return job_class(spark, str(tmp_path / "job"), *job_args)

        def deliver(split_index):
            for name, inbox in zip(table_names, inboxes):
                inbox.deliver(
                    frame(spark, EDGE_CASE_TABLES[name][split_index::2], inbox.schema)
                )
            return [inbox.stream() for inbox in inboxes]

        inboxes = [
            Inbox(spark, str(tmp_path / name), SOURCE_SCHEMAS[name])
            for name in table_names
        ]
        create_job().catch_up(*deliver(0))
        streams = deliver(1)
        crash_before_commit(create_job(), *streams)
        job = create_job()
        job.catch_up(*streams)
        return job

    return run


def test_chat_ingest(rough_run, odd_dir):
    job = rough_run(ChatIngest, ["chat_history"])
    ingested_sql = load_statement("stream_chat_ingest")
    assert_matches_sql(job.result(), ingested_sql, odd_dir)
    quarantined_sql = f"{load_statement('agent_chats')} EXCEPT {ingested_sql}"
    assert_matches_sql(job.quarantine.read(), quarantined_sql, odd_dir)


def test_chat_facts(spark, rough_run, odd_dir):
    sources = Sources.read(spark, odd_dir)
    job = rough_run(ChatFactsStream, ["chat_history"], sources, REPORTING_PERIOD)
    assert_matches_sql(
        job.result(), load_statement("build_chat_facts"), odd_dir, ["row_computed_at"]
    )


def test_chat_upserts(spark, rough_run, odd_dir, tmp_path):
    ChatUpserts(spark, str(tmp_path / "job")).load(
        read_table(spark, odd_dir, "chat_history")
    )
    job = rough_run(ChatUpserts, ["chat_updates"])
    assert_matches_sql(job.result(), load_statement("stream_chat_upserts"), odd_dir)
    assert_matches_sql(
        job.store.chats.read(), load_statement("upsert_chat_updates"), odd_dir
    )
    null_key_sql = "FROM chat_updates WHERE user_id IS NULL OR session_id IS NULL OR assigned_at IS NULL"
    assert_matches_sql(job.store.rejected.read(), null_key_sql, odd_dir)


def test_quality_flags(spark, rough_run, odd_dir):
    orders_df = read_table(spark, odd_dir, "order_history")
    job = rough_run(QualityFlags, ["chat_history"], orders_df, REPORTING_PERIOD)
    assert_matches_sql(job.result(), load_statement("validate_chat_facts"), odd_dir)


@pytest.mark.parametrize(
    ("job_class", "tables", "stated_by"),
    [
        (ChannelLoad, ["chat_history"], "stream_chat_load_windows"),
        (BotEscalations, ["bot_events"], "stream_bot_escalations"),
        (OrderBursts, ["bot_events"], "stream_order_bot_bursts"),
        (BotChatHandoffs, ["bot_events", "chat_history"], "stream_bot_chat_handoffs"),
    ],
)
def test_late_rows_update_earlier_results(
    rough_run, odd_dir, job_class, tables, stated_by
):
    assert_matches_sql(
        rough_run(job_class, tables).result(), load_statement(stated_by), odd_dir
    )


def test_job_started_on_empty_source_processes_new_files(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), SOURCE_SCHEMAS["chat_history"])
    job = ChatIngest(spark, str(tmp_path / "job"))
    query = job.start(inbox.stream(), every="1 second")
    try:
        for rows in ([make_chat()], [make_chat(), make_chat(assigned_at=at(0.000001))]):
            inbox.deliver(frame(spark, rows, inbox.schema))
            query.processAllAvailable()
            assert job.result().count() == len(rows)
    finally:
        query.stop()


def test_acceptance_alerts_use_event_time(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), MILESTONES)
    seconds_per_day = timedelta(days=1).total_seconds()

    def create_job():
        return AcceptanceAlerts(spark, str(tmp_path / "job"))

    def deliver(*events):
        rows = [
            {"tab_id": tab_id, "kind": kind, "happened_at": at(t)}
            for tab_id, kind, t in events
        ]
        inbox.deliver(frame(spark, rows, MILESTONES))

    def run_and_collect_alerts():
        create_job().catch_up(inbox.stream())
        return values(create_job().result(), "tab_id", "outcome", "seconds_late")

    deliver((1, CREATED, 0), (2, CREATED, 0), (3, CREATED, 119), (4, ACCEPTED, 5))
    assert run_and_collect_alerts() == []

    deliver((6, CREATED, 365 * seconds_per_day))
    assert run_and_collect_alerts() == []

    deliver((5, CREATED, 120))
    assert run_and_collect_alerts() == [
        (1, "unanswered", None),
        (2, "unanswered", None),
    ]

    deliver(
        (1, ACCEPTED, 119),
        (2, REJECTED, 130),
        (2, CREATED, -seconds_per_day),
        (4, CREATED, -115),
    )
    crash_before_commit(create_job(), inbox.stream())
    assert run_and_collect_alerts() == [
        (2, "rejected_late", seconds_per_day + 10),
        (4, "accepted_late", 0),
    ]

    create_job().close()
    assert [
        tab_id
        for tab_id, outcome, _ in run_and_collect_alerts()
        if outcome == "unanswered"
    ] == [3, 5, 6]
