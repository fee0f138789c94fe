"""Test that a small micro-batch reads only the partitions it needs from a long history."""

import re

import pytest
from pyspark.sql import DataFrameReader

from mealdesk.functions.nodes import AGENT_NODE, AGENT_OPTION, HELP_NODE
from mealdesk.sources.days import REPORTING_PERIOD
from mealdesk.sources.inbox import Inbox
from mealdesk.sources.schemas import CHAT_HISTORY, SOURCE_SCHEMAS
from mealdesk.sources.tables import Sources
from mealdesk.streaming.boards import QualityFlags
from mealdesk.streaming.bursts import OrderBursts
from mealdesk.streaming.escalations import BotEscalations
from mealdesk.streaming.handoffs import BotChatHandoffs
from mealdesk.streaming.ingest import ChatFactsStream
from mealdesk.streaming.upserts import ChatUpserts
from tests.comparison import physical_plan
from tests.rows import (
    at,
    make_chat,
    make_event,
    frame,
    make_order,
    tags,
    update,
    values,
)

HOUR, DAY = 3600, 86_400

# One help event in each of nine hourly partitions, the latest at 07:00 on the micro-batch's day.
HISTORICAL_EVENTS = [make_event(HELP_NODE, -3 * HOUR * n) for n in range(1, 10)]
AGENT_REQUEST = make_event(AGENT_NODE, 1800, user_selected_option=AGENT_OPTION)


@pytest.fixture
def feed(spark, monkeypatch):
    """Provide a function that runs one micro-batch and returns the paths read, one per line."""
    read_parquet = DataFrameReader.parquet
    recorded_paths = []

    def parquet_spy(reader, *paths):
        recorded_paths.extend(paths)
        return read_parquet(reader, *paths)

    def run_batch(job, **tables):
        inboxes = [
            Inbox(spark, f"{job.folder}/{name}", SOURCE_SCHEMAS[name])
            for name in tables
        ]
        for inbox, rows in zip(inboxes, tables.values()):
            inbox.deliver(frame(spark, rows, inbox.schema))
        recorded_paths.clear()
        job.catch_up(*(inbox.stream() for inbox in inboxes))
        paths_read = "\n".join(set(recorded_paths))
        assert "Exchange" not in physical_plan(job.result())
        return paths_read

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return run_batch


def partitions(paths):
    return set(re.findall(r"/dt=(\w+)", paths))


@pytest.fixture
def sources(spark, make_dir, monkeypatch):
    monkeypatch.setattr("mealdesk.sources.order_index.ROWS_PER_FILE", 10)
    orders = [make_order(tab_id=n) for n in range(100)]
    tag_lists = [tags(("2", 0), tab_id=n) for n in range(100)]
    return Sources.read(spark, make_dir(order_history=orders, order_tags=tag_lists))


def test_streaming_facts_read_one_order_file_and_one_issue_file(
    spark, tmp_path, feed, sources
):
    job = ChatFactsStream(spark, str(tmp_path), sources, REPORTING_PERIOD)
    chats = [
        make_chat(tab_id=tab_id, resolved_at=at(9)) for tab_id in (50, 59, -1, None)
    ]
    paths_read = feed(job, chat_history=chats)
    assert (paths_read.count("order_details"), paths_read.count("issue_history")) == (
        1,
        1,
    )
    tagged_df = job.result().dropna(subset="tags")
    assert values(tagged_df, "tab_id", "order_status") == [(50, 6), (59, 6)]


def test_streaming_flags_read_only_matching_order_files(spark, tmp_path, feed, sources):
    job = QualityFlags(spark, str(tmp_path), sources.order_history, REPORTING_PERIOD)
    assert (
        feed(job, chat_history=[make_chat(tab_id=9), make_chat(tab_id=90)]).count(
            "order_counts"
        )
        == 2
    )
    assert values(job.result(), "orders_count") == [2]


def test_upsert_reads_only_candidate_partitions(spark, tmp_path, feed):
    job = ChatUpserts(spark, str(tmp_path))
    history = [
        make_chat(assigned_at=at((day - 30) * DAY), dt=f"202403{day}")
        for day in range(20, 30)
    ]
    job.load(
        frame(
            spark,
            [*history, make_chat(assigned_at=at(-8 * DAY), dt="20240325")],
            CHAT_HISTORY,
        )
    )
    paths_read = feed(
        job, chat_updates=[update(1, assigned_at=at(-8 * DAY), dt="20240322")]
    )
    assert partitions(paths_read) == {"20240322", "20240325"}
    assert values(job.result(), "chats") == [1] * 10


def test_escalations_read_batch_hour_and_users_previous_active_hour(
    spark, tmp_path, feed
):
    job = BotEscalations(spark, str(tmp_path))
    feed(job, bot_events=HISTORICAL_EVENTS)
    assert partitions(feed(job, bot_events=[AGENT_REQUEST])) == {
        "2024033007",
        "2024033010",
    }
    assert values(job.result(), "help_at") == [at(-3 * HOUR)]

    intervening_event = make_event("MENU", -HOUR)
    assert partitions(feed(job, bot_events=[intervening_event])) == {
        "2024033009",
        "2024033010",
    }
    assert job.result().isEmpty()


def test_bursts_read_only_nearby_hours_and_long_burst_partition(spark, tmp_path, feed):
    job = OrderBursts(spark, str(tmp_path))
    feed(
        job,
        bot_events=[
            *HISTORICAL_EVENTS,
            *(make_event("MENU", 600 * n, tab_id=2) for n in range(-30, 3)),
        ],
    )
    paths_read = feed(job, bot_events=[AGENT_REQUEST, {**AGENT_REQUEST, "tab_id": 2}])
    assert partitions(paths_read) == {"2024033010", "long"}
    assert values(job.result().filter("agent_requests > 0"), "event_count") == [1, 34]


def test_handoffs_read_only_batch_hour_partition(spark, tmp_path, feed):
    job = BotChatHandoffs(spark, str(tmp_path))
    requests = [
        {**event, "node": AGENT_NODE} for event in [*HISTORICAL_EVENTS, AGENT_REQUEST]
    ]
    feed(job, bot_events=requests, chat_history=[])
    paths_read = feed(
        job, bot_events=[], chat_history=[make_chat(assigned_at=at(1900))]
    )
    assert partitions(paths_read) == {"2024033010"}
    assert values(job.result().dropna(), "wait_seconds") == [100]

    with pytest.raises(ValueError, match="by_hour=True"):
        BotChatHandoffs(spark, str(tmp_path), by_hour=False)
