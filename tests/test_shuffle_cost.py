"""Test that jobs avoid shuffling unnecessary data."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest

from mealdesk.functions.nodes import AGENT_NODE, AGENT_OPTION, HELP_NODE
from mealdesk.jobs.backfill import backfill_with_restart
from mealdesk.jobs.build import (
    build_chat_facts,
    fact_table,
    store_facts,
    validate_chat_facts,
)
from mealdesk.jobs.export import export_sorted_facts
from mealdesk.jobs.order_updates import restate_late_orders
from mealdesk.jobs.publish import publish_validated_days
from mealdesk.jobs.refresh import refresh_trailing_days
from mealdesk.jobs.restate import restate_late_days
from mealdesk.jobs.retention import erase_lapsed_customers
from mealdesk.jobs.revisions import fact_revision_history
from mealdesk.models.learning import Features, make_examples
from mealdesk.models.surges import explain_surges
from mealdesk.operators.numbering import sort_and_number
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.plans.bot_steps import extract_issue_events, issue_trail
from mealdesk.plans.chats import CHAT_KEY
from mealdesk.plans.facts import counted_facts
from mealdesk.plans.validation import quality_report
from mealdesk.quality.drift import run_window_drift
from mealdesk.reports import customer_history
from mealdesk.session import session_settings
from mealdesk.sources.days import REPORTING_PERIOD
from mealdesk.sources.files import SharedPath
from mealdesk.sources.schemas import CHAT_FACTS, ORDER_TAG_MAPS
from mealdesk.sources.tables import Sources, read_tables
from mealdesk.sources.workspace import new_scratch_path, shared_folder
from mealdesk.streaming.escalations import stream_bot_escalations
from mealdesk.streaming.ingest import stream_chat_facts
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import BASE_TIME, at, make_chat, make_event, frame, make_order, update
from tests.shuffles import measure_shuffle_bytes, measure_shuffle_rows

UNAFFECTED_ROW_COUNT = 20_000
ORDER_COUNT = 2000


def facts_from_tag_maps(spark, data_dir):
    snapshot_path = new_scratch_path(spark, "tag_maps")
    table = fact_table(spark)
    tag_maps = [
        {"tab_id": n, "tag_list": {"1": {"added_on": BASE_TIME}}}
        for n in range(UNAFFECTED_ROW_COUNT)
    ]
    frame(spark, tag_maps, ORDER_TAG_MAPS).write.parquet(snapshot_path)
    sources = Sources.locate(
        spark, REPORTING_PERIOD, {"order_tags": snapshot_path}, data_dir
    )
    store_facts(sources, REPORTING_PERIOD, table)
    return table.read()


# In multiples of UNAFFECTED_ROW_COUNT. Streams must store all of those rows for later micro-batches.
SHUFFLE_LIMITS = {
    build_chat_facts: 1,
    erase_lapsed_customers: 1,
    restate_late_days: 1,
    restate_late_orders: 1,
    stream_chat_facts: 2,
    fact_revision_history: 1,
    run_window_drift: 1,
    export_sorted_facts: 1,
    refresh_trailing_days: 1,
    backfill_with_restart: 1,
    facts_from_tag_maps: 1,
    stream_bot_escalations: 3,
    validate_chat_facts: 1,
    publish_validated_days: 1,
}


@pytest.fixture(scope="module")
def quiet_dir(make_dir):
    """A dataset where most orders and bot events have no matching chat. Customer 7 has lapsed."""
    agent_request = make_event(AGENT_NODE, 1, user_selected_option=AGENT_OPTION)
    menu_events = [
        make_event("MENU", n // 200, user_id=100 + n % 200)
        for n in range(UNAFFECTED_ROW_COUNT)
    ]
    lapsed_order = make_order(tab_id=2, user_id=7, dt="20240102")
    return make_dir(
        chat_history=[make_chat(tab_id=n, session_id=f"s{n}") for n in range(50)],
        order_history=[
            lapsed_order,
            *(make_order(tab_id=n) for n in range(UNAFFECTED_ROW_COUNT)),
        ],
        bot_events=[
            make_event(HELP_NODE, 0),
            agent_request,
            make_event("LATE", 2, tab_id=2),
            *menu_events,
        ],
        chat_updates=[update(1, csat="5")],
        order_updates=[make_order(update_id=1, received_at=BASE_TIME, status=7)],
    )


@pytest.fixture(scope="module")
def shuffled(spark, quiet_dir, tmp_path_factory):
    jobs = {job.__name__: partial(job, spark, quiet_dir) for job in SHUFFLE_LIMITS}
    return measure_shuffle_rows(spark, tmp_path_factory.mktemp("events"), jobs)


@pytest.mark.parametrize("job", SHUFFLE_LIMITS)
def test_shuffled_row_count_is_within_limit(shuffled, job):
    assert 0 < shuffled[job.__name__] < SHUFFLE_LIMITS[job] * UNAFFECTED_ROW_COUNT


@pytest.mark.parametrize(("max_words", "most_others"), [(2**21, 200), (4, 9000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr("mealdesk.operators.sieve.MAX_WORDS", max_words)
    df = spark.range(-5000, 5000)
    matched_ids = [
        row.id
        for row in df.filter(build_bloom_filter(df.filter("id % 10 = 0"))).collect()
    ]
    assert set(range(-5000, 5000, 10)) <= set(matched_ids)
    assert len(matched_ids) <= 1000 + most_others


def test_bloom_filter_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    predicates = [
        build_bloom_filter(df),
        build_bloom_filter(df, True),
        build_bloom_filter(df.limit(0), True),
    ]
    assert tuple(df.select(*predicates).first()) == (False, True, False)


def test_issue_trail_matches_issue_events_on_ties_and_bucket_boundaries(
    spark, make_dir
):
    rng = random.Random(5)
    events = [
        make_event(
            rng.choice([None, "AIR", "COLD", "MENU", *[AGENT_NODE, HELP_NODE] * 3]),
            rng.choice([None, *range(0, 60_000, 300)]),
            user_id=rng.choice([None, 0, 5]),
            tab_id=rng.choice([None, 1, 2]),
            user_selected_option=rng.choice(
                [None, "Back", "Yes", AGENT_OPTION, AGENT_OPTION]
            ),
        )
        for _ in range(2000)
    ]
    tables = read_tables(
        spark, make_dir(bot_events=events), "bot_events", "issue_nodes"
    )
    expected_df = (
        extract_issue_events(*tables).select("tab_id", "created_at", "node").dropna()
    )
    assert_same_rows(issue_trail(*tables).distinct(), expected_df.distinct())


def test_customer_history_partitions_are_sized_by_row_count(
    spark, make_dir, monkeypatch
):
    monkeypatch.setattr(customer_history, "SOURCE_ROWS_PER_TASK", 100)
    data_dir = make_dir(chat_history=[make_chat(user_id=n) for n in range(2000)])
    history_df = customer_history.customer_history_at_contact(spark, data_dir)
    partition_sizes = Counter(
        row[-1] for row in history_df.selectExpr("*", "spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 200


def test_restaurant_segments_are_aggregated_without_extra_shuffles(spark, tmp_path):
    counts_df = spark.range(UNAFFECTED_ROW_COUNT).selectExpr(
        "TIMESTAMP_NTZ '2024-03-01 12:00' + (id % 10) * INTERVAL 1 DAY AS hour",
        "string(id) AS restaurant",
        *(f"'any' AS {name}" for name in ["city", "partner", "issue", "breach"]),
        "if(id = 0, 5000, 1) AS count",
    )
    shuffle_rows = measure_shuffle_rows(
        spark, tmp_path, {"surges": partial(explain_surges, counts_df, 1)}
    )
    assert UNAFFECTED_ROW_COUNT < shuffle_rows["surges"] < 5 * UNAFFECTED_ROW_COUNT


def test_reading_training_and_holdout_sets_does_not_recompute_joins(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS res_id")
    examples = make_examples(
        df, Features({}, ids=["res_id"]), df.id % 2, df.id > 80, ["id"]
    )
    for split_df in (examples.training, examples.unseen):
        assert "Join" not in physical_plan(split_df)
    assert (examples.training.count(), examples.unseen.count()) == (81, 19)


def test_row_numbering_is_stable_across_reads_without_materializing(spark):
    df = spark.range(UNAFFECTED_ROW_COUNT).selectExpr("id", "hash(id) % 1000 AS key")
    folder = SharedPath(spark, shared_folder(spark))
    initial_size = folder.size()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sort_and_number(df, df.key.desc())
        full_rows = numbered_df.collect()
        pruned_rows = numbered_df.select("position", "id").collect()
    assert folder.size() == initial_size
    assert [row.position for row in full_rows] == list(
        range(1, UNAFFECTED_ROW_COUNT + 1)
    )
    assert [row.key for row in full_rows] == sorted(
        (row.key for row in full_rows), reverse=True
    )
    assert [(row.position, row.id) for row in full_rows] == pruned_rows


def test_unskewed_orders_join_chats_in_one_shuffle(spark, make_dir, tmp_path):
    data_dir = make_dir(
        chat_history=[
            make_chat(tab_id=n, resolved_at=at(9)) for n in range(ORDER_COUNT)
        ],
        order_history=[make_order(tab_id=n) for n in range(ORDER_COUNT)],
    )
    build = partial(counted_facts, Sources.read(spark, data_dir), REPORTING_PERIOD)
    assert (
        ORDER_COUNT
        < measure_shuffle_rows(spark, tmp_path, {"build": build})["build"]
        < 7 * ORDER_COUNT
    )


def test_issue_trail_does_not_shuffle_node_names(spark, make_dir, tmp_path):
    rng = random.Random(3)
    nodes = [rng.randbytes(200).hex() for _ in range(200)]
    event_nodes = rng.choices(nodes, k=UNAFFECTED_ROW_COUNT)
    data_dir = make_dir(
        bot_events=[
            make_event(node, seconds) for seconds, node in enumerate(event_nodes)
        ],
        issue_nodes=[{"node": node} for node in [*nodes, nodes[0], None]],
    )
    build_trail = partial(
        issue_trail, *read_tables(spark, data_dir, "bot_events", "issue_nodes")
    )
    assert (
        0
        < measure_shuffle_bytes(spark, tmp_path, {"trail": build_trail})["trail"]
        < 50 * len(event_nodes)
    )
    assert [
        row.node for row in build_trail().orderBy("created_at").collect()
    ] == event_nodes


def test_tag_map_entries_are_shuffled_as_one_row(spark, make_dir, tmp_path):
    entries = {str(code): {"added_on": at(-code)} for code in range(1, 201)}
    ids = range(UNAFFECTED_ROW_COUNT // len(entries))
    tag_maps_df = frame(
        spark, [{"tab_id": n, "tag_list": entries} for n in ids], ORDER_TAG_MAPS
    )
    data_dir = make_dir(
        chat_history=[make_chat(tab_id=n, resolved_at=BASE_TIME) for n in ids]
    )
    sources = replace(Sources.read(spark, data_dir), order_tags=tag_maps_df)
    build = partial(counted_facts, sources, REPORTING_PERIOD)
    assert (
        0
        < measure_shuffle_rows(spark, tmp_path, {"build": build})["build"]
        < UNAFFECTED_ROW_COUNT / 10
    )
    assert [row.tags for row in build().collect()] == ["Late"] * len(ids)


def test_validation_shuffle_size_is_close_to_key_only_baseline(spark, tmp_path):
    rng = random.Random(4)
    chats = [
        make_chat(user_id=n, rated_at=at(rng.uniform(0, 40_000)))
        for n in range(UNAFFECTED_ROW_COUNT)
    ]
    table = fact_table(spark)
    table.write(frame(spark, chats, CHAT_FACTS))
    facts_df = table.read()
    jobs = {
        "keys": facts_df.select("dt", *CHAT_KEY).distinct,
        "all": partial(quality_report, facts_df),
    }
    shuffle_bytes = measure_shuffle_bytes(spark, tmp_path, jobs)
    assert 0 < shuffle_bytes["all"] < 1.2 * shuffle_bytes["keys"]


def test_publish_restores_duplicates_only_after_shuffles(spark, make_dir, tmp_path):
    chats = [make_chat(session_id=f"s{n}") for n in range(100)]
    orders = [
        make_order(assigned_at=BASE_TIME, pickup_eta=n)
        for n in range(UNAFFECTED_ROW_COUNT // len(chats))
    ]
    data_dir = make_dir(chat_history=chats, order_history=orders)
    summaries = []

    def publish():
        summaries.append(publish_validated_days(spark, data_dir))
        return summaries[0]

    assert (
        0
        < measure_shuffle_rows(spark, tmp_path, {"publish": publish})["publish"]
        < UNAFFECTED_ROW_COUNT / 10
    )
    assert summaries[0].collect() == [
        ("20240330", "held", True, 0, UNAFFECTED_ROW_COUNT)
    ]
