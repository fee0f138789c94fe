"""Tests for late orders, revision history, compaction and erasure, including failures and reruns."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest

from mealdesk.jobs.build import fact_table, store_facts
from mealdesk.jobs.compaction import compact_days, compacted_schema, get_partition_stats
from mealdesk.jobs.landing import land_sources
from mealdesk.jobs.order_updates import OrderFeeds, restate_orders
from mealdesk.jobs.retention import ErasureJob
from mealdesk.jobs.revisions import FACT_HISTORY, fact_revision_history
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD
from mealdesk.sources.schemas import CHAT_HISTORY
from mealdesk.sources.tables import Sources
from mealdesk.statements import load_statement
from tests.comparison import run_sql
from tests.rows import BASE_TIME, make_chat, make_event, frame, make_order, tags, values

UPDATE_FEEDS = ["chat_updates", "order_updates", "tag_updates"]


def list_partition_files(table, day):
    return sorted(Path(table.path, f"dt={day}").glob("*.parquet"))


def test_late_orders_rewrite_only_affected_partitions(spark, make_dir, tmp_path):
    update_fields = {"received_at": BASE_TIME, "status": 7}
    data_dir = make_dir(
        chat_history=[make_chat(dt="20240105"), make_chat(tab_id=2)],
        order_history=[make_order(), make_order(), make_order(tab_id=2)],
        order_updates=[
            make_order(update_id=1, **update_fields),
            make_order(update_id=2, tab_id=None, **update_fields),
        ],
    )
    sources = Sources.read(spark, data_dir)
    feeds = OrderFeeds.read(spark, data_dir)
    table = fact_table(spark)
    store_facts(sources, REPORTING_PERIOD, table)
    unaffected_files = list_partition_files(table, "20240330")

    for _ in range(2):
        feeds.quarantine(str(tmp_path))
        assert restate_orders(sources, feeds, REPORTING_PERIOD, table) == ["20240105"]
        assert values(table.read(), "dt", "order_status") == [
            ("20240105", 7),
            ("20240330", 6),
        ]
    assert list_partition_files(table, "20240330") == unaffected_files
    assert values(
        spark.read.parquet(str(tmp_path / "rejected_order_updates")), "update_id"
    ) == [2]


def test_revision_history_matches_full_rebuild_after_each_update(spark, odd_dir):
    def build_snapshot(as_of):
        predicate = f"received_at <= '{as_of}'" if as_of else "false"
        feed_ctes = ", ".join(
            f"{feed} AS (FROM {feed} WHERE {predicate})" for feed in UPDATE_FEEDS
        )
        chats_sql = f"SELECT * EXCLUDE (update_id) FROM ({load_statement('upsert_chat_updates')})"
        sql = f"WITH {feed_ctes}, chat_history AS ({chats_sql}) FROM ({load_statement('restate_late_orders')})"
        return Counter(
            serialize_fact(row.values()) for row in run_sql(sql, odd_dir).to_pylist()
        )

    def serialize_fact(fact):
        return repr(
            [value + 0.0 if isinstance(value, float) else value for value in fact]
        )

    update_times_sql = " UNION ".join(
        f"SELECT received_at FROM {feed}" for feed in UPDATE_FEEDS
    )
    expected, open_versions = [], {}
    for as_of in [
        None,
        *sorted(run_sql(update_times_sql, odd_dir)["received_at"].to_pylist()),
    ]:
        snapshot = set(build_snapshot(as_of).items())
        expected += [
            (*version, open_versions.pop(version), as_of)
            for version in open_versions.keys() - snapshot
        ]
        open_versions = dict.fromkeys(snapshot, as_of) | open_versions
    assert len(expected) > 100
    expected += [
        (*version, valid_from, None) for version, valid_from in open_versions.items()
    ]

    history_df = fact_revision_history(spark, odd_dir)
    assert history_df.schema == FACT_HISTORY
    assert Counter(
        (serialize_fact(row[:-3]), *row[-3:]) for row in history_df.collect()
    ) == Counter(expected)


def test_compaction_merges_late_rows_and_skips_unchanged_partitions(spark, tmp_path):
    landed = DayPartitionedTable(spark, str(tmp_path / "landed"), CHAT_HISTORY)
    compacted = DayPartitionedTable(
        spark, str(tmp_path / "compacted"), compacted_schema(CHAT_HISTORY)
    )

    def append_chats(batch_id, **rows_per_day):
        rows = [
            make_chat(dt=day[1:], session_id=uuid4().hex)
            for day in Counter(rows_per_day).elements()
        ]
        landed.append_batch(frame(spark, rows, CHAT_HISTORY), batch_id)

    for batch_id in range(6):
        append_chats(batch_id, _20240301=400, _20240302=1, _20240303=1)
    assert compact_days(landed, compacted, "20240304", 30_000) == [
        "20240301",
        "20240302",
    ]
    partition_stats = get_partition_stats(compacted).collect()
    file_counts = {
        stats.dt: (stats.day_files, -(-stats.bytes // 30_000))
        for stats in partition_stats
    }
    assert (
        file_counts["20240302"] == (1, 1)
        and 1 < file_counts["20240301"][0] <= file_counts["20240301"][1]
    )
    initial_files = list_partition_files(compacted, "20240301")

    append_chats(6, _20240302=1)
    assert compact_days(landed, compacted, "20240305", 30_000) == [
        "20240302",
        "20240303",
    ]
    assert compact_days(landed, compacted, "20240306", 30_000) == []
    assert list_partition_files(compacted, "20240301") == initial_files
    assert values(get_partition_stats(compacted), "dt", "compacted_for", "rows") == [
        ("20240301", "20240304", 2400),
        ("20240302", "20240305", 7),
        ("20240303", "20240305", 6),
    ]
    assert landed.read().count() == 2413


def test_interrupted_erasure_resumes_with_same_customers(
    spark, make_dir, tmp_path, monkeypatch
):
    inactive = {"user_id": 7, "dt": "20240130"}
    active = {"user_id": 8, "dt": "20240131"}
    data_dir = make_dir(
        order_history=[
            make_order(tab_id=1, **inactive),
            *[make_order(tab_id=2, **active)] * 2,
        ],
        chat_history=[
            make_chat(tab_id=None, **inactive),
            make_chat(tab_id=1, user_id=0),
            make_chat(tab_id=2),
        ],
        bot_events=[
            make_event("LATE", 0, tab_id=1),
            make_event("LATE", 0, tab_id=None, user_id=None),
        ],
        order_tags=[tags(("1", 0), tab_id=tab_id) for tab_id in (1, 2, 2, None)],
    )
    landing_dir = str(tmp_path / "sources")
    facts = fact_table(spark, str(tmp_path / "facts"))
    land_sources(Sources.read(spark, data_dir), landing_dir)
    store_facts(Sources.read(spark, data_dir), REPORTING_PERIOD, facts)
    erase_from = ErasureJob._erase_from

    def crash_after_erasing_orders(self, *_):
        erase_from(self, "order_history", ["20240130"])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ErasureJob, "_erase_from", crash_after_erasing_orders)
        ErasureJob(landing_dir, facts, str(tmp_path / "ledger")).run("20240331")
    job = ErasureJob(landing_dir, facts, str(tmp_path / "ledger"))
    with pytest.raises(ValueError, match="another cutoff"):
        job.run("20240401")

    report_df = job.run("20240331")
    assert values(report_df, *report_df.columns) == [
        ("bot_events", "20240330", 2, 1, 1),
        ("chat_facts", "20240130", 1, 1, 0),
        ("chat_facts", "20240330", 3, 1, 2),
        ("chat_history", "20240130", 1, 1, 0),
        ("chat_history", "20240330", 2, 1, 1),
        ("order_history", "20240130", 1, 1, 0),
        ("order_history", "20240131", 2, 0, 2),
        ("order_tags", None, 4, 1, 3),
    ]
    assert not list(tmp_path.rglob("_rewrite-*"))


def test_erasure_requires_landed_source_tables(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="isn't a landed table"):
        ErasureJob(odd_dir, fact_table(spark), str(tmp_path))
