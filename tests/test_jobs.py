"""What the storing jobs do when they are repeated, interrupted or given late changes."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from mealdesk.jobs import backfill as backfill_job
from mealdesk.jobs.build import build_chat_facts, fact_table, store_facts
from mealdesk.jobs.export import export_facts, export_sorted_facts
from mealdesk.jobs.publish import PublishResult
from mealdesk.jobs.refresh import JobSettings, run_daily
from mealdesk.jobs.restate import restate
from mealdesk.jobs.updates import ChatStore
from mealdesk.plans.chats import WITHDRAWN_STATUS
from mealdesk.quality.order_rows import quarantine_invalid_orders
from mealdesk.session import session_settings
from mealdesk.sources.days import DayRange
from mealdesk.sources.schemas import CHAT_FACTS, CHAT_HISTORY, CHAT_UPDATES
from mealdesk.sources.tables import Sources, read_table
from mealdesk.statements import load_statement
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import at, make_chat, frame, update, values

LAST_DAYS = DayRange("20240329", "20240331")


def list_partition_files(table, day):
    return sorted(Path(table.path, f"dt={day}").iterdir())


def test_the_daily_run_replaces_only_its_window(spark, make_dir, tmp_path):
    table = fact_table(spark, str(tmp_path / "facts"))
    chats = [make_chat(dt=day, csat="1") for day in LAST_DAYS.days()]
    build_chat_facts(spark, make_dir(chat_history=chats), LAST_DAYS, table.path)
    old_files = list_partition_files(table, "20240329")

    settings_path = str(tmp_path / "settings.json")
    JobSettings(table.path, num_days=2).save(spark, settings_path)
    changed = [make_chat(dt="20240329", csat="5"), make_chat(dt="20240330", csat="5")]
    data_dir = make_dir(
        chat_history=[*changed, make_chat(dt="20240331", status=WITHDRAWN_STATUS)]
    )
    report = run_daily(spark, data_dir, settings_path, "20240331")

    assert values(table.read(), "dt", "csat") == [("20240329", "1"), ("20240330", "5")]
    assert list_partition_files(table, "20240329") == old_files
    assert values(report, "dt", "total_count") == [("20240330", 1)]


@pytest.mark.parametrize("settings", [("", 2), ("facts", 0), ("facts", "2")])
def test_bad_settings_are_refused(settings):
    with pytest.raises(ValueError):
        JobSettings(*settings)


def test_a_backfill_resumes_in_the_month_where_it_crashed(
    spark, make_dir, tmp_path, monkeypatch
):
    period = DayRange("20240131", "20240202")
    sources = Sources.read(
        spark,
        make_dir(chat_history=[make_chat(dt="20240131"), make_chat(dt="20240201")]),
    )
    table = fact_table(spark, str(tmp_path / "facts"))
    ledger = str(tmp_path / "ledger")

    def crash_in_february(sources, month, table):
        if month.start < "20240201":
            return store_facts(sources, month, table)
        table.write(
            frame(
                spark,
                [make_chat(dt="20240201"), make_chat(dt="20240202")] * 2,
                CHAT_FACTS,
            )
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill_job, "store_facts", crash_in_february)
        backfill_job.backfill(sources, period, table, ledger)
    january_files = list_partition_files(table, "20240131")

    assert backfill_job.backfill(sources, period, table, ledger) == period.months()[1:]
    assert backfill_job.backfill(sources, period, table, ledger) == []
    assert list_partition_files(table, "20240131") == january_files
    assert values(table.read(), "dt") == ["20240131", "20240201"]


def test_the_newest_update_wins_whenever_it_comes(spark, tmp_path):
    store = ChatStore(spark, str(tmp_path))
    bystander = make_chat(session_id="other", dt="20240329")
    store.load(
        frame(spark, [make_chat(), make_chat(csat="1"), bystander], CHAT_HISTORY)
    )
    bystander_files = list_partition_files(store.chats, "20240329")

    moving = [update(8, csat="5", dt="20240331"), update(9, user_id=None)]
    for batch_id, updates in [(0, moving), (0, moving), (1, [update(7, csat="2")])]:
        store.upsert(frame(spark, updates, CHAT_UPDATES), batch_id)
        assert values(store.chats.read(), "dt", "csat", "update_id") == [
            ("20240329", None, None),
            ("20240331", "5", 8),
        ]
    assert values(store.rejected.read(), "update_id") == [9]
    assert list_partition_files(store.chats, "20240329") == bystander_files


def test_restating_rewrites_only_the_touched_days(spark, make_dir):
    history = [make_chat(), make_chat(session_id="other", dt="20240329")]
    sources = Sources.read(spark, make_dir(chat_history=history))
    table = fact_table(spark)
    store_facts(sources, LAST_DAYS, table)
    bystander_files = list_partition_files(table, "20240329")

    moved = frame(spark, [update(1, dt="20240331")], CHAT_UPDATES)
    report = restate(sources, moved, LAST_DAYS, table)

    assert values(report, *report.columns) == [
        ("20240329", 1, 1, 0, 0),
        ("20240330", 1, 0, 0, 1),
        ("20240331", 0, 1, 1, 0),
    ]
    assert list_partition_files(table, "20240329") == bystander_files


def test_a_held_day_is_published_once_it_is_sound(spark, tmp_path):
    publication = PublishResult(spark, str(tmp_path))
    columns = ["decision", "published_rows", "held_rows"]
    for clubbing_flag, outcome in [(None, ("held", 0, 1)), (0, ("published", 1, 0))]:
        facts = frame(spark, [make_chat(clubbing_flag=clubbing_flag)], CHAT_FACTS)
        publication.publish(facts, LAST_DAYS)
        assert values(publication.summary(), *columns) == [outcome]


def test_fresh_days_are_published_and_doubled_ones_held(spark, tmp_path):
    def late_facts(day, copies):
        night = datetime(2024, 3, day, 23, 30)
        fact = make_chat(
            dt=f"202403{day}", assigned_at=night, rated_at=night, clubbing_flag=0
        )
        return [fact] * copies

    publication = PublishResult(spark, str(tmp_path))
    facts = [*late_facts(29, 501), *late_facts(31, 502), make_chat(clubbing_flag=0)]
    publication.publish(frame(spark, facts, CHAT_FACTS), LAST_DAYS)
    summary = publication.summary()
    assert values(
        summary, "dt", "decision", "stale", "published_rows", "held_rows"
    ) == [
        ("20240329", "published", False, 501, 0),
        ("20240330", "published", True, 1, 0),
        ("20240331", "held", False, 0, 502),
    ]


def test_the_export_reads_back_as_the_fact_table(spark, odd_dir):
    exported = export_sorted_facts(spark, odd_dir)
    ignore = ["position", "row_computed_at"]
    assert_matches_sql(exported, load_statement("build_chat_facts"), odd_dir, ignore)
    assert exported.select("row_computed_at").distinct().count() == 1


def test_exported_files_form_one_sorted_sequence(spark, tmp_path):
    facts = [
        make_chat(assigned_at=at(n * 37 % 50 if n % 9 else None)) for n in range(200)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_facts(frame(spark, facts, CHAT_FACTS), str(tmp_path / "export"))

    files = sorted(tmp_path.glob("export/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    times = [row["assigned_at"] or "null" for row in rows]
    assert len(files) > 1
    assert [int(row["position"]) for row in rows] == list(range(1, 201))
    assert times == sorted(times)


def test_each_distinct_order_row_is_either_clean_or_quarantined(
    spark, odd_dir, tmp_path
):
    orders = read_table(spark, odd_dir, "order_history")
    clean, faulty = quarantine_invalid_orders(orders, str(tmp_path / "orders"))
    assert not clean.isEmpty() and not faulty.isEmpty()
    assert_same_rows(
        clean.unionByName(faulty.drop("copies", "faults")), orders.distinct()
    )
