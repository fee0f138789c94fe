"""Test the CLI, from source ingestion to fact table export."""

import json

import pytest

from mealdesk.cli import main
from mealdesk.jobs.export import read_export
from tests.rows import at, make_chat, make_order, update, values


def run(command, **options):
    return main(
        [command, *(f"--{name.replace('_', '-')}={v}" for name, v in options.items())]
    )


def test_fact_table_lifecycle(spark, make_dir, tmp_path, capsys):
    night_timestamps = {"assigned_at": at(13.5 * 3600), "rated_at": at(13.5 * 3600)}
    raw_dir = make_dir(
        chat_history=[make_chat(**night_timestamps), make_chat(dt="20240301")],
        chat_updates=[update(1, dt="20240301", csat="5")],
        order_history=[make_order()],
    )
    landing_dir = tmp_path / "landed"
    table = tmp_path / "facts"
    settings = tmp_path / "settings.json"
    settings.write_text(
        json.dumps({"destination": str(table), "catalog_name": "cli_facts"})
    )
    march = {"start": "20240301", "end": "20240331"}

    run("land", data_dir=raw_dir, output=landing_dir)
    assert (
        run("daily-run", data_dir=landing_dir, settings=settings, run_date="20240331")
        == 0
    )
    assert "20240330" in capsys.readouterr().out
    assert values(spark.table("cli_facts"), "dt", "order_status") == [("20240330", 6)]
    assert run("validate", table=table, **march) == 0
    assert run("validate", table=table, start="20240201", end="20240229") == 1

    run(
        "backfill",
        data_dir=landing_dir,
        table=table,
        ledger=tmp_path / "ledger",
        **march,
    )
    assert run("validate", table=table, **march) == 1

    run("restate", data_dir=raw_dir, table=table, **march)
    run("export", table=table, output=tmp_path / "csv")
    exported = values(
        read_export(spark, str(tmp_path / "csv")), "position", "dt", "csat"
    )
    assert exported == [(1, "20240301", "5"), (2, "20240330", None)]

    run(
        "restate-orders",
        data_dir=raw_dir,
        table=table,
        output=tmp_path / "rejected",
        **march,
    )
    run(
        "erase",
        data_dir=landing_dir,
        table=table,
        run_date="20241231",
        ledger=tmp_path / "erasure",
    )
    assert spark.read.parquet(str(table)).isEmpty()


def test_report_resolves_query_by_name(spark, make_dir, tmp_path):
    data_dir = make_dir(chat_history=[make_chat()])
    output = str(tmp_path / "scores")
    run(
        "report",
        query="reports.agents.agent_scorecard",
        data_dir=data_dir,
        output=output,
    )
    assert values(spark.read.parquet(output), "agent_id", "chats") == [(9, 1)]


def test_validate_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("validate", table=tmp_path / "typo", start="20240301", end="20240331")
