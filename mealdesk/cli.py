"""Run the batch jobs and reports from a shell or a scheduler."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from mealdesk.jobs.backfill import backfill
from mealdesk.jobs.build import fact_table, validate_days
from mealdesk.jobs.compaction import compact_days, compacted_schema
from mealdesk.jobs.export import export_facts
from mealdesk.jobs.landing import land_sources
from mealdesk.jobs.order_updates import OrderFeeds, restate_orders
from mealdesk.jobs.publish import PublishResult
from mealdesk.jobs.refresh import run_daily
from mealdesk.jobs.restate import restate
from mealdesk.jobs.retention import ErasureJob
from mealdesk.plans.facts import counted_facts
from mealdesk.plans.validation import QUALITY_FLAGS
from mealdesk.session import build_session
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import DayRange
from mealdesk.sources.schemas import CHAT_HISTORY
from mealdesk.sources.tables import Sources, read_table
from mealdesk.sources.workspace import materialize

_OPTIONS = {
    "data-dir": "folder of the source tables",
    "settings": "JSON file with destination, num_days and any sources",
    "run-date": "last day of the run's window, as yyyyMMdd",
    "table": "folder of the fact table, or for compact of the landed chats",
    "start": "first day, as yyyyMMdd",
    "end": "last day, as yyyyMMdd",
    "ledger": "folder that records how far the job has come, to resume from",
    "output": "folder to write to",
    "query": "a function of (spark, data_dir), such as reports.agents.agent_scorecard",
}


def _show_daily_report(report: DataFrame) -> None:
    report.orderBy("dt").show(10_000, truncate=False)


def _require_fact_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the fact table, raising an error if it has no partitions.

    A mistyped path would otherwise read as an empty table, which passes every check.
    """
    table = fact_table(spark, path)
    if not table.days():
        raise FileNotFoundError(f"{path} holds no days of a fact table")
    return table


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write raw sources as daily partitions."""
    land_sources(Sources.read(spark, args.data_dir), args.output)


def _daily_run(spark: SparkSession, args: Namespace) -> None:
    """Recompute the latest fact table partitions and show their data quality report."""
    _show_daily_report(run_daily(spark, args.data_dir, args.settings, args.run_date))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the fact table month by month, skipping completed months."""
    sources = Sources.read(spark, args.data_dir)
    table = fact_table(spark, args.table)
    backfill(sources, DayRange(args.start, args.end), table, args.ledger)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate partitions affected by late-arriving chat updates and show what changed."""
    sources = Sources.read(spark, args.data_dir)
    table = _require_fact_table(spark, args.table)
    updates = read_table(spark, args.data_dir, "chat_updates")
    _show_daily_report(restate(sources, updates, DayRange(args.start, args.end), table))


def _restate_orders(spark: SparkSession, args: Namespace) -> None:
    """Restate partitions affected by late order and tag updates. Quarantine rejects in --output."""
    sources = Sources.read(spark, args.data_dir)
    table = _require_fact_table(spark, args.table)
    feeds = OrderFeeds.read(spark, args.data_dir)
    feeds.quarantine(args.output)
    print(
        "Restated:",
        *restate_orders(sources, feeds, DayRange(args.start, args.end), table),
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact closed partitions of streamed chats into a separate table with fewer, larger files."""
    landed = DayPartitionedTable(spark, args.table, CHAT_HISTORY)
    compacted = DayPartitionedTable(spark, args.output, compacted_schema(CHAT_HISTORY))
    print("Compacted:", *compact_days(landed, compacted, args.run_date))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase long-inactive customers from landed sources and the fact table, and show the counts."""
    erasure = ErasureJob(
        args.data_dir, _require_fact_table(spark, args.table), args.ledger
    )
    _show_daily_report(erasure.run(args.run_date))


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Show the quality report for stored partitions. Exit with 1 if it is empty or a check fails."""
    report = validate_days(
        _require_fact_table(spark, args.table), DayRange(args.start, args.end)
    )
    report = materialize(report, "quality_report")
    _show_daily_report(report)
    return max(
        (max(flags) for flags in report.select(*QUALITY_FLAGS).collect()), default=1
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build and validate daily partitions, publishing only those that pass."""
    window = DayRange(args.start, args.end)
    publication = PublishResult(spark, args.output)
    publication.publish(
        counted_facts(Sources.read(spark, args.data_dir), window), window
    )
    _show_daily_report(publication.summary().filter(window.covers()))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the fact table as sorted CSV files."""
    export_facts(_require_fact_table(spark, args.table).read(), args.output)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a report or model as Parquet."""
    resolve_name(f"mealdesk.{args.query}")(spark, args.data_dir).write.parquet(
        args.output
    )


_COMMANDS = {
    "land": (_land, ["data-dir", "output"]),
    "daily-run": (_daily_run, ["data-dir", "settings", "run-date"]),
    "backfill": (_backfill, ["data-dir", "table", "start", "end", "ledger"]),
    "restate": (_restate, ["data-dir", "table", "start", "end"]),
    "restate-orders": (
        _restate_orders,
        ["data-dir", "table", "start", "end", "output"],
    ),
    "compact": (_compact, ["table", "output", "run-date"]),
    "erase": (_erase, ["data-dir", "table", "run-date", "ledger"]),
    "validate": (_validate, ["table", "start", "end"]),
    "publish": (_publish, ["data-dir", "output", "start", "end"]),
    "export": (_export, ["table", "output"]),
    "report": (_report, ["query", "data-dir", "output"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    parser = ArgumentParser(prog="mealdesk", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        for option in options:
            is_required = (name, option) != ("daily-run", "data-dir")
            subparser.add_argument(
                f"--{option}", required=is_required, help=_OPTIONS[option]
            )
    args = parser.parse_args(argv)
    return args.run(build_session(), args) or 0
