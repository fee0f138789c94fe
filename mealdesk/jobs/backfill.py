"""Resumable, month-by-month backfill of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from mealdesk.jobs.build import fact_table, store_facts
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.files import SharedPath
from mealdesk.sources.tables import Sources
from mealdesk.sources.workspace import new_scratch_path


def backfill(
    sources: Sources,
    period: DayRange,
    table: DayPartitionedTable,
    ledger: str,
    max_months: int | None = None,
) -> list[DayRange]:
    """Backfill up to ``max_months`` pending months of ``period`` and return those months.

    A completion marker is added to the ``ledger`` directory only after a month is written. Rerunning
    after any interruption therefore skips completed months and overwrites partial output.
    """

    def get_marker_path(month: DayRange) -> SharedPath:
        return SharedPath(table.spark, f"{ledger}/{month.start}-{month.end}.done")

    pending_months = [
        month for month in period.months() if not get_marker_path(month).exists()
    ][:max_months]
    for month in pending_months:
        store_facts(sources, month, table)
        get_marker_path(month).write_text(table.path)
    return pending_months


def backfill_with_restart(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Backfill and return a new table, stopping after the first month and then resuming."""
    table = fact_table(spark)
    checkpoint_dir = new_scratch_path(spark, "backfill_ledger")
    backfill(Sources.read(spark, data_dir), period, table, checkpoint_dir, max_months=1)
    backfill(Sources.read(spark, data_dir), period, table, checkpoint_dir)
    return table.read()
