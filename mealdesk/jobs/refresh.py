"""Daily refresh that recomputes a trailing window of days to pick up late-arriving changes."""

import json
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from mealdesk.jobs.build import fact_table, store_facts
from mealdesk.jobs.updates import apply_updates, get_latest_updates
from mealdesk.plans.validation import quality_report
from mealdesk.sources.catalog_table import CatalogTable
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.files import SharedPath
from mealdesk.sources.locations import is_path
from mealdesk.sources.schemas import CHAT_FACTS
from mealdesk.sources.tables import Sources, read_table, scan_window
from mealdesk.sources.workspace import materialize, new_scratch_path


@dataclass(frozen=True)
class JobSettings:
    """A daily job's input and output locations, and the number of trailing days to recompute.

    ``destination`` and each value in ``sources`` is a path or, if it has no slash, a catalog table
    name. Set ``catalog_name`` to also register a destination path as a SQL table.
    """

    destination: str
    num_days: int = 2
    catalog_name: str | None = None
    sources: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.destination:
            raise ValueError("The settings must name a destination")
        if self.catalog_name and not is_path(self.destination):
            raise ValueError("catalog_name is only for a destination that is a path")
        if not isinstance(self.num_days, int) or self.num_days < 1:
            raise ValueError(
                f"num_days must be a whole number from 1, got {self.num_days!r}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read the settings from a JSON file."""
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings to a JSON file."""
        SharedPath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def window(self, run_date: str) -> DayRange:
        """Return the date range to recompute for ``run_date``."""
        return DayRange.ending(run_date, self.num_days)

    def table(self, spark: SparkSession) -> DayPartitionedTable | CatalogTable:
        """Return the destination fact table."""
        table_cls = DayPartitionedTable if is_path(self.destination) else CatalogTable
        return table_cls(spark, self.destination, CHAT_FACTS)


def run_daily(
    spark: SparkSession, data_dir: str | None, settings_path: str, run_date: str
) -> DataFrame:
    """Overwrite the partitions in the run's window and return their quality report.

    Sources not configured in the settings are read from ``data_dir``. A source missing a declared
    column fails the run before anything is written. A failed quality check only sets its flag.
    """
    settings = JobSettings.load(spark, settings_path)
    window = settings.window(run_date)
    table = settings.table(spark)
    store_facts(
        Sources.locate(spark, window, settings.sources, data_dir), window, table
    )
    if settings.catalog_name:
        table.register(settings.catalog_name)
    return quality_report(
        table.read(window.days()),
        count("tags").alias("tagged_rows"),
        count("node").alias("node_rows"),
        count("order_stage").alias("staged_rows"),
    )


def scheduled_daily_run(
    spark: SparkSession, data_dir: str, run_date: str = REPORTING_PERIOD.end
) -> DataFrame:
    """Create a job with the default settings and run it for ``run_date``."""
    job_dir = new_scratch_path(spark, "daily_run")
    settings_path = f"{job_dir}/settings.json"
    JobSettings(destination=f"{job_dir}/chat_facts").save(spark, settings_path)
    return run_daily(spark, data_dir, settings_path, run_date)


def refresh_trailing_days(
    spark: SparkSession,
    data_dir: str,
    period: DayRange = REPORTING_PERIOD,
    num_days: int = 2,
) -> DataFrame:
    """Build ``period``, refresh its trailing days from the updated chats, and return the table."""
    sources = Sources.read(spark, data_dir)
    table = fact_table(spark)
    store_facts(sources, period, table)

    window = DayRange.ending(period.end, num_days)
    latest_updates = get_latest_updates(read_table(spark, data_dir, "chat_updates"))
    updated_chats = scan_window(
        apply_updates(sources.chat_history, latest_updates), window
    )
    # The build scans the chats several times. Materialize them to avoid re-merging the whole feed.
    store_facts(
        sources.with_chats(materialize(updated_chats, "updated_chats")), window, table
    )
    return table.read()
