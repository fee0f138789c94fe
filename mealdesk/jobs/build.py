"""Build, write and validate the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp

from mealdesk.plans.facts import counted_facts
from mealdesk.plans.validation import NIGHTLY_RULES, QualityRules, quality_report
from mealdesk.sources.catalog_table import CatalogTable
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.schemas import CHAT_FACTS
from mealdesk.sources.tables import Sources
from mealdesk.sources.workspace import new_scratch_path


def fact_table(spark: SparkSession, path: str | None = None) -> DayPartitionedTable:
    """Return the fact table at ``path``, or a new one in the shared scratch directory."""
    return DayPartitionedTable(
        spark, path or new_scratch_path(spark, "chat_facts"), CHAT_FACTS
    )


def store_facts(
    sources: Sources, window: DayRange, table: DayPartitionedTable | CatalogTable
) -> None:
    """Compute the facts for ``window`` and overwrite its day partitions."""
    table.replace_days(counted_facts(sources, window), window.days())


def repair_facts(
    table: DayPartitionedTable,
    should_recompute: Column,
    facts: DataFrame,
    days: list[str],
) -> None:
    """Rewrite ``days``, replacing the rows that match ``should_recompute`` with ``facts``.

    Retained rows get a new ``row_computed_at``.
    """
    table.recover()
    retained_facts = (
        table.read(days)
        .filter(~should_recompute)
        .withColumn("row_computed_at", localtimestamp())
    )
    table.revise_days(retained_facts, facts, days)


def validate_days(
    table: DayPartitionedTable, window: DayRange, rules: QualityRules = NIGHTLY_RULES
) -> DataFrame:
    """Return the quality report for the partitions in ``window`` without modifying the table."""
    return quality_report(table.read(window.days()), rules=rules)


def build_chat_facts(
    spark: SparkSession,
    data_dir: str,
    window: DayRange = REPORTING_PERIOD,
    destination: str | None = None,
) -> DataFrame:
    """Build and write the fact table for ``window``, and return its contents."""
    table = fact_table(spark, destination)
    store_facts(Sources.read(spark, data_dir), window, table)
    return table.read()


def validate_chat_facts(
    spark: SparkSession, data_dir: str, window: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Write the facts for ``window``, then check each day for duplicates, staleness and gaps."""
    table = fact_table(spark)
    store_facts(Sources.read(spark, data_dir), window, table)
    return validate_days(table, window)
