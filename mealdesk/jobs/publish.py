"""Write-audit-publish: expose only the day partitions that pass data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, when

from mealdesk.jobs.build import fact_table
from mealdesk.plans.facts import counted_facts
from mealdesk.plans.validation import (
    NIGHTLY_RULES,
    QUALITY_REPORT,
    QualityRules,
    quality_report,
)
from mealdesk.sources.day_table import DayPartitionedTable, collect_distinct_days
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.tables import Sources
from mealdesk.sources.workspace import materialize, new_scratch_path


def _should_quarantine() -> Column:
    """Flag days with duplicates or missing orders, which would mislead consumers."""
    return greatest("duplicates_flag", "order_history_issue_flag") == 1


def _is_stale() -> Column:
    """Flag days whose data ends early. Being incomplete but valid, they publish with a warning."""
    return greatest("chat_history_issue_flag", "bot_events_issue_flag") == 1


class PublishResult:
    """The published facts, the quarantined facts, and the quality report used to route them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.published = fact_table(spark, f"{folder}/published")
        self.held = fact_table(spark, f"{folder}/held")
        self.report = DayPartitionedTable(
            spark, f"{folder}/quality_report", QUALITY_REPORT
        )

    def publish(
        self, facts: DataFrame, window: DayRange, rules: QualityRules = NIGHTLY_RULES
    ) -> None:
        """Stage and validate ``facts``, then either publish or quarantine each day of ``window``.

        Rows with a ``copies`` count are expanded only when written to their target table.
        """
        days = window.days()
        staged_facts = materialize(facts, "staged_facts")
        self.report.replace_days(quality_report(staged_facts, rules=rules), days)
        is_quarantined = col("dt").isin(
            *collect_distinct_days(self.report.read(days).filter(_should_quarantine()))
        )
        self.held.replace_days(staged_facts.filter(is_quarantined), days)
        self.published.replace_days(staged_facts.filter(~is_quarantined), days)

    def summary(self) -> DataFrame:
        """Return each validated day's decision, staleness flag and row counts in both tables."""
        decisions = self.report.read().select(
            "dt",
            when(_should_quarantine(), "held").otherwise("published").alias("decision"),
            _is_stale().alias("stale"),
        )
        published_counts = (
            self.published.read().groupBy("dt").agg(count("*").alias("published_rows"))
        )
        quarantined_counts = (
            self.held.read().groupBy("dt").agg(count("*").alias("held_rows"))
        )
        return (
            decisions.join(published_counts, "dt", "left")
            .join(quarantined_counts, "dt", "left")
            .fillna(0)
        )


def publish_validated_days(
    spark: SparkSession, data_dir: str, window: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the facts for ``window``, publish the valid days, and return a per-day summary."""
    result = PublishResult(spark, new_scratch_path(spark, "publication"))
    result.publish(counted_facts(Sources.read(spark, data_dir), window), window)
    return result.summary()
