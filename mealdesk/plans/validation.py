"""The four daily data quality checks on the fact table. Flags are 0 for pass and 1 for fail."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from mealdesk.functions.times import from_dt, midnight, to_dt
from mealdesk.operators.joins import join_null_safe, lookup
from mealdesk.plans.chats import CHAT_KEY
from mealdesk.sources.days import DayRange
from mealdesk.sources.schemas import (
    BIGINT,
    INT,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)

DAILY_METRICS = build_schema(
    dt=TEXT,
    total_count=BIGINT,
    distinct_chat_count=BIGINT,
    chat_assigned_at=TIME,
    chat_rated_at=TIME,
    orders_count=BIGINT,
)

QUALITY_REPORT = extend_schema(
    DAILY_METRICS,
    duplicates_flag=INT,
    chat_history_issue_flag=INT,
    bot_events_issue_flag=INT,
    order_history_issue_flag=INT,
)

QUALITY_FLAGS = QUALITY_REPORT.names[len(DAILY_METRICS) :]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the daily data quality checks.

    Freshness is measured back from ``cutoff``, a time of day. An assignment or rating later than
    the cutoff also fails, unless ``allow_after_cutoff`` is set.
    """

    duplicate_tolerance: int = 500
    cutoff: timedelta = timedelta(hours=23, minutes=59, seconds=48)
    max_assignment_lag: timedelta = timedelta(hours=1)
    max_rating_lag: timedelta = timedelta(hours=2)
    max_missing_orders_pct: int = 40
    allow_after_cutoff: bool = False

    def check_duplicates(self) -> Column:
        """Check that the number of rows with a duplicate or incomplete key is within tolerance."""
        return (
            col("total_count") - col("distinct_chat_count") <= self.duplicate_tolerance
        )

    def check_assignment_freshness(self) -> Column:
        """Check that the latest assignment is within ``max_assignment_lag`` of the cutoff."""
        return self._is_fresh(col("chat_assigned_at"), self.max_assignment_lag)

    def check_rating_freshness(self) -> Column:
        """Check that the latest rating is within ``max_rating_lag`` of the cutoff."""
        return self._is_fresh(col("chat_rated_at"), self.max_rating_lag)

    def check_order_coverage(self) -> Column:
        """Check that the percentage of rows missing order data is strictly below the threshold."""
        total = col("total_count")
        return (total - col("orders_count")) * 100 < total * self.max_missing_orders_pct

    def _is_fresh(self, latest: Column, max_lag: timedelta) -> Column:
        time_of_day = latest - midnight(from_dt())
        is_recent = time_of_day >= self.cutoff - max_lag
        return (
            is_recent
            if self.allow_after_cutoff
            else is_recent & (time_of_day <= self.cutoff)
        )


NIGHTLY_RULES = QualityRules()


def compute_daily_metrics(df: DataFrame, *further: Column) -> DataFrame:
    """Compute the daily quality metrics, plus any additional aggregates in ``further``.

    Each input row represents ``fact_rows`` fact table rows, of which ``rows_with_order`` have order
    data. The distinct count is exact because approximation error would exceed the tolerance.
    """
    return df.groupBy("dt").agg(*_daily_metric_aggregates(), *further)


def _daily_metric_aggregates() -> list[Column]:
    return [
        F.sum("fact_rows").alias("total_count"),
        count_distinct(*CHAT_KEY).alias("distinct_chat_count"),
        F.max("assigned_at").alias("chat_assigned_at"),
        F.max("rated_at").alias("chat_rated_at"),
        F.sum("rows_with_order").alias("orders_count"),
    ]


def with_quality_flags(
    metrics: DataFrame, rules: QualityRules = NIGHTLY_RULES
) -> DataFrame:
    """Add the four flags to the output of ``compute_daily_metrics``. Null inputs fail the check.

    Despite its name, ``bot_events_issue_flag`` checks the freshness of chat ratings.
    """
    checks = {
        "duplicates_flag": rules.check_duplicates(),
        "chat_history_issue_flag": rules.check_assignment_freshness(),
        "bot_events_issue_flag": rules.check_rating_freshness(),
        "order_history_issue_flag": rules.check_order_coverage(),
    }
    flags = [
        when(passes, 0).otherwise(1).alias(name) for name, passes in checks.items()
    ]
    extra_cols = [name for name in metrics.columns if name not in DAILY_METRICS.names]
    return metrics.select(*DAILY_METRICS.names, *flags, *extra_cols)


def quality_report(
    facts: DataFrame, *further: Column, rules: QualityRules = NIGHTLY_RULES
) -> DataFrame:
    """Return metrics and quality flags for each day with stored fact rows, ordered by date.

    Distinct chats are counted in a separate aggregation to avoid shuffling partial aggregates of
    the other metrics with every key. Rows are weighted by ``copies`` if present, except in the
    ``further`` aggregates.
    """
    copies = col("copies") if "copies" in facts.columns else lit(1)
    weights = {
        "fact_rows": copies,
        "rows_with_order": col("clubbing_flag").isNotNull().cast("int") * copies,
    }
    by_day = facts.withColumns(weights).groupBy("dt")
    total, chat_count, *other_aggs = _daily_metric_aggregates()
    metrics = join_null_safe(
        by_day.agg(total, *other_aggs, *further),
        by_day.agg(chat_count),
        ["dt"],
        "inner",
    )
    return with_quality_flags(metrics, rules).orderBy("dt")


def with_missing_days(metrics: DataFrame, window: DayRange) -> DataFrame:
    """Return a row for every day in ``window``, so that missing partitions fail their checks."""
    calendar = window.calendar(metrics.sparkSession).select(to_dt("day").alias("dt"))
    return calendar.join(metrics, "dt", "left").fillna(0)


def count_order_rows(orders: DataFrame) -> DataFrame:
    """Count the fact rows each order produces per chat, and how many of them have order data."""
    return orders.groupBy("tab_id").agg(
        count("*").alias("fact_rows"), count("clubbing_flag").alias("rows_with_order")
    )


def with_fact_counts(chats: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Weight chats by ``count_order_rows`` to compute metrics without building the fact table."""
    return lookup(chats, order_counts, ["tab_id"]).fillna(
        {"fact_rows": 1, "rows_with_order": 0}
    )
