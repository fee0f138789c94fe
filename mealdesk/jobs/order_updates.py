"""Restate partitions whose orders or tags changed after they left the daily refresh window."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from mealdesk.jobs.build import fact_table, repair_facts, store_facts
from mealdesk.operators.joins import lookup, union_all
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.plans.chat_orders import order_details
from mealdesk.plans.chats import filter_agent_chats
from mealdesk.plans.facts import assemble_facts, build_step_history, build_tag_history
from mealdesk.sources.day_table import DayPartitionedTable, collect_distinct_days
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.tables import Sources, read_tables, scan_lookback
from mealdesk.sources.workspace import materialize, new_scratch_path


@dataclass(frozen=True)
class OrderFeeds:
    """Late-arriving updates, each containing a full order row or a full tag list."""

    order_updates: DataFrame
    tag_updates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read both feeds from ``data_dir``."""
        return cls(*read_tables(spark, data_dir, "order_updates", "tag_updates"))

    def quarantine(self, quarantine_dir: str) -> None:
        """Quarantine each feed's updates with a null order id, overwriting any previous output."""
        for name, updates in vars(self).items():
            rejected = updates.filter(col("tab_id").isNull())
            rejected.write.mode("overwrite").parquet(
                f"{quarantine_dir}/rejected_{name}"
            )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the payload of the update with the highest ``update_id`` for each order."""
    payload = struct(*updates.drop("update_id", "received_at").columns)
    latest_payload = max_by(payload, "update_id").alias("row")
    return (
        updates.dropna(subset="tab_id")
        .groupBy("tab_id")
        .agg(latest_payload)
        .select("row.*")
    )


def _upsert_order_rows(
    existing_rows: DataFrame, latest_updates: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Upsert by order id. Existing rows with a null id can't join to a fact and are dropped."""
    unchanged_rows = lookup(
        existing_rows.dropna(subset="tab_id"),
        latest_updates.select("tab_id"),
        ["tab_id"],
        "left_anti",
    )
    return unchanged_rows.unionByName(new_rows)


def restate_orders(
    sources: Sources, feeds: OrderFeeds, window: DayRange, table: DayPartitionedTable
) -> list[str]:
    """Apply ``feeds`` to a table built over ``window`` and return the days rewritten.

    An order's latest update replaces all of its rows. Affected partitions are derived from the
    chats rather than the table, so an interrupted run can be retried. Facts for other orders in
    those partitions are retained, so the table must have been built from the same ``sources``.
    """
    run_sources = sources.for_run(window)
    new_orders = materialize(get_latest_versions(feeds.order_updates), "new_orders")
    new_tags = materialize(get_latest_versions(feeds.tag_updates), "new_tags")
    updated_order_ids = union_all([new_orders, new_tags]).select("tab_id").distinct()
    order_chat_days = (
        filter_agent_chats(run_sources.chat_history)
        .select("tab_id", "dt")
        .dropna()
        .distinct()
    )
    days = collect_distinct_days(
        order_chat_days.join(updated_order_ids, "tab_id", "left_semi")
    )

    lookback_orders = order_details(scan_lookback(new_orders, window))
    orders = _upsert_order_rows(
        order_details(run_sources.order_history), new_orders, lookback_orders
    )
    old_entries, new_entries = (
        build_tag_history(df, run_sources.tag_labels)
        for df in (run_sources.order_tags, new_tags)
    )
    bot_steps = build_step_history(run_sources.bot_events, run_sources.issue_nodes)
    issues = _upsert_order_rows(old_entries, new_tags, new_entries).unionByName(
        bot_steps
    )

    should_recompute = build_bloom_filter(updated_order_ids)
    chats = materialize(
        run_sources.chat_history.filter(col("dt").isin(*days) & should_recompute),
        "redone_chats",
    )
    repair_facts(table, should_recompute, assemble_facts(chats, orders, issues), days)
    return days


def restate_late_orders(
    spark: SparkSession, data_dir: str, window: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the fact table, apply late order and tag updates, and return its contents."""
    sources = Sources.read(spark, data_dir)
    feeds = OrderFeeds.read(spark, data_dir)
    table = fact_table(spark)
    store_facts(sources, window, table)
    feeds.quarantine(new_scratch_path(spark, "order_quarantine"))
    restate_orders(sources, feeds, window, table)
    return table.read()
