"""Data retention: erase lapsed (long-inactive) customers and all their order data from storage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from mealdesk.functions.segments import is_known_user
from mealdesk.jobs.build import fact_table, store_facts
from mealdesk.jobs.landing import land_sources
from mealdesk.operators.copies import count_duplicates, restore_duplicates
from mealdesk.operators.joins import join_null_safe, lookup, union_all
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, shift_day
from mealdesk.sources.files import SharedPath
from mealdesk.sources.schemas import SOURCE_SCHEMAS
from mealdesk.sources.tables import Sources, read_table, table_path
from mealdesk.sources.workspace import materialize, new_scratch_path

RETENTION_DAYS = 60

_ACTIVITY_TABLES = ["chat_history", "order_history", "bot_events"]
_SNAPSHOT = "order_tags"


class ErasureJob:
    """Erases lapsed customers from ``facts`` and the sources ``land_sources`` wrote to ``data_dir``.

    Lapsed ids and initial row counts are checkpointed to the ``ledger`` directory before any row is
    deleted. After an interruption, rerunning with the same ledger finishes erasing the same
    customers and orders. Each new erasure needs a new ledger.
    """

    def __init__(self, data_dir: str, facts: DayPartitionedTable, ledger: str) -> None:
        self._spark = facts.spark
        self._data_dir = data_dir
        self._ledger = ledger
        self._dated = {
            name: DayPartitionedTable(
                facts.spark, table_path(data_dir, name), SOURCE_SCHEMAS[name]
            )
            for name in _ACTIVITY_TABLES
        } | {"chat_facts": facts}
        # Any other directory would read as empty, and the job would succeed without erasing anything.
        for table in self._dated.values():
            if not table.is_declared():
                raise ValueError(
                    f"{table.path} isn't a landed table with day partitions"
                )

    def run(self, run_date: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
        """Erase the customers last seen more than ``retention_days`` before ``run_date``.

        Deletes every row with their ``user_id`` or the ``tab_id`` of one of their orders. Returns
        ``rows_before``, ``rows_erased`` and ``rows_after`` per ``table_name`` and ``dt``.
        """
        cutoff = self._settle_cutoff(shift_day(run_date, -retention_days))
        for table in self._dated.values():
            table.recover()
        self._recover_snapshot()

        self._users = self._settled("lapsed_customers", self._lapsed_customers(cutoff))
        self._may_be_lapsed = {"user_id": build_bloom_filter(self._users)}
        self._orders = self._settled("lapsed_orders", self._lapsed_orders())
        self._may_be_lapsed["tab_id"] = build_bloom_filter(self._orders)
        counts_before = self._settled("rows_before", self._census())
        affected_partitions = (
            counts_before.filter("lapsed_rows > 0")
            .groupBy("table_name")
            .agg(collect_set("dt"))
        )
        for name, days in affected_partitions.collect():
            self._erase_from(name, days)

        counts_after = materialize(self._census(), "rows_after")
        if unerased_partition := counts_after.filter("lapsed_rows > 0").first():
            raise RuntimeError(
                f"{unerased_partition.table_name} still has rows of lapsed customers"
            )
        counts_after = counts_after.selectExpr("table_name", "dt", "rows AS rows_after")
        return join_null_safe(
            counts_before, counts_after, ["table_name", "dt"], "left"
        ).selectExpr(
            "table_name",
            "dt",
            "rows AS rows_before",
            "rows - zeroifnull(rows_after) AS rows_erased",
            "zeroifnull(rows_after) AS rows_after",
        )

    def _lapsed_customers(self, cutoff: str) -> DataFrame:
        activity = union_all(
            self._dated[name].read().select("user_id", "dt")
            for name in _ACTIVITY_TABLES
        )
        last_seen = (
            activity.filter(is_known_user())
            .groupBy("user_id")
            .agg(F.max("dt").alias("dt"))
        )
        return last_seen.filter(col("dt") < cutoff).select("user_id")

    def _lapsed_orders(self) -> DataFrame:
        orders = self._dated["order_history"].read().select("user_id", "tab_id")
        orders = (
            orders.filter(is_known_user() & self._may_be_lapsed["user_id"])
            .dropna()
            .distinct()
        )
        return (
            lookup(orders, self._users, ["user_id"], "left_semi")
            .select("tab_id")
            .distinct()
        )

    def _with_is_lapsed(self, counted_rows: DataFrame) -> DataFrame:
        def add_flag(ids: DataFrame, flag_col: str) -> DataFrame:
            return ids.withColumn(flag_col, lit(True))

        spread_by = [name for name in counted_rows.columns if name != "tag_list"]
        df = lookup(
            counted_rows,
            add_flag(self._orders, "by_order"),
            ["tab_id"],
            spread_by=spread_by,
        )
        if "user_id" not in df.columns:
            return df.withColumn("is_lapsed", col("by_order").isNotNull())
        df = lookup(
            df, add_flag(self._users, "by_user"), ["user_id"], spread_by=spread_by
        )
        return df.withColumn("is_lapsed", coalesce("by_order", "by_user").isNotNull())

    def _census(self) -> DataFrame:
        """Count the total ``rows`` and the ``lapsed_rows`` per ``table_name`` and ``dt``."""
        ids_by_table = {
            name: table.read().select("user_id", "tab_id", "dt")
            for name, table in self._dated.items()
        }
        ids_by_table[_SNAPSHOT] = read_table(
            self._spark, self._data_dir, _SNAPSHOT
        ).select("tab_id")
        all_ids = union_all(
            df.withColumn("table_name", lit(name)) for name, df in ids_by_table.items()
        )
        # Null out ids that the Bloom filters exclude, so their rows collapse into one count per day.
        candidate_ids = {
            name: when(is_candidate, col(name))
            for name, is_candidate in self._may_be_lapsed.items()
        }
        lapsed_rows = F.sum(when(col("is_lapsed"), col("copies")).otherwise(0))
        return (
            self._with_is_lapsed(count_duplicates(all_ids.withColumns(candidate_ids)))
            .groupBy("table_name", "dt")
            .agg(F.sum("copies").alias("rows"), lapsed_rows.alias("lapsed_rows"))
        )

    def _is_suspect(self, df: DataFrame) -> Column:
        may_match_order = self._may_be_lapsed["tab_id"]
        may_match_user = self._may_be_lapsed["user_id"]
        return (
            may_match_order | (is_known_user() & may_match_user)
            if "user_id" in df.columns
            else may_match_order
        )

    def _kept(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows to retain, split into Bloom filter negatives and false positives.

        Negatives are not shuffled. False positives are found by joins and carry a ``copies`` count.
        """
        is_candidate = self._is_suspect(df)
        flagged_candidates = self._with_is_lapsed(
            count_duplicates(df.filter(is_candidate))
        )
        false_positives = flagged_candidates.filter("NOT is_lapsed").select(
            *df.columns, "copies"
        )
        return df.filter(~is_candidate), false_positives

    def _erase_from(self, table_name: str, days: list[str]) -> None:
        if table_name in self._dated:
            self._dated[table_name].revise_days(
                *self._kept(self._dated[table_name].read(days)), days
            )
            return
        non_candidates, false_positives = self._kept(
            read_table(self._spark, self._data_dir, _SNAPSHOT)
        )
        self._settled(
            "kept_tags", non_candidates.unionByName(restore_duplicates(false_positives))
        )
        self._recover_snapshot()

    def _recover_snapshot(self) -> None:
        """Overwrite the unpartitioned snapshot with the checkpointed retained rows, if pending."""
        done_marker = self._file("kept_tags.stored")
        if self._file("kept_tags.settled").exists() and not done_marker.exists():
            retained_tags = self._spark.read.parquet(f"{self._ledger}/kept_tags")
            retained_tags.write.mode("overwrite").parquet(
                table_path(self._data_dir, _SNAPSHOT)
            )
            done_marker.write_text("")

    def _settle_cutoff(self, cutoff: str) -> str:
        cutoff_file = self._file("cutoff")
        if cutoff_file.read_text(missing_ok=True) not in ("", cutoff):
            raise ValueError(
                f"{self._ledger} belongs to an erasure with another cutoff"
            )
        cutoff_file.write_text(cutoff)
        return cutoff

    def _settled(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and read it back. Retries reuse the first completed checkpoint."""
        marker = self._file(f"{name}.settled")
        if not marker.exists():
            df.write.mode("overwrite").parquet(f"{self._ledger}/{name}")
            marker.write_text("")
        return self._spark.read.schema(df.schema).parquet(f"{self._ledger}/{name}")

    def _file(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._ledger}/{name}")


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    period: DayRange = REPORTING_PERIOD,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run an erasure as of ``period.end`` on a copy of the sources and facts; return row counts."""
    job_dir = new_scratch_path(spark, "retention")
    sources = Sources.read(spark, data_dir)
    facts = fact_table(spark, f"{job_dir}/chat_facts")
    land_sources(sources, f"{job_dir}/sources", rebalance=False)
    store_facts(sources, period, facts)
    return ErasureJob(f"{job_dir}/sources", facts, f"{job_dir}/ledger").run(
        period.end, retention_days
    )
