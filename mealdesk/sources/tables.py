"""Readers for the source tables, either in full or filtered to a run's date range."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from mealdesk.sources.days import DayRange
from mealdesk.sources.files import SharedPath
from mealdesk.sources.locations import is_path, read_catalog_table, read_files

# Customers ask about old orders, so a run reads orders from this many days before its window.
ORDER_LOOKBACK_DAYS = 60

# Lookup tables join to the largest tables on heavily skewed keys, so they are broadcast if their
# size on disk is within this limit. Larger ones are joined without a broadcast hint.
MAX_BROADCAST_BYTES = 2**20
_LOOKUP_TABLES = ["tag_labels", "issue_nodes"]


def table_path(data_dir: str, name: str) -> str:
    """Return a source table's path: a Parquet file or a directory partitioned by ``dt``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return read_source(spark, name, table_path(data_dir, name))


def read_source(
    spark: SparkSession, name: str, location: str, days: DayRange | None = None
) -> DataFrame:
    """Read a source from a path or a catalog table using its declared schema.

    Raise ``MissingColumnsError`` if a declared column is missing. Otherwise Spark would read it
    as nulls, and a job would overwrite valid partitions with empty ones. If ``days`` is given,
    only the partitions in that range are validated.
    """
    if not is_path(location):
        return read_catalog_table(spark, name, location)
    df = read_files(spark, name, location, days)
    if (
        name in _LOOKUP_TABLES
        and SharedPath(spark, location).size() <= MAX_BROADCAST_BYTES
    ):
        return broadcast(df)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def scan_window(df: DataFrame, window: DayRange) -> DataFrame:
    """Filter ``df`` to the day partitions in ``window``."""
    return df.filter(window.covers())


def scan_lookback(
    orders: DataFrame, window: DayRange, lookback_days: int = ORDER_LOOKBACK_DAYS
) -> DataFrame:
    """Filter ``orders`` to ``window`` plus the lookback period, for joining to its chats."""
    return scan_window(orders, window.with_lookback(lookback_days))


def scan_tag_snapshot(order_tags: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``tag_list``. The snapshot is undated, so it is read in full."""
    return order_tags.filter(col("tag_list").isNotNull())


@dataclass(frozen=True)
class Sources:
    """The source tables used to build the fact table."""

    chat_history: DataFrame
    order_history: DataFrame
    order_tags: DataFrame
    bot_events: DataFrame
    tag_labels: DataFrame
    issue_nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read all the tables from ``data_dir``."""
        return cls(
            *read_tables(spark, data_dir, *(field.name for field in fields(cls)))
        )

    @classmethod
    def locate(
        cls,
        spark: SparkSession,
        window: DayRange,
        locations: Mapping[str, str],
        data_dir: str | None = None,
    ) -> Self:
        """Read the inputs for ``window`` from ``locations``, falling back to ``data_dir``."""

        def read(name: str) -> DataFrame:
            if name not in locations and not data_dir:
                raise ValueError(
                    f"Neither a location for {name} nor a folder of tables is given"
                )
            days = (
                window.with_lookback(ORDER_LOOKBACK_DAYS)
                if name == "order_history"
                else window
            )
            return read_source(
                spark, name, locations.get(name) or table_path(data_dir, name), days
            )

        names = [field.name for field in fields(cls)]
        if unknown := locations.keys() - set(names):
            raise ValueError(f"There is no source named {', '.join(sorted(unknown))}")
        return cls(*map(read, names)).for_run(window)

    def for_run(self, window: DayRange) -> Self:
        """Filter the tables to the rows needed for a run over ``window``."""
        return replace(
            self,
            chat_history=scan_window(self.chat_history, window),
            order_history=scan_lookback(self.order_history, window),
            order_tags=scan_tag_snapshot(self.order_tags),
            bot_events=scan_window(self.bot_events, window),
        )

    def with_chats(self, chats: DataFrame) -> Self:
        """Return a copy with ``chat_history`` replaced by ``chats``."""
        return replace(self, chat_history=chats)
