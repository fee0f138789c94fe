"""Catalog tables partitioned by ``dt`` and updated by overwriting whole partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mealdesk.session import session_settings
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.files import ManagedFolder
from mealdesk.sources.workspace import new_scratch_path

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class CatalogTable:
    """A single-writer catalog table with a declared schema whose last column is ``dt``."""

    spark: SparkSession
    name: str
    schema: StructType

    def create(self) -> None:
        """Create the table if it doesn't exist. Raise on a schema or partitioning mismatch."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            "USING parquet PARTITIONED BY (dt)",
            {"name": self.name},
        )
        actual = self.spark.catalog.listColumns(self.name)
        expected = [
            (f.name, f.dataType.simpleString(), f.name == "dt") for f in self.schema
        ]
        if [
            (column.name, column.dataType, column.isPartition) for column in actual
        ] != expected:
            raise ValueError(
                f"{self.name} wasn't declared with this schema and partitioning"
            )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the whole table by default."""
        df = self.spark.read.table(self.name)
        return df if days is None else df.filter(col("dt").isin(*days))

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite only the partitions for ``days`` with the matching rows of ``df``.

        ``df`` is materialized once in a staging table. Each day is then written with a static
        partition overwrite, which every catalog supports and which clears days with no new rows.
        """
        self.create()
        staging_dir = ManagedFolder(
            self.spark, new_scratch_path(self.spark, "staged_days")
        )
        staging_table = DayPartitionedTable(self.spark, staging_dir.path, self.schema)
        try:
            staging_table.replace_days(df, days)
            with session_settings(self.spark, {_OVERWRITE_MODE: "static"}):
                for day in days:
                    self.spark.sql(
                        "INSERT OVERWRITE IDENTIFIER(:name) PARTITION (dt = {day}) TABLE {rows}",
                        {"name": self.name},
                        day=day,
                        rows=staging_table.read([day]).drop("dt"),
                    )
        finally:
            staging_dir.remove()
