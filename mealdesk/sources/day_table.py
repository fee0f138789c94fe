"""Parquet tables partitioned by ``dt`` and updated by overwriting whole partitions."""

import json
from collections.abc import Collection
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mealdesk.operators.copies import split_into_chunks, repeat_rows
from mealdesk.operators.joins import join_null_safe
from mealdesk.sources.files import ManagedFolder, SharedPath
from mealdesk.sources.schemas import BIGINT, TEXT, conform_schema, extend_schema

_SCHEMA_FILE = "_schema.json"
_REWRITE_MARKER = "_rewrite.json"


@dataclass(frozen=True)
class DayPartitionedTable:
    """A single-writer directory of ``dt=yyyyMMdd`` Parquet partitions with a declared schema.

    All writes can be retried after a failure without duplicating rows. If the input has a
    ``copies`` column that isn't in the schema, each row is written that many times.

    Writes shuffle rows by day. With ``rebalances`` disabled, input without ``copies`` skips the
    shuffle and produces one file per day per task.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rebalances: bool = True

    def create(self) -> None:
        """Create the table if needed. Raise if an existing table's schema is missing or differs."""
        schema_file = self._file(_SCHEMA_FILE)
        schema_json = schema_file.read_text(missing_ok=True)
        if not schema_json and not self.days():
            schema_file.write_text(self.schema.json())
        elif (
            not schema_json
            or StructType.fromJson(json.loads(schema_json)) != self.schema
        ):
            raise ValueError(
                f"{self.path} holds a table that wasn't declared with this schema"
            )

    def is_declared(self) -> bool:
        """Return whether the schema file written by ``create`` exists."""
        return self._file(_SCHEMA_FILE).exists()

    def days(self) -> list[str]:
        """List the ``dt`` values of the existing partitions."""
        names = SharedPath(self.spark, self.path).children()
        return [name.removeprefix("dt=") for name in names if name.startswith("dt=")]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read ``days``, or the whole table by default. Files in other partitions aren't listed."""
        df = self._scan(days)
        return (
            create_empty_df(self.spark, self.schema)
            if df is None
            else df.select(*self.schema.names)
        )

    def read_with_files(self, days: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but add the ``file_path`` and ``file_size`` of each row's source file."""
        if (df := self._scan(days)) is None:
            return create_empty_df(
                self.spark, extend_schema(self.schema, file_path=TEXT, file_size=BIGINT)
            )
        return df.select(
            *self.schema.names, "_metadata.file_path", "_metadata.file_size"
        )

    def register(self, name: str) -> None:
        """Register the table and its current partitions as the external catalog table ``name``."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            "USING parquet PARTITIONED BY (dt) LOCATION :path",
            {"name": name, "path": self.path},
        )
        self.spark.catalog.recoverPartitions(name)

    def write(self, df: DataFrame) -> None:
        """Write ``df``, overwriting the partitions it has rows for."""
        self._write_partitions(self._balanced(df), "dt")

    def write_as_partitioned(self, df: DataFrame) -> None:
        """Like ``write``, but skip the shuffle and write one file per day per input partition."""
        self._write_partitions(conform_schema(df, self.schema), "dt")

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite only the partitions for ``days``, clearing any that have no rows in ``df``."""
        self._replace(df.filter(col("dt").isin(*days)), set(self.days()) & set(days))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._replace(df, self.days())

    def rewrite_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Like ``replace_days``, for a DataFrame derived from this same table.

        ``df`` can't be recomputed once the old files are deleted, so it is first staged in a hidden
        subdirectory and recorded in a marker file. This lets ``recover`` complete the rewrite after
        a crash. Call ``recover`` before reading the rows to be rewritten.
        """
        marker = self._file(_REWRITE_MARKER)
        if marker.read_text(missing_ok=True):
            raise RuntimeError(
                f"{self.path} has an unfinished rewrite to recover first"
            )
        df = self._conformed(df)
        dir_name = f"_rewrite-{uuid4().hex}"
        staging_dir = ManagedFolder(self.spark, f"{self.path}/{dir_name}")
        manifest = {
            "rows": f"{dir_name}/rows",
            "schema": df.schema.jsonValue(),
            "days": sorted(days),
        }
        df.write.parquet(f"{staging_dir.path}/rows")
        marker.write_text(json.dumps(manifest))
        self.recover()
        staging_dir.remove()

    def revise_days(
        self, unchanged_df: DataFrame, updated_df: DataFrame, days: Collection[str]
    ) -> None:
        """Like ``rewrite_days``, where most rows are in ``unchanged_df``, a plain scan of ``days``.

        Those rows are already clustered by day, so only ``updated_df`` is shuffled.
        """
        df = conform_schema(unchanged_df, self.schema).unionByName(
            self._balanced(updated_df)
        )
        replace(self, rebalances=False).rewrite_days(df, days)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, days: Collection[str]
    ) -> None:
        """Within ``days``, delete the existing rows that match ``keys_df`` and insert ``df``."""
        self.recover()
        unchanged_df = join_null_safe(
            self.read(days), keys_df, keys_df.columns, "left_anti"
        )
        self.rewrite_days(
            unchanged_df.unionByName(conform_schema(df, self.schema)), days
        )

    def recover(self) -> None:
        """Complete the pending rewrite recorded in the marker file, if any."""
        marker = self._file(_REWRITE_MARKER)
        if manifest_json := marker.read_text(missing_ok=True):
            manifest = json.loads(manifest_json)
            reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
            self.replace_days(
                reader.parquet(f"{self.path}/{manifest['rows']}"), manifest["days"]
            )
            marker.write_text("")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to its own ``batch_id`` subpartitions, so retries are idempotent."""
        batch_df = self._balanced(df).withColumn("batch_id", lit(batch_id))
        self._write_partitions(batch_df, "dt", "batch_id")

    def _replace(self, df: DataFrame, existing_days: Collection[str]) -> None:
        """Write ``df`` and clear any of ``existing_days`` that received no rows.

        Dynamic overwrite only replaces partitions that receive rows. A partition whose file listing
        is unchanged after the write received none, so it is overwritten with an empty file.
        """
        files_before = {
            day: self._file(f"dt={day}").children() for day in existing_days
        }
        self.write(df)
        for day, files in files_before.items():
            if self._file(f"dt={day}").children() == files:
                empty_df = create_empty_df(self.spark, self.schema).drop("dt")
                empty_df.write.mode("overwrite").parquet(f"{self.path}/dt={day}")

    def _conformed(self, df: DataFrame) -> DataFrame:
        has_copy_counts = "copies" in df.columns and "copies" not in self.schema.names
        schema = (
            extend_schema(self.schema, copies=BIGINT)
            if has_copy_counts
            else self.schema
        )
        return conform_schema(df, schema)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by ``dt`` so small partitions get one file and skewed ones span many tasks.

        The same shuffle distributes large ``copies`` counts; rows are only replicated afterwards.
        """
        df = self._conformed(df)
        if df.columns == self.schema.names:
            return df.hint("rebalance", "dt") if self.rebalances else df
        return repeat_rows(
            split_into_chunks(df).hint("rebalance", "dt", "chunk").drop("chunk")
        )

    def _write_partitions(self, df: DataFrame, *partition_cols: str) -> None:
        self.create()
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_cols).parquet(self.path)

    def _scan(self, days: Collection[str] | None) -> DataFrame | None:
        paths = [
            f"{self.path}/dt={day}"
            for day in self.days()
            if days is None or day in days
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths) if paths else None

    def _file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    columns = (f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    return spark.range(0).selectExpr(*columns).limit(0)


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``dt`` values. The result is small: at most one per day."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())
