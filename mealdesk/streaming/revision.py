"""Base class for streaming jobs in which late-arriving rows can change earlier results."""

from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, hour
from pyspark.sql.types import StructType

from mealdesk.functions.columns import ColumnOrName
from mealdesk.functions.times import to_dt
from mealdesk.operators.joins import join_null_safe
from mealdesk.sources.day_table import collect_distinct_days
from mealdesk.sources.schemas import TEXT, TIME, extend_schema
from mealdesk.streaming.job import StreamJob


class RevisingJob(StreamJob):
    """Logs events by ``hour`` and maintains a findings table that later batches can update.

    A late row can interact with more events than a state store can hold, and a hot key would send
    them all to one task. Events and findings are instead stored in tables partitioned by hour
    (``dt`` is then ``yyyyMMddHH``), and each batch reads and writes only the partitions it needs.

    If batches span weeks, as in a replay, hourly partitions produce thousands of small files. Set
    ``by_hour=False`` to partition by day. The setting cannot be changed for an existing folder.
    """

    event_schema: ClassVar[StructType]
    finding_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str, by_hour: bool = True) -> None:
        super().__init__(spark, folder)
        self._by_hour = by_hour
        self.log = self.table(
            "events", extend_schema(self.event_schema, hour=TIME, dt=TEXT)
        )
        self.findings = self.table(
            "findings", extend_schema(self.finding_schema, hour=TIME, dt=TEXT)
        )
        if any(
            (len(partition) > len("yyyyMMdd")) != by_hour
            for partition in self.log.days()
        ):
            raise ValueError(
                f"The job in {folder} was started with by_hour={not by_hour}"
            )

    def result(self) -> DataFrame:
        return self.findings.read().select(*self.finding_schema.names)

    def partition_of(self, at: ColumnOrName) -> Column:
        """Return the ``dt`` partition value for a timestamp."""
        return (
            format_string("%s%02d", to_dt(at), hour(at)) if self._by_hour else to_dt(at)
        )

    def partitions(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values for the ``hour`` column of ``df``."""
        return collect_distinct_days(self.filed(df))

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the ``dt`` partition column, derived from ``hour``."""
        return df.withColumn("dt", self.partition_of("hour"))

    def logged(self, keys_df: DataFrame, partitions: list[str], key: str) -> DataFrame:
        """Join the logged events to ``keys_df``, which must be unique on ``key`` and ``hour``."""
        return join_null_safe(
            self.log.read(partitions), keys_df, [key, "hour"], "inner"
        )
