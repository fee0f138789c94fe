"""A file-level min/max index for data skipping on order id lookups."""

from bisect import bisect_right
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from mealdesk.functions.columns import bisect
from mealdesk.sources.workspace import materialize

ROWS_PER_FILE = 1_000_000


class OrderIndex:
    """A static table, sorted once by ``tab_id`` for selective lookups from micro-batches.

    Order ids increase over time and chats refer to recent orders, so a batch reads the same small
    number of files regardless of the size of the history.
    """

    def __init__(self, rows: DataFrame, purpose: str) -> None:
        # Salt by row hash to spread hot keys across tasks; the partition id spreads duplicates too.
        salt = F.hash(*rows.columns, spark_partition_id())
        partitioned = (
            rows.dropna(subset="tab_id")
            .withColumn("_spread", salt)
            .repartitionByRange("tab_id", "_spread")
            .drop("_spread")
        )
        self._rows = materialize(
            partitioned.sortWithinPartitions("tab_id"), purpose, ROWS_PER_FILE
        )
        file_stats = self._rows.groupBy("_metadata.file_path").agg(
            F.min("tab_id"), F.max("tab_id")
        )
        self._spans = [
            (unquote(uri), min_id, max_id)
            for uri, min_id, max_id in file_stats.collect()
        ]
        self._bounds = sorted({min_id for _, min_id, _ in self._spans})

    def around(self, batch: DataFrame) -> DataFrame:
        """Read only the files that may contain one of the batch's ``tab_id`` values."""
        buckets = (
            batch.dropna(subset="tab_id")
            .select(bisect(self._bounds, "tab_id"))
            .distinct()
        )
        batch_buckets = {bucket for (bucket,) in buckets.collect()}

        def overlaps_batch(min_id: int, max_id: int) -> bool:
            file_buckets = range(
                bisect_right(self._bounds, min_id),
                bisect_right(self._bounds, max_id) + 1,
            )
            return not batch_buckets.isdisjoint(file_buckets)

        files = [
            path
            for path, min_id, max_id in self._spans
            if overlaps_batch(min_id, max_id)
        ]
        reader = batch.sparkSession.read.schema(self._rows.schema)
        return reader.parquet(*files) if files else self._rows.limit(0)
