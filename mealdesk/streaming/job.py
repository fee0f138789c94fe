"""Shared streaming job logic: query startup, checkpoint recovery and deduplication.

Rows can arrive weeks late and must not be dropped, so no job sets an event-time watermark.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mealdesk.functions.columns import row_digest
from mealdesk.session import is_local, session_settings
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.workspace import IterationCheckpoint

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark disables adaptive query execution for stateful streams, but the per-batch joins need it.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    A new job on the same folder resumes from the checkpoint. Spark may then reprocess the
    latest batch, so ``write_batch`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._staged: dict[str, IterationCheckpoint] = {}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the streaming DataFrame that feeds ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a cached, non-empty micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        with session_settings(self.spark, self._stream_settings()):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._run_batch)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def table(self, name: str, schema: StructType) -> DayPartitionedTable:
        """Return the table ``name`` under the job's folder."""
        return DayPartitionedTable(self.spark, f"{self.folder}/{name}", schema)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize an intermediate result, replacing the one from the previous batch."""
        return self._staged.setdefault(name, IterationCheckpoint(name)).store(df)

    def _stream_settings(self) -> dict[str, str]:
        """Return the streaming settings.

        Each shuffle partition opens a state store, so local mode uses one partition per core.
        """
        if not is_local(self.spark):
            return _STATE_SETTINGS
        cores = self.spark.sparkContext.defaultParallelism
        return {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Cache the micro-batch and write it if it is not empty.

        Caching ensures state is updated only once and gives the planner the actual batch size.
        """
        with session_settings(batch.sparkSession, _BATCH_SETTINGS):
            try:
                if batch.persist().count():
                    self.write_batch(batch, batch_id)
            finally:
                batch.unpersist()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping the first occurrence, however far apart they arrive.

    The state stores a 32-byte SHA-256 digest instead of the full row. Streaming ``dropDuplicates``
    shuffles all copies to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["_digest"]
            yield batch.take(pc.index_in(digests.unique(), digests))

    with_digest = stream.withColumn("_digest", row_digest("*"))
    locally_deduplicated = with_digest.mapInArrow(
        deduplicate_batches, with_digest.schema
    )
    return locally_deduplicated.dropDuplicates(["_digest"]).drop("_digest")
