"""A landing directory for a feed's Parquet files, read as a streaming source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealdesk.sources.files import SharedPath


@dataclass(frozen=True)
class Inbox:
    """The landing directory and declared schema of a single feed."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing directory as Parquet."""
        df.write.mode("append").parquet(self.path)

    def stream(self, max_batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Stream incoming files, splitting a backlog into micro-batches of ``max_batch_bytes``."""
        SharedPath(self.spark, self.path).make_folder()
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(self.path)
