"""Reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from mealdesk.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``conversations`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))
