"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mealdesk.session import is_local
from mealdesk.sources.files import ManagedFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mealdesk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``rows`` to scratch storage, kept until the application exits, and read them back.

    This truncates the lineage, and lets downstream steps prune columns and plan joins using the
    actual data size.
    """
    return IterationCheckpoint(purpose).store(rows, rows_per_file)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest version."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Materialize ``rows``, then delete the previous version, which must not be read again."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = ManagedFolder(spark, new_scratch_path(spark, self._purpose))
        self._folder.remove_at_exit()
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self._folder.path}/rows"
        )
        if previous_folder:
            previous_folder.remove()
        return spark.read.schema(rows.schema).parquet(f"{self._folder.path}/rows")
