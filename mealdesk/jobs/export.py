"""Export the fact table as CSV files sorted by assignment time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructField, StructType

from mealdesk.jobs.build import build_chat_facts
from mealdesk.operators.numbering import sort_and_number
from mealdesk.sources.csv_files import read_csv, write_csv
from mealdesk.sources.schemas import BIGINT, CHAT_FACTS
from mealdesk.sources.workspace import new_scratch_path

EXPORTED_FACTS = StructType([StructField("position", BIGINT), *CHAT_FACTS])


def sort_facts(stored_facts: DataFrame) -> DataFrame:
    """Sort facts by assignment time, nulls last, and add a 1-based ``position`` column."""
    return sort_and_number(stored_facts, asc_nulls_last("assigned_at"))


def export_facts(stored_facts: DataFrame, path: str) -> None:
    """Write the facts to CSV files that are globally sorted when read in filename order."""
    write_csv(sort_facts(stored_facts), path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with the ``EXPORTED_FACTS`` schema."""
    return read_csv(spark, path, EXPORTED_FACTS)


def export_sorted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, export it, and return the rows read back from the files."""
    path = new_scratch_path(spark, "export")
    export_facts(build_chat_facts(spark, data_dir), path)
    return read_export(spark, path)
