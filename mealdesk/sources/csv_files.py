"""CSV reader and writer that round-trip data losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to a new directory, with file names that sort in partition order.

    Rows per file are capped because a multiline CSV file isn't splittable across read tasks.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, failing on any header or value that doesn't match ``schema``."""
    # Spark reads every field equal to nullValue as null, even if quoted. A random sentinel that
    # matches no real value ensures that only unquoted empty fields become null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, multiLine="true")
        .csv(path)
    )
