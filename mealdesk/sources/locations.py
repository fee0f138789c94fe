"""File and catalog readers that validate a source against its declared columns."""

from collections.abc import Collection

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType, StructType

from mealdesk.sources.days import DayRange
from mealdesk.sources.files import SharedPath
from mealdesk.sources.schemas import ORDER_TAG_MAPS, SOURCE_SCHEMAS, conform_schema

# A Parquet file ends with a 4-byte footer length followed by a 4-byte magic number.
_TRAILER_BYTES = 8


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path rather than a catalog table name."""
    return "/" in location


def read_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read source ``name`` from a catalog table, ignoring column order and extra columns."""
    df = spark.read.table(table)
    _require_columns(SOURCE_SCHEMAS[name].names, df.columns, table)
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    return conform_schema(df, _get_declared_schema(name, map_columns))


def read_files(
    spark: SparkSession, name: str, path: str, days: DayRange | None
) -> DataFrame:
    """Read source ``name`` from a Parquet file or directory, keeping ``dt`` as a string.

    A feed's schema can change between days, so one file per day partition is validated.
    """
    root, required = SharedPath(spark, path), SOURCE_SCHEMAS[name].names
    if not root.exists():
        raise FileNotFoundError(f"There is no {name} at {path}")
    dirs = [root]
    if dt_values := [child[3:] for child in root.children() if child.startswith("dt=")]:
        dirs = [
            SharedPath(spark, f"{path}/dt={d}")
            for d in dt_values
            if days is None or d in days
        ]
        required = [column for column in required if column != "dt"]

    map_columns = set()
    for file in filter(None, (directory.first_data_file() for directory in dirs)):
        file_schema = _read_parquet_schema(file)
        _require_columns(required, file_schema.names, file.path)
        map_columns |= {
            field.name for field in file_schema if pa.types.is_map(field.type)
        }
    return spark.read.schema(_get_declared_schema(name, map_columns)).parquet(path)


def _get_declared_schema(name: str, map_columns: Collection[str]) -> StructType:
    """Return the source's schema. The tag snapshot's ``tag_list`` may be an array or a map."""
    has_tag_maps = name == "order_tags" and "tag_list" in map_columns
    return ORDER_TAG_MAPS if has_tag_maps else SOURCE_SCHEMAS[name]


def _require_columns(
    required: Collection[str], actual: Collection[str], location: str
) -> None:
    present = {column.lower() for column in actual}
    if missing := [column for column in required if column not in present]:
        raise MissingColumnsError(
            f"{location} lacks the declared columns: {', '.join(missing)}"
        )


def _read_parquet_schema(file: SharedPath) -> pa.Schema:
    """Read the schema from the footer, which is much faster than a Spark schema inference job."""
    footer_size = int.from_bytes(file.read_tail(_TRAILER_BYTES)[:4], "little")
    return pq.read_schema(pa.BufferReader(file.read_tail(footer_size + _TRAILER_BYTES)))
