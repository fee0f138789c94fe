"""Helpers for building source rows in tests. Columns with no value or default are null."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealdesk.functions.nodes import AGENT_NODE_VARIANT
from mealdesk.sources.schemas import SOURCE_SCHEMAS
from mealdesk.sources.tables import table_path

BASE_TIME = datetime(2024, 3, 30, 10)

# Synthetic lookup data for the tests.
LOOKUP_TABLES = {
    "tag_labels": [
        {"code": "1", "label": "Late"},
        {"code": "2", "label": "Spilled"},
        {"code": "3", "label": "cold"},
        {"code": "4", "label": "Café closed"},
        {"code": "7", "label": "Late"},
    ],
    "issue_nodes": [
        {"node": node} for node in ["LATE", "COLD", "BILL", "AIR", AGENT_NODE_VARIANT]
    ],
}


def at(seconds: float | None, start: datetime = BASE_TIME) -> datetime | None:
    """Return the timestamp ``seconds`` after ``start``, or None if ``seconds`` is None."""
    return None if seconds is None else start + timedelta(seconds=seconds)


def make_chat(**overrides) -> dict:
    """Build an agent chat row, for order 1 by default."""
    key = {"user_id": 5, "session_id": "s1", "assigned_at": BASE_TIME}
    return {
        **key,
        "agent_id": 9,
        "status": 1,
        "tab_id": 1,
        "dt": "20240330",
        **overrides,
    }


def update(update_id: int, **overrides) -> dict:
    """Build a chat update row."""
    return make_chat(update_id=update_id, received_at=BASE_TIME, **overrides)


def make_order(**overrides) -> dict:
    """Build a row for a delivered order with a delivery partner."""
    ids = {"tab_id": 1, "user_id": 5, "logistics_partner_id": 1}
    return {**ids, "status": 6, "clubbing_flag": 0, "dt": "20240330", **overrides}


def make_event(node: str | None, seconds: float | None, **overrides) -> dict:
    """Build a chatbot event row, for order 1 by default."""
    ids = {"tab_id": 1, "user_id": 5}
    return {
        **ids,
        "node": node,
        "created_at": at(seconds),
        "dt": "20240330",
        **overrides,
    }


def tags(*entries: tuple[str | None, float | None], tab_id: int | None = 1) -> dict:
    """Build an order tag snapshot row from (code, seconds) entries."""
    tag_list = [{"code": code, "added_on": at(seconds)} for code, seconds in entries]
    return {"tab_id": tab_id, "tag_list": tag_list}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given schema."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder``, and return its path."""
    tables = {**LOOKUP_TABLES, **tables}
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``repr``."""
    result = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(result, key=repr)
