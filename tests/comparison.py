"""Helpers for comparing Spark results against reference SQL queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error can't reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def to_sort_key(value: object) -> str:
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [to_sort_key(row[index]) for index in column_order]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ignore: Iterable[str] = ()
) -> None:
    """Assert that ``result``, excluding ``ignore`` columns, matches ``sql`` run on ``data_dir``."""
    assert_same_table(result.drop(*ignore).toArrow(), run_sql(sql, data_dir))


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string. Unlike ``explain``, this works in any thread."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    assert plan.startswith("== Physical Plan ==")
    return plan
