"""Tests for day ranges, day-partitioned tables, CSV files and the shared working directory."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, lit

from mealdesk.sources.csv_files import read_csv, write_csv
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import DayRange
from mealdesk.sources.files import ManagedFolder
from mealdesk.sources.schemas import BIGINT, DOUBLE, TEXT, TIME, build_schema
from mealdesk.sources.workspace import (
    IterationCheckpoint,
    new_scratch_path,
    shared_folder,
)
from tests.comparison import assert_same_rows
from tests.rows import frame, values

COUNTS_SCHEMA = build_schema(dt=TEXT, n=BIGINT)
MONDAY, TUESDAY, WEDNESDAY = DayRange("20240101", "20240103").days()


def counts(spark, *rows):
    return frame(spark, [{"dt": dt, "n": n} for dt, n in rows], COUNTS_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    table.write(counts(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    return table


def test_day_range_handles_calendar_boundaries():
    assert DayRange.ending("20240301", 2) == DayRange("20240229", "20240301")
    assert DayRange("20240301", "20240301").with_lookback(60).start == "20240101"
    assert DayRange("20231230", "20240201").months() == [
        DayRange("20231230", "20231231"),
        DayRange("20240101", "20240131"),
        DayRange("20240201", "20240201"),
    ]


@pytest.mark.parametrize("start", ["2024011", "20240230", "../other", "20250101"])
def test_day_range_rejects_invalid_start(start):
    with pytest.raises(ValueError):
        DayRange(start, "20241231")


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, table):
    for _ in range(2):
        table.replace_days(
            counts(spark, (MONDAY, 7), (TUESDAY, 8)), [TUESDAY, WEDNESDAY]
        )
        assert values(table.read(), "dt", "n") == [(MONDAY, 1), (TUESDAY, 8)]


def test_columns_are_matched_by_name(spark, table):
    table.write(
        spark.createDataFrame([(5, "x", MONDAY)], "n int, other string, dt string")
    )
    assert values(table.read([MONDAY]), "dt", "n") == [(MONDAY, 5)]
    with pytest.raises(AnalysisException):
        table.write(counts(spark, (MONDAY, 1)).drop("n"))


def test_create_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="wasn't declared"):
        DayPartitionedTable(spark, table.path, build_schema(dt=TEXT, n=DOUBLE)).create()


def test_externally_written_partitions_are_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "foreign")
    counts(spark, (MONDAY, 1)).write.partitionBy("dt").parquet(path)
    with pytest.raises(ValueError, match="wasn't declared"):
        DayPartitionedTable(spark, path, COUNTS_SCHEMA).replace_all(
            counts(spark, (TUESDAY, 2))
        )
    assert values(spark.read.parquet(path), "n") == [1]


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(4).select(
        lit(MONDAY).alias("dt"), expr("1 div (id - 3) AS n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_days(failing_df, [MONDAY, TUESDAY])
    assert values(table.read(), "n") == [1, 2, 3]


def test_recover_completes_interrupted_rewrite(spark, table, monkeypatch):
    def crash_after_partial_write(self, rows, days):
        self.write(rows.filter(col("dt") == MONDAY))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedTable, "replace_days", crash_after_partial_write)
        table.rewrite_days(
            table.read().withColumn("n", col("n") + 3), [MONDAY, TUESDAY]
        )
    with pytest.raises(RuntimeError, match="unfinished rewrite"):
        table.rewrite_days(table.read(), [MONDAY])
    for _ in range(2):
        table.recover()
        assert values(table.read(), "dt", "n") == [
            (MONDAY, 4),
            (TUESDAY, 5),
            (WEDNESDAY, 3),
        ]


def test_rewrite_recovery_requires_only_table_directory(
    spark, table, tmp_path, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("mealdesk.sources.workspace.shared_folder", pytest.fail)
        patch.setattr(DayPartitionedTable, "replace_days", crash)
        table.rewrite_days(table.read().withColumn("n", col("n") + 3), [MONDAY])
    restored = DayPartitionedTable(
        spark, str(shutil.copytree(table.path, tmp_path / "restored")), COUNTS_SCHEMA
    )
    restored.recover()
    assert values(restored.read(), "n") == [2, 3, 4]


def test_write_replicates_rows_by_copies_column(spark, table):
    df = counts(spark, (MONDAY, 0), (MONDAY, 2), (TUESDAY, 20_000))
    table.write(df.withColumn("copies", col("n")))
    row_counts_df = table.read().groupBy("n").count()
    assert values(row_counts_df, "n", "count") == [(2, 2), (20_000, 20_000), (3, 1)]


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("only_latest")
    initial_df = checkpoint.store(spark.range(3))
    assert values(checkpoint.store(initial_df.filter("id > 0")), "id") == [1, 2]
    assert len(list(Path(shared_folder(spark)).glob("only_latest-*"))) == 1


def test_append_batch_is_idempotent(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append_batch(counts(spark, (MONDAY, batch_id)), batch_id)
    assert values(table.read(), "dt", "n") == [(MONDAY, 0), (MONDAY, 1)]


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


MIXED_TYPES_SCHEMA = build_schema(first=TEXT, amount=DOUBLE, at=TIME, last=TEXT)

edge_case_text_strategy = st.none() | st.text(
    st.sampled_from('",\\\r\n\t #\x00\ufeffaN🙁'), max_size=6
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            edge_case_text_strategy,
            st.none() | st.floats(),
            st.none() | st.datetimes(),
            edge_case_text_strategy,
        ),
        min_size=60,
    )
)
@example(
    rows=[
        (text, 0.1, datetime(2024, 3, 10, 2), text)
        for text in (None, "", "NA", '"\x00')
    ]
)
def test_csv_round_trip(spark, rows):
    source_df = frame(
        spark,
        [dict(zip(MIXED_TYPES_SCHEMA.names, row)) for row in rows],
        MIXED_TYPES_SCHEMA,
    )
    path = new_scratch_path(spark, "csv")
    write_csv(source_df, path)
    assert_same_rows(read_csv(spark, path, MIXED_TYPES_SCHEMA), source_df)


@pytest.mark.parametrize("content", ["dt,n\n20240101,many\n", "n,dt\n1,20240101\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    # The CSV content is intentionally malformed.
    Path(tmp_path, "part-0.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        read_csv(spark, str(tmp_path), COUNTS_SCHEMA).collect()
