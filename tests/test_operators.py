"""Test the generic operators against native windows, native joins and brute-force results."""

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    expr,
    lead,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from mealdesk.operators.asof import asof_join, get_latest_value
from mealdesk.operators.components import connected_components
from mealdesk.operators.copies import count_duplicates, restore_duplicates
from mealdesk.operators.fixed_point import solve_fixed_point
from mealdesk.operators.joins import left_join, lookup
from mealdesk.operators.numbering import sort_and_number
from mealdesk.operators.sequences import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from mealdesk.session import session_settings
from mealdesk.sources.schemas import BIGINT, TIME, build_schema
from mealdesk.sources.workspace import materialize
from tests.comparison import assert_same_rows
from tests.rows import at, frame, values

POINTS_SCHEMA = build_schema(key=BIGINT, at=TIME, value=BIGINT)


def point(key, seconds, value):
    """Build a row near the Unix epoch, where time bucketing is most error-prone."""
    return {"key": key, "at": at(seconds, datetime(1969, 12, 31, 23)), "value": value}


@pytest.fixture(scope="module")
def points(spark):
    """Rows with duplicates, nulls and ties. Key 1 is dense; the rest leave most time buckets empty."""
    rng = random.Random(7)
    keys = [1] * 12 + [2, 3, None]
    seconds = [*range(0, 9000, 60), *[None] * 8]
    rows = [
        point(rng.choice(keys), rng.choice(seconds), rng.choice([None, -1, 0, 1, 5]))
        for _ in range(500)
    ]
    return materialize(frame(spark, rows, POINTS_SCHEMA), "points")


@pytest.mark.parametrize("offsets", [{"a": -1}, {"a": 1, "b": -3, "c": 2}])
@pytest.mark.parametrize("keep", [None, "a IS NULL OR a.value < value"])
def test_lag_lead_matches_native_window(points, offsets, keep):
    df = points.distinct()
    window = Window.partitionBy("key").orderBy(asc_nulls_last("at"), "value")
    expected_df = df.withColumns(
        {
            name: lead(struct("at", "value"), offset).over(window)
            for name, offset in offsets.items()
        }
    )
    actual_df = with_lag_lead(
        df,
        ["key"],
        "at",
        offsets,
        ["at", "value"],
        ties=["value"],
        keep=keep and expr(keep),
        untimed_slice=shiftright("value", 1),
    )
    assert_same_rows(actual_df, expected_df.filter(keep or "true"))


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_running_aggregates_match_native_window(points, include_current, backwards):
    agg_funcs = {"total": F.sum, "least": F.min, "greatest": F.max}
    window = (
        Window.partitionBy("key")
        .orderBy(desc("at") if backwards else asc("at"), "value")
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    expected_df = (
        points.filter("at IS NOT NULL")
        .withColumns(
            {name: func("value").over(window) for name, func in agg_funcs.items()}
        )
        .unionByName(points.filter("at IS NULL"), allowMissingColumns=True)
    )
    aggs = {
        name: RunningAggregate(func, col("value")) for name, func in agg_funcs.items()
    }
    actual_df = with_running_aggregates(
        points, ["key"], "at", aggs, ["value"], include_current, backwards
    )
    assert_same_rows(actual_df, expected_df)


def test_burst_within_one_time_bucket_preserves_all_rows(spark):
    burst_df = spark.range(50_000).selectExpr(
        "id",
        "0 AS key",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 0.001 SECOND AS at",
    )
    counted_df = with_running_aggregates(
        burst_df, ["key"], "at", {"n": RunningAggregate(F.sum, lit(1))}
    )
    lead_df = with_lag_lead(counted_df, ["key"], "at", {"next": 1}, ["id"])
    assert (
        lead_df.filter("n = id + 1 AND coalesce(next.id, 50000) = n").count() == 50_000
    )


points_strategy = st.lists(
    st.builds(
        point,
        st.sampled_from([1, 2, None]),
        st.sampled_from([None, 0, 599.999999, 600, 3599, 3600, 3601, 86_400]),
        st.sampled_from([None, 1, 2]),
    ),
    min_size=15,
    max_size=40,
)


@pytest.mark.parametrize("forward", [True, False])
@pytest.mark.parametrize("inclusive", [True, False])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rows=points_strategy, events=points_strategy)
def test_asof_join_matches_brute_force(spark, forward, inclusive, rows, events):
    def is_candidate(row, event):
        if None in (row["key"], row["at"], event["at"]) or row["key"] != event["key"]:
            return False
        return (
            inclusive
            if event["at"] == row["at"]
            else (event["at"] > row["at"]) == forward
        )

    def find_nearest_match(row):
        candidates = [(e["at"], e["value"]) for e in events if is_candidate(row, e)]
        choose = min if forward else max
        return choose(candidates, key=lambda e: (e[0], e[1] or 0), default=(None, None))

    left_df = frame(spark, rows, POINTS_SCHEMA)
    right_df = frame(spark, events, POINTS_SCHEMA)
    actual_df = asof_join(
        left_df, right_df, ["key"], "at", "at", "match", forward, inclusive
    )
    expected = sorted(
        ((*row.values(), *find_nearest_match(row)) for row in rows), key=repr
    )
    assert (
        values(actual_df, *POINTS_SCHEMA.names, "match.at", "match.value") == expected
    )


def test_latest_value_keeps_null_values_and_skips_null_timestamps(spark):
    rows = [
        point(1, 0, 9),
        point(1, 5, None),
        point(1, None, 7),
        point(2, 0, 1),
        point(2, 0, 2),
    ]
    latest_df = get_latest_value(
        frame(spark, rows, POINTS_SCHEMA), ["key"], "value", "at"
    )
    assert values(latest_df, "key", "value") == [(1, None), (2, 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", [(), ["at"]])
def test_lookup_matches_native_join(spark, points, how, spread_by):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (9, "c")], "key bigint, name string"
    )
    joined_df = lookup(points, lookup_df, ["key"], how, spread_by)
    assert_same_rows(joined_df, points.join(lookup_df, "key", how))


def test_left_join_matches_native_left_join(spark, points):
    rows = [(1, "a"), (1, "a"), (1, None), (None, "b"), (9, "c")]
    right_df = spark.createDataFrame(rows, "key bigint, name string")
    joined_df = restore_duplicates(
        left_join(points, count_duplicates(right_df), ["key"])
    )
    assert_same_rows(joined_df, points.join(right_df, "key", "left"))


def test_duplicates_are_restored_across_chunks(points):
    df = points.drop("at")
    assert_same_rows(restore_duplicates(count_duplicates(df), chunk_rows=4), df)


def test_row_numbering_distributes_ties_across_partitions(spark, points):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sort_and_number(points, asc_nulls_last("key"))
        rows = numbered_df.withColumn("part", spark_partition_id()).collect()
    assert [row.position for row in rows] == list(range(1, 501))
    assert [row.key or 9 for row in rows] == sorted(row.key or 9 for row in rows)
    assert len({row.part for row in rows if row.key == 1}) > 1


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((99, spoke) for spoke in range(50, 99)),
        (7, 7),
        (1, 2),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    expected = (
        {2: 1} | dict.fromkeys(range(51, 100), 50) | dict.fromkeys(range(101, 300), 100)
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize("hubs", [1000, 2, 0])
def test_fixed_point_is_independent_of_hub_count(spark, hubs):
    matrix = np.array([[0.01, 0.9, 0.0], [0.0, 0.0, 0.5], [0.0, 0.0, 0.02]])
    weights = [
        (i, j, float(matrix[i, j])) for i in range(3) for j in range(3) if matrix[i, j]
    ]
    solution_df = solve_fixed_point(
        spark.createDataFrame([(0, 1.0), (1, -2.0), (2, 3.0)], "id bigint, x double"),
        spark.createDataFrame(weights, "id bigint, other_id bigint, weight double"),
        hubs,
    )
    expected = np.linalg.solve(np.identity(3) - matrix, [1, -2, 3])
    assert [x for _, x in sorted(solution_df.collect())] == pytest.approx(
        expected, abs=1e-10
    )


def test_fixed_point_raises_on_non_convergence(spark):
    constants_df = spark.sql("SELECT 0 AS id, 1d AS x")
    weights_df = spark.sql("SELECT 0 AS id, 0 AS other_id, 1d AS weight")
    with pytest.raises(ArithmeticError, match="after 3 passes"):
        solve_fixed_point(constants_df, weights_df, hubs=0, max_passes=3)
