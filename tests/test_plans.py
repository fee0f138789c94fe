"""Test physical plan properties that matter at scale: pruning, shuffles, broadcasts and skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, spark_partition_id

from mealdesk.jobs.landing import land_sources
from mealdesk.operators.asof import asof_join
from mealdesk.operators.copies import count_duplicates, restore_duplicates
from mealdesk.operators.joins import left_join, lookup
from mealdesk.operators.sequences import with_lag_lead
from mealdesk.plans.facts import chat_facts, counted_facts
from mealdesk.plans.orders import order_sla_breach
from mealdesk.session import session_settings
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.tables import Sources
from tests.comparison import physical_plan

LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_rows(spark):
    """A skewed DataFrame: half of the rows have key 0, and a third have a null timestamp."""
    with session_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, 60_000, numPartitions=12).selectExpr(
            "id",
            "if(id % 2 = 0, 0, id) AS key",
            "if(id % 3 > 0, TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 10 SECOND, NULL) AS at",
        )


def compute_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_fact_plan_prunes_partitions(spark, odd_dir, tmp_path):
    land_sources(Sources.read(spark, odd_dir), str(tmp_path))
    facts_df = chat_facts(
        Sources.read(spark, str(tmp_path)), DayRange("20240330", "20240331")
    )
    plan = physical_plan(facts_df)
    scans = re.findall(
        r"/(\w+)\.parquet\]\nPartitionFilters: .*>= (\d+).*<= (\d+)", plan
    )
    assert set(scans) == {
        ("chat_history", "20240330", "20240331"),
        ("bot_events", "20240330", "20240331"),
        ("order_history", "20240130", "20240331"),
    }
    assert "Not(EqualTo(agent_id,1))" in plan


def test_bot_events_are_scanned_once(spark, odd_dir):
    facts_df = chat_facts(Sources.read(spark, odd_dir), REPORTING_PERIOD)
    facts_df.collect()
    final_plan = physical_plan(facts_df, "simple").partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*user_selected_option", final_plan))
        == 1
    )


def test_fact_plan_limits_shuffles_and_avoids_expensive_operators(spark, odd_dir):
    with session_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        facts_df = counted_facts(Sources.read(spark, odd_dir), REPORTING_PERIOD)
        plan = physical_plan(facts_df, "simple")
    assert len(re.findall("- Exchange ", plan)) < 20
    assert len(re.findall(r"FileScan parquet \[[^]]*res_name", plan)) == 1
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_order_sla_breach_avoids_shuffle_and_prunes_text_columns(spark, odd_dir):
    plan = physical_plan(order_sla_breach(spark, odd_dir))
    assert "Exchange" not in plan
    assert "res_name" not in plan


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(2**20, True), (10, False)])
def test_lookup_table_is_broadcast_if_small(
    spark, odd_dir, monkeypatch, max_bytes, is_broadcast
):
    monkeypatch.setattr("mealdesk.sources.tables.MAX_BROADCAST_BYTES", max_bytes)
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = physical_plan(
            chat_facts(Sources.read(spark, odd_dir), REPORTING_PERIOD), "simple"
        )
    broadcast_keys = set(re.findall(r"BroadcastHashJoin \[(\w+)", plan))
    assert broadcast_keys == ({"code", "node"} if is_broadcast else set())


def test_lookup_splits_skewed_key(hot_rows):
    lookup_df = hot_rows.groupBy("key").agg(F.max("at").alias("last_at"))
    joined_df = lookup(hot_rows, lookup_df, ["key"]).filter(
        "last_at IS NULL OR last_at >= at"
    )
    assert compute_max_partition_share(joined_df) < 0.2


def test_left_join_splits_skewed_key_on_right_side(spark, hot_rows):
    keys_df = spark.range(60_000).toDF("key")
    joined_df = left_join(keys_df, count_duplicates(hot_rows), ["key"])
    assert compute_max_partition_share(joined_df.filter("hash(id) != key")) < 0.2


def test_null_join_keys_cause_no_skew_without_aqe(spark, hot_rows):
    left_df = hot_rows.selectExpr("id", "nullif(key, 0) AS key")
    right_df = hot_rows.drop("id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        left_join_df = left_join(left_df, count_duplicates(right_df), ["key"])
        salted_join_df = lookup(
            left_df, right_df.filter("key > 0"), ["key"], spread_by=["id"]
        )
        for joined_df in (left_join_df, salted_join_df):
            assert compute_max_partition_share(joined_df.filter("hash(at) != id")) < 0.1


def test_asof_join_splits_skewed_key(hot_rows):
    joined_df = asof_join(hot_rows, hot_rows, ["key"], "at", "at", into="match")
    assert (
        compute_max_partition_share(joined_df.filter("match IS NULL OR match.id = id"))
        < 0.1
    )


def test_lag_lead_splits_skewed_key(hot_rows):
    lead_df = with_lag_lead(
        hot_rows,
        ["key"],
        "at",
        {"next": 1},
        ["id"],
        ["id"],
        untimed_slice=shiftright("id", 8),
    )
    assert (
        compute_max_partition_share(lead_df.filter("next IS NULL OR next.id != id"))
        < 0.1
    )


def test_restored_duplicates_are_distributed_across_partitions(hot_rows):
    single_row_df = hot_rows.limit(1).withColumn("copies", lit(100_000))
    assert (
        compute_max_partition_share(restore_duplicates(single_row_df, chunk_rows=100))
        < 0.1
    )
