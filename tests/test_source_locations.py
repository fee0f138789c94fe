"""Test reading sources by path or table name, array and map tag schemas, and column validation."""

import pytest
from pyspark.sql.functions import lit, map_from_arrays, struct, transform

from mealdesk.jobs.landing import land_sources
from mealdesk.jobs.refresh import JobSettings, run_daily
from mealdesk.plans.tags import decoded_order_tags
from mealdesk.sources.locations import MissingColumnsError
from mealdesk.sources.tables import Sources, read_table
from tests.comparison import assert_same_rows
from tests.rows import at, make_chat, make_event, make_order, tags, values

EXPECTED_FACT = ("Spilled", "LATE", 6)


@pytest.fixture(scope="module")
def data_dir(make_dir):
    return make_dir(
        chat_history=[
            make_chat(dt=f"202403{day}", resolved_at=at(60)) for day in (29, 30, 31)
        ],
        order_history=[make_order()],
        order_tags=[tags(("1", 0), ("2", 60), ("3", 61))],
        bot_events=[make_event("LATE", -5)],
    )


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """A function that runs the daily job and returns the dates and facts in the destination table."""

    def run_job(destination, run_date="20240331", folder=data_dir, **sources):
        settings = JobSettings(str(destination), sources=sources)
        settings.save(spark, str(tmp_path / "settings.json"))
        run_daily(spark, folder, str(tmp_path / "settings.json"), run_date)
        return values(
            settings.table(spark).read(), "dt", "tags", "node", "order_status"
        )

    return run_job


def with_tag_maps(order_tags_df):
    map_values = transform(
        "tag_list", lambda entry: struct(entry["added_on"].alias("added_on"))
    )
    return order_tags_df.withColumn(
        "tag_list", map_from_arrays("tag_list.code", map_values)
    )


def test_daily_run_reads_and_writes_catalog_tables(spark, data_dir, run):
    table_names = {}
    for name, df in vars(Sources.read(spark, data_dir)).items():
        table_names[name] = f"raw_{name}"
        df = with_tag_maps(df) if name == "order_tags" else df
        df.select(lit(0).alias("extra"), *reversed(df.columns)).write.saveAsTable(
            table_names[name]
        )
    expected_initial = [("20240329", *EXPECTED_FACT), ("20240330", *EXPECTED_FACT)]
    assert run("named_facts", "20240330", None, **table_names) == expected_initial

    chats_df = spark.table("raw_chat_history")
    chats_df.withColumnRenamed("agent_id", "agent").createTempView("renamed_chats")
    with pytest.raises(MissingColumnsError, match="renamed_chats lacks .*: agent_id"):
        run("named_facts", **table_names | {"chat_history": "renamed_chats"})
    assert values(spark.table("named_facts"), "dt") == ["20240329", "20240330"]

    chats_df.filter("dt = '20240331'").createTempView("last_chats")
    expected_refreshed = [("20240329", *EXPECTED_FACT), ("20240331", *EXPECTED_FACT)]
    assert run("named_facts", chat_history="last_chats") == expected_refreshed


def test_catalog_table_with_different_schema_is_not_overwritten(spark, run):
    spark.range(1).write.saveAsTable("something_else")
    with pytest.raises(ValueError, match="wasn't declared"):
        run("something_else")


@pytest.mark.parametrize("arguments", [{"folder": None}, {"chats": "raw_chats"}])
def test_missing_locations_and_unknown_sources_are_rejected(run, arguments):
    with pytest.raises(ValueError, match="chat"):
        run("unused", **arguments)


def test_schema_drift_in_latest_partition_raises_and_preserves_output(
    spark, data_dir, run, tmp_path
):
    landing_dir = str(tmp_path / "landed")
    land_sources(Sources.read(spark, data_dir), landing_dir)
    initial_facts = run(tmp_path / "facts", folder=landing_dir)

    renamed_df = read_table(spark, data_dir, "chat_history").withColumnRenamed(
        "agent_id", "agent"
    )
    renamed_df.drop("dt").write.mode("overwrite").parquet(
        f"{landing_dir}/chat_history.parquet/dt=20240331"
    )
    with pytest.raises(MissingColumnsError, match="dt=20240331.* agent_id"):
        run(tmp_path / "facts", folder=landing_dir)
    assert (
        spark.read.parquet(str(tmp_path / "facts")).count() == len(initial_facts) == 2
    )


def test_map_and_array_tag_schemas_produce_same_facts(spark, data_dir, run, tmp_path):
    snapshot_path = str(tmp_path / "order_tags.parquet")
    with_tag_maps(read_table(spark, data_dir, "order_tags")).write.parquet(
        snapshot_path
    )
    facts = run(tmp_path / "facts", order_tags=snapshot_path)
    assert facts == [("20240330", *EXPECTED_FACT), ("20240331", *EXPECTED_FACT)]

    read_table(spark, data_dir, "tag_labels").write.parquet(
        str(tmp_path / "tag_labels.parquet")
    )
    assert_same_rows(
        decoded_order_tags(spark, str(tmp_path)), decoded_order_tags(spark, data_dir)
    )
