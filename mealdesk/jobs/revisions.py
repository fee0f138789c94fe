"""SCD Type 2 history of the fact table, for reproducing reports as of any point in time.

The fact table is not rebuilt for each point in time. Each chat version, and each combination of an
order's rows and tags, gets a validity period. Chats are joined to orders where their periods
overlap, and adjacent periods with identical facts are merged. Intermediate steps carry only a chat's
surrogate key and the columns the business rules need; the rest are joined back at the end.

Periods include ``known_from`` and exclude ``known_to``; null means unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from mealdesk.functions.columns import all_present
from mealdesk.jobs.order_updates import OrderFeeds
from mealdesk.operators.asof import asof_join
from mealdesk.operators.joins import left_join, lookup, union_all
from mealdesk.operators.sequences import (
    ORDER_SLICE_WIDTH,
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.plans.bot_steps import asof_latest_node, issue_trail
from mealdesk.plans.chat_orders import order_details
from mealdesk.plans.chats import (
    CHAT_KEY,
    agent_chats,
    filter_agent_chats,
    may_be_contacted,
)
from mealdesk.plans.facts import judge_facts
from mealdesk.plans.tags import decode_tags
from mealdesk.session import estimate_partitions
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.schemas import (
    BIGINT,
    CHAT_FACTS,
    CHAT_HISTORY,
    TIME,
    extend_schema,
)
from mealdesk.sources.tables import Sources, read_table, scan_lookback, scan_window
from mealdesk.sources.workspace import materialize, new_scratch_path

_FACT = StructType([field for field in CHAT_FACTS if field.name != "row_computed_at"])
FACT_HISTORY = extend_schema(_FACT, copies=BIGINT, known_from=TIME, known_to=TIME)

# The chat columns that the business rules read, and the columns they derive.
_CHAT_INPUTS = ["tab_id", "landed_at", "assigned_at", "resolved_at"]
_DERIVED_COLUMNS = [name for name in _FACT.names if name not in CHAT_HISTORY.names]

_CHATS_PER_TASK = 100_000


def _build_validity_periods(
    updates: DataFrame, key_cols: Sequence[str], update_id_cols: Sequence[str]
) -> DataFrame:
    """Split each updated key's timeline at ``received_at``, including the period before any update.

    Each period carries the highest value of each of ``update_id_cols`` received by its start.
    """
    change_points = (
        updates.filter(all_present(*key_cols))
        .groupBy(*key_cols, col("received_at").alias("known_from"))
        .agg(*(F.max(name).alias(name) for name in update_id_cols))
    )
    running_max_ids = {
        name: RunningAggregate(F.max, col(name)) for name in update_id_cols
    }
    with_neighbors = with_lag_lead(
        materialize(
            with_running_aggregates(
                change_points, key_cols, "known_from", running_max_ids
            ),
            "moments",
        ),
        key_cols,
        "known_from",
        {"previous": -1, "next": 1},
        ["known_from"],
    )
    update_periods = with_neighbors.selectExpr(
        *key_cols, *update_id_cols, "known_from", "next.known_from AS known_to"
    )
    initial_periods = with_neighbors.filter("previous IS NULL").selectExpr(
        *key_cols, "known_from AS known_to"
    )
    return materialize(union_all([update_periods, initial_periods]), "periods")


def _chat_versions(chats: DataFrame, updates: DataFrame, window: DayRange) -> DataFrame:
    """Return each distinct agent chat version in ``window``, with a ``chat_no`` and ``periods``."""
    periods = _build_validity_periods(updates, CHAT_KEY, ["update_id"])
    initial_periods = periods.filter("known_from IS NULL").select(*CHAT_KEY, "known_to")
    may_be_updated = build_bloom_filter(initial_periods.select(*CHAT_KEY))
    unchanged_chats = filter_agent_chats(chats.filter(~may_be_updated))
    initial_versions = lookup(
        agent_chats(chats.filter(may_be_updated)), initial_periods, CHAT_KEY
    )
    updated_versions = (
        filter_agent_chats(scan_window(updates, window))
        .drop("received_at")
        .distinct()
        .join(periods.dropna(subset="update_id").drop(*CHAT_KEY), "update_id")
    )
    return (
        union_all([unchanged_chats, initial_versions, updated_versions])
        .groupBy(*CHAT_HISTORY.names)
        .agg(collect_set(struct("known_from", "known_to")).alias("periods"))
        .withColumn("chat_no", monotonically_increasing_id())
        .transform(materialize, "numbered_chats")
    )


def _version_key(update_id_col: str) -> dict:
    """Build the join key for an order version. A null update id denotes the original version."""
    return {"version": when(col("tab_id").isNotNull(), struct("tab_id", update_id_col))}


def _fact_periods(
    run_sources: Sources, chat_versions: DataFrame, feeds: OrderFeeds, window: DayRange
) -> DataFrame:
    """Compute derived columns and ``copies`` for each period with no chat, order or tag change."""
    order_feed = feeds.order_updates.withColumnRenamed(
        "update_id", "order_update"
    ).distinct()
    tag_feed = feeds.tag_updates.withColumnRenamed("update_id", "tag_update")
    all_updates = union_all(
        [order_feed.select("tab_id", "received_at", "order_update"), tag_feed]
    )
    order_periods = _build_validity_periods(
        all_updates, ["tab_id"], ["order_update", "tag_update"]
    ).withColumn("copies", lit(1))
    order_periods = order_periods.withColumnsRenamed(
        {"known_from": "era_from", "known_to": "era_to"}
    )

    chats = chat_versions.select("chat_no", *_CHAT_INPUTS, inline("periods"))
    may_have_chat = may_be_contacted(chat_versions)
    issue_steps = issue_trail(run_sources.bot_events, run_sources.issue_nodes).filter(
        may_have_chat
    )
    overlap_bounds = {
        "known_from": greatest("known_from", "era_from"),
        "known_to": least("known_to", "era_to"),
    }
    chat_order_periods = (
        left_join(
            materialize(asof_latest_node(chats, issue_steps), "chat_versions"),
            order_periods,
            ["tab_id"],
        )
        .withColumns(overlap_bounds)
        .filter("coalesce(known_from < known_to, true)")
        .drop("copies", "era_from", "era_to")
        .transform(materialize, "steady_chats")
    )

    tag_sources = [run_sources.order_tags, tag_feed.drop("received_at")]
    tag_entries = union_all(
        decode_tags(tags, run_sources.tag_labels) for tags in tag_sources
    ).filter(may_have_chat)
    tag_entries = tag_entries.withColumns(_version_key("tag_update")).select(
        "version", "added_on", "label"
    )
    orders = union_all(
        [
            run_sources.order_history,
            scan_lookback(order_feed, window).drop("received_at"),
        ]
    )
    orders = order_details(orders.filter(may_have_chat)).withColumns(
        _version_key("order_update")
    )
    time_cols = ["resolved_at", "added_on"]
    return (
        chat_order_periods.withColumns(_version_key("tag_update"))
        .transform(
            asof_join,
            tag_entries,
            ["version"],
            *time_cols,
            into="tags",
            width=ORDER_SLICE_WIDTH,
        )
        .withColumns({"tags": col("tags.label"), **_version_key("order_update")})
        .transform(materialize, "tagged_chats")
        .transform(left_join, orders.drop("tab_id", "order_update"), ["version"])
        .transform(judge_facts)
        .select("chat_no", *_DERIVED_COLUMNS, "copies", "known_from", "known_to")
    )


def build_fact_history(
    sources: Sources, chat_updates: DataFrame, feeds: OrderFeeds, window: DayRange
) -> DataFrame:
    """Return one row per distinct fact and maximal period with a constant ``copies`` count.

    The state as of a given time is the table built over ``window`` with all updates received by
    then. Updates that change no fact don't split periods, and a fact that reappears starts a new one.
    """
    copies = col("copies")
    start_event = struct(col("known_from").alias("at"), copies.alias("change"))
    end_event = struct(col("known_to").alias("at"), (-copies).alias("change"))
    change_events = when(col("known_to").isNull(), array(start_event)).otherwise(
        array(start_event, end_event)
    )
    run_sources = sources.for_run(window)
    chat_versions = _chat_versions(run_sources.chat_history, chat_updates, window)
    num_partitions = estimate_partitions(
        chat_versions.sparkSession, chat_versions.count(), _CHATS_PER_TASK
    )
    fact_cols = ["chat_no", *_DERIVED_COLUMNS]
    window_spec = Window.partitionBy(*fact_cols).orderBy(asc_nulls_first("at"))
    return (
        _fact_periods(run_sources, chat_versions, feeds, window)
        .repartition(num_partitions, "chat_no")
        .select(*fact_cols, inline(change_events))
        .groupBy(*fact_cols, "at")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .select(
            *fact_cols,
            F.sum("change").over(window_spec).alias("copies"),
            col("at").alias("known_from"),
            lead("at").over(window_spec).alias("known_to"),
        )
        .filter(copies > 0)
        .join(
            chat_versions.drop("periods").repartition(num_partitions, "chat_no"),
            "chat_no",
        )
        .select(*FACT_HISTORY.names)
    )


def fact_revision_history(
    spark: SparkSession,
    data_dir: str,
    window: DayRange = REPORTING_PERIOD,
    destination: str | None = None,
) -> DataFrame:
    """Write the fact history for all three update feeds, partitioned by day, and read it back."""
    table = DayPartitionedTable(
        spark, destination or new_scratch_path(spark, "fact_history"), FACT_HISTORY
    )
    sources = Sources.read(spark, data_dir)
    feeds = OrderFeeds.read(spark, data_dir)
    chat_updates = read_table(spark, data_dir, "chat_updates")
    table.replace_days(
        build_fact_history(sources, chat_updates, feeds, window), window.days()
    )
    return table.read()
