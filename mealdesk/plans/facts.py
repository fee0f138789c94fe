"""The chat fact table: each agent chat with its issue, chatbot step, order, stage and breach."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    localtimestamp,
    struct,
    when,
)

from mealdesk.functions.times import time_literal
from mealdesk.operators.asof import asof_join
from mealdesk.operators.copies import restore_duplicates
from mealdesk.operators.crowds import may_be_hot_key
from mealdesk.operators.joins import left_join, union_all
from mealdesk.operators.sequences import ORDER_SLICE_WIDTH
from mealdesk.plans.bot_steps import issue_trail
from mealdesk.plans.chat_orders import (
    FACT_INPUTS,
    order_details,
    with_order_stage,
    with_segments,
)
from mealdesk.plans.chats import agent_chats, filter_agent_chats, may_be_contacted
from mealdesk.plans.orders import with_breach
from mealdesk.plans.tags import decode_tags, explode_tags
from mealdesk.sources.days import DayRange
from mealdesk.sources.schemas import (
    BIGINT,
    CHAT_FACTS,
    CHAT_HISTORY,
    conform_schema,
    extend_schema,
)
from mealdesk.sources.tables import Sources

COUNTED_FACTS = extend_schema(CHAT_FACTS, copies=BIGINT)


def chat_facts(
    sources: Sources, window: DayRange, computed_at: datetime | None = None
) -> DataFrame:
    """The fact rows of a run over ``window``: one per agent chat and row of its order.

    A day's rows depend on the window, because chatbot steps are read from its days only and the
    order lookback counts from its start.
    """
    return restore_duplicates(counted_facts(sources, window, computed_at))


def counted_facts(
    sources: Sources, window: DayRange, computed_at: datetime | None = None
) -> DataFrame:
    """``chat_facts``, with what repeated order rows multiply left as a number of ``copies``."""
    run = sources.for_run(window)
    orders = order_details(run.order_history, FACT_INPUTS)
    tags = _get_tag_entries(run.order_tags, run.tag_labels)
    issues = tags.unionByName(build_step_history(run.bot_events, run.issue_nodes))
    return assemble_facts(
        run.chat_history, orders, issues, computed_at, get_order_references(run)
    )


def get_order_references(run: Sources) -> DataFrame:
    """The ``tab_id`` of every chat, order row, tag entry and chatbot step."""
    tables = [
        run.chat_history,
        run.order_history,
        explode_tags(run.order_tags),
        run.bot_events,
    ]
    return union_all(rows.select("tab_id") for rows in tables)


def issue_history(run: Sources) -> DataFrame:
    """Each ``issue`` named for a ``tab_id``, ``at`` what time, and whether it ``is_tag``."""
    tags = build_tag_history(run.order_tags, run.tag_labels)
    return tags.unionByName(build_step_history(run.bot_events, run.issue_nodes))


def build_tag_history(order_tags: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """The tags' part of the ``issue_history``."""
    return _get_tag_entries(order_tags, tag_labels).distinct()


def _get_tag_entries(order_tags: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """The ``tag_history`` with its copies, which takes no shuffle."""
    entries = decode_tags(order_tags, tag_labels)
    return entries.selectExpr(
        "tab_id", "added_on AS at", "label AS issue", "true AS is_tag"
    )


def build_step_history(bot_events: DataFrame, issue_nodes: DataFrame) -> DataFrame:
    """The chatbot's part of the ``issue_history``."""
    steps = issue_trail(bot_events, issue_nodes)
    return steps.selectExpr(
        "tab_id", "created_at AS at", "node AS issue", "false AS is_tag"
    )


def assemble_facts(
    chats: DataFrame,
    orders: DataFrame,
    issues: DataFrame,
    computed_at: datetime | None = None,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """The counted facts of some chat rows, given ``order_details`` and the ``issue_history``.

    The ``order_mentions`` of their sources show which orders have few enough rows to be matched in
    a single shuffle, and with them ``issues`` may have copies. Without them every order is treated
    as crowded, which gives the same facts.
    """
    # Most orders and chatbot steps never lead to a chat, and the tag snapshot reaches far back.
    is_wanted = may_be_contacted(chats)
    has_order = col("tab_id").isNotNull()

    def part(is_chosen: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
        # By asking for the copies, all parts read the orders' own shuffle instead of the files.
        details = orders.filter(is_wanted & when(col("copies") > 0, is_chosen))
        return (
            chats.filter(has_order & is_chosen),
            details,
            issues.filter(is_wanted & is_chosen),
        )

    if mentions is None:
        matched = [_join_hot_keys(*part(lit(True)))]
    else:
        is_crowded = may_be_hot_key(mentions.filter(is_wanted), "tab_id")
        *crowded, crowded_issues = part(is_crowded)
        matched = [
            _join_regular_keys(*part(~is_crowded)),
            _join_hot_keys(*crowded, crowded_issues.distinct()),
        ]
    without_orders = agent_chats(chats.filter(~has_order)).withColumn("copies", lit(1))
    return project_facts(
        judge_facts(union_all([*matched, without_orders])), computed_at
    )


def _join_regular_keys(
    chats: DataFrame, orders: DataFrame, issues: DataFrame
) -> DataFrame:
    """The distinct agent chats with ``tags``, ``node`` and order, where each order has few rows.

    All that concerns an order meets in one row, so each chat and issue is shuffled only once.
    """

    def nested(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("tab_id", struct(*rows.drop("tab_id").columns).alias(name))

    def latest(is_tag: bool, at: str) -> Column:
        known = F.filter(
            "issues", lambda one: (one["is_tag"] == is_tag) & (one["at"] <= col(at))
        )
        return array_max(known)["issue"]

    tables = [
        nested(conform_schema(filter_agent_chats(chats), CHAT_HISTORY), "chat"),
        nested(issues.select("tab_id", "at", "issue", "is_tag"), "issue"),
        nested(orders, "order"),
    ]
    return (
        union_all(tables)
        .groupBy("tab_id")
        .agg(
            collect_set("chat").alias("chats"),
            collect_list("order").alias("orders"),
            collect_set("issue").alias("issues"),
        )
        .select("tab_id", inline("chats"), "orders", "issues")
        .withColumns(
            {"tags": latest(True, "resolved_at"), "node": latest(False, "assigned_at")}
        )
        .select(*CHAT_HISTORY.names, "tags", "node", inline_outer("orders"))
        .fillna({"copies": 1})
    )


def _join_hot_keys(chats: DataFrame, orders: DataFrame, issues: DataFrame) -> DataFrame:
    """Like ``_match_in_lists``, by joins that spread the rows of one order over many tasks."""
    return (
        _agent_chats_with_issues(chats, issues)
        # No id is null here. Once the planner knows, it drops the join's detour for such rows.
        .fillna({"tab_id": 0}).transform(left_join, orders, ["tab_id"], row_keys=chats)
    )


def _agent_chats_with_issues(chats: DataFrame, issues: DataFrame) -> DataFrame:
    """The distinct agent chats, with ``tags`` as of their close and ``node`` as of assignment.

    Both come from one as-of join, which moves only the order id, these two times and a hash. The
    answers meet the whole chats in the very shuffle that collapses their copies.
    """
    moments = ["tab_id", "resolved_at", "assigned_at", "spread"]
    handled = conform_schema(filter_agent_chats(chats), CHAT_HISTORY).withColumns(
        {"spread": F.hash(*CHAT_HISTORY.names), "chat": struct(*CHAT_HISTORY.names)}
    )
    is_tag = col("is_tag")
    latest = col("latest.issue")
    probes = (
        handled.select(*moments)
        .distinct()
        .withColumn("is_tag", explode(array(lit(True), lit(False))))
        .withColumn("at", expr("if(is_tag, resolved_at, assigned_at)"))
    )
    keys = ["tab_id", "is_tag"]
    matched = asof_join(
        probes,
        issues,
        keys,
        "at",
        "at",
        "latest",
        has_copies=False,
        width=ORDER_SLICE_WIDTH,
    )
    answers = matched.filter(latest.isNotNull()).select(*moments, is_tag, latest)
    return (
        union_all([handled.select(*moments, "chat"), answers])
        .groupBy(*moments)
        .agg(
            collect_set("chat").alias("chats"),
            F.max(when(is_tag, col("issue"))).alias("tags"),
            F.max(when(~is_tag, col("issue"))).alias("node"),
        )
        .select(inline("chats"), "tags", "node")
    )


def judge_facts(chat_orders: DataFrame) -> DataFrame:
    """Add all that the rules derive from a chat and its order: segments, stage and breach."""
    return with_breach(with_order_stage(with_segments(chat_orders)))


def project_facts(rows: DataFrame, computed_at: datetime | None = None) -> DataFrame:
    """Keep the declared columns and ``copies``, stamped with ``computed_at`` or else the clock."""
    stamp = time_literal(computed_at) if computed_at else localtimestamp()
    return conform_schema(rows.withColumn("row_computed_at", stamp), COUNTED_FACTS)
