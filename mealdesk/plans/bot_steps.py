"""Chatbot steps that precede an agent chat: issue selections and escalations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    element_at,
    get,
    inline,
    lag,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from mealdesk.functions.nodes import (
    AGENT_NODE,
    AGENT_NODE_VARIANT,
    AGENT_OPTION,
    HELP_NODE,
)
from mealdesk.functions.times import tumbling_window_start
from mealdesk.operators.asof import asof_join
from mealdesk.operators.copies import restore_duplicates
from mealdesk.operators.sequences import ORDER_SLICE_WIDTH, SLICE_WIDTH, with_lag_lead
from mealdesk.plans.chats import CHAT_IDS, filter_by_contacted_orders, agent_chats
from mealdesk.sources.tables import read_table, read_tables

# Steps with a null timestamp are bucketed by ranges of 2 ** _ORDER_RANGE_BITS order ids instead.
_ORDER_RANGE_BITS = 16

# Sort position of an event's (node, option) relative to the agent request and the help node.
_BEFORE, _REQUEST, _BETWEEN, _HELP, _AFTER = range(5)

_NO_ISSUE_CODE = 0


def collapse_steps(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Group events into one step per user, timestamp, order and node, counted in ``copies``.

    Events within a step are ordered by option, so only the first can follow a different node.
    ``chose_agent`` is true if that event's option is the agent button. This avoids shuffling the
    option text, which can be long.
    """
    option = col("user_selected_option")
    option_cmp = (
        when(option == AGENT_OPTION, 0).when(option > AGENT_OPTION, 1).otherwise(-1)
    )
    return events.groupBy(*scope, "user_id", "created_at", "tab_id", "node").agg(
        count("*").alias("copies"), (F.min(option_cmp) == 0).alias("chose_agent")
    )


def with_adjacent_steps(
    steps: DataFrame,
    offsets: Mapping[str, int],
    keep: Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """The steps to ``keep``, each with the same user's steps at ``offsets``, across orders."""
    return with_lag_lead(
        steps,
        [*scope, "user_id"],
        "created_at",
        offsets,
        ["node", "created_at"],
        ties=["tab_id", "node"],
        keep=keep,
        untimed_slice=shiftright("tab_id", _ORDER_RANGE_BITS),
    )


def is_agent_request() -> Column:
    """Return whether a step is the agent node with the agent button selected."""
    return (col("node") == AGENT_NODE) & col("chose_agent")


def is_escalation() -> Column:
    """Return whether a step is an agent request immediately after the help node."""
    return is_agent_request() & (col("previous.node") == HELP_NODE)


def with_issue_flag(steps: DataFrame, issue_nodes: DataFrame) -> DataFrame:
    """Add ``names_issue``: true if the node is in ``issue_nodes``, otherwise null."""
    return steps.join(
        issue_nodes.select("node", lit(True).alias("names_issue")), "node", "left"
    )


def filter_issue_nodes(events: DataFrame, issue_nodes: DataFrame) -> DataFrame:
    """Keep the events whose node is in ``issue_nodes``."""
    return events.join(issue_nodes, "node", "left_semi")


def normalize_nodes(steps: DataFrame) -> DataFrame:
    """Replace the agent node variant with its canonical name."""
    return steps.replace(AGENT_NODE_VARIANT, AGENT_NODE, subset=["node"])


def _select_issue_steps(events: DataFrame, issue_nodes: DataFrame) -> DataFrame:
    """Select issue and escalation steps, computing the lag over all steps before filtering."""
    steps = with_issue_flag(collapse_steps(events), issue_nodes)
    is_issue_or_escalation = col("names_issue") | is_escalation()
    return with_adjacent_steps(steps, {"previous": -1}, is_issue_or_escalation)


def extract_issue_events(events: DataFrame, issue_nodes: DataFrame) -> DataFrame:
    """Return issue and escalation events with their ``previous_node``, preserving duplicates."""

    def event_group(previous_node: str, copies: Column) -> Column:
        return struct(col(previous_node).alias("previous_node"), copies.alias("copies"))

    first_event = event_group("previous.node", lit(1).cast("bigint"))
    remaining_events = event_group("node", when(col("names_issue"), col("copies") - 1))
    event_groups = _select_issue_steps(events, issue_nodes).select(
        "user_id",
        "tab_id",
        "created_at",
        "node",
        inline(array(first_event, remaining_events)),
    )
    return restore_duplicates(normalize_nodes(event_groups))


def _build_issue_codes(issue_nodes: DataFrame) -> DataFrame:
    """Assign each distinct issue ``node`` a 1-based integer ``code`` in sort order."""
    nodes = issue_nodes.select("node").distinct()
    return nodes.withColumn("code", row_number().over(Window.orderBy("node")))


def _group_steps_by_slice(
    events: DataFrame, codes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Collect distinct ``steps`` into a sorted array per user and time bucket (``slice``).

    Each visit is shuffled as a single deduplicated row. Issues are dictionary-encoded with
    ``codes`` because fixed-width steps compress better than node names.
    """
    node = col("node")
    option = col("user_selected_option")
    option_kind = when(option == AGENT_OPTION, _REQUEST).when(
        option > AGENT_OPTION, _BETWEEN
    )
    kind = (
        when(node > HELP_NODE, _AFTER)
        .when(node == HELP_NODE, _HELP)
        .when(node > AGENT_NODE, _BETWEEN)
        .when(node == AGENT_NODE, option_kind.otherwise(_BEFORE))
        .otherwise(_BEFORE)
    )
    step = struct("created_at", "tab_id", kind.alias("kind"), "code")
    return (
        events.dropna(subset="created_at")
        .join(codes, "node", "left")
        .fillna({"code": _NO_ISSUE_CODE})
        .withColumn("slice", tumbling_window_start("created_at", SLICE_WIDTH))
        .withColumn("step", step)
        .groupBy(*scope, "slice", "user_id")
        .agg(sort_array(collect_set("step")).alias("steps"))
    )


def issue_trail(
    events: DataFrame, issue_nodes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each order's issue and escalation steps as ``tab_id``, ``created_at`` and ``node``.

    Each combination of ``scope`` values is processed independently. Events without an order id
    are only used as predecessors. Null timestamps sort last, so they never precede an output step.
    """
    codes = _build_issue_codes(issue_nodes)
    slices = _group_steps_by_slice(events, codes, scope)

    def is_relevant(step: Column, index: Column) -> Column:
        follows_help = get("steps", index - 1)["kind"] == _HELP
        return (step["code"] != _NO_ISSUE_CODE) | (
            (step["kind"] == _REQUEST) & follows_help
        )

    # A request at the start of a slice is preceded by the last step of the user's previous slice.
    first = element_at("steps", 1)
    last = element_at("steps", -1)
    boundary_cols = {
        "opener": when(first["kind"] == _REQUEST, first),
        "offers": last["kind"] == _HELP,
    }
    user_window = Window.partitionBy(*scope, "user_id").orderBy("slice")
    boundary_steps = (
        slices.withColumns(boundary_cols)
        .withColumn("follows_help", lag("offers").over(user_window))
        .filter(col("follows_help") & (col("opener.code") == _NO_ISSUE_CODE))
        .select(*scope, "opener.*")
    )
    steps = slices.select(*scope, inline(F.filter("steps", is_relevant))).unionByName(
        boundary_steps
    )
    decoded = (
        steps.dropna(subset="tab_id")
        .join(codes, "code", "left")
        .fillna({"node": AGENT_NODE})
    )
    return normalize_nodes(decoded.select(*scope, "tab_id", "created_at", "node"))


def asof_latest_node(
    chats: DataFrame, trail: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``node``: the latest step in the order's ``issue_trail`` as of chat assignment."""
    join_keys = [*scope, "tab_id"]
    time_cols = ["assigned_at", "created_at"]
    joined = asof_join(
        chats,
        trail,
        join_keys,
        *time_cols,
        "node",
        has_copies=False,
        width=ORDER_SLICE_WIDTH
    )
    return joined.withColumn("node", col("node.node"))


def bot_issue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chatbot events that identify an issue or escalate to an agent."""
    return extract_issue_events(
        *read_tables(spark, data_dir, "bot_events", "issue_nodes")
    )


def bot_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each escalation with the timestamp of the preceding help step."""
    steps = collapse_steps(read_table(spark, data_dir, "bot_events"))
    escalations = with_adjacent_steps(steps, {"previous": -1}, is_escalation())
    return escalations.selectExpr(
        "user_id", "tab_id", "created_at", "previous.created_at AS help_at"
    )


def chat_latest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent chat with its order's latest issue or escalation as of assignment."""
    chats, *bot_tables = read_tables(
        spark, data_dir, "chat_history", "bot_events", "issue_nodes"
    )
    trail = filter_by_contacted_orders(issue_trail(*bot_tables), chats)
    return asof_latest_node(agent_chats(chats).select(*CHAT_IDS), trail)
