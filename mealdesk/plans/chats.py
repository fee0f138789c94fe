"""Filter and deduplicate agent-handled chats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mealdesk.functions.columns import all_present
from mealdesk.operators.joins import lookup
from mealdesk.operators.sieve import build_bloom_filter
from mealdesk.sources.schemas import CHAT_HISTORY, conform_schema

# The agent id for automated chats and the status code for withdrawn chats.
AUTOMATIC_AGENT = 1
WITHDRAWN_STATUS = 2

# Composite key for one assignment of a chat to an agent.
CHAT_KEY = ["user_id", "session_id", "assigned_at"]

# Identifier columns included in per-chat outputs.
CHAT_IDS = [*CHAT_KEY, "tab_id", "dt"]


def has_chat_key() -> Column:
    """Return whether all chat key columns are non-null."""
    return all_present(*CHAT_KEY)


def filter_agent_chats(
    chats: DataFrame,
    skip_agent: int = AUTOMATIC_AGENT,
    skip_status: int = WITHDRAWN_STATUS,
) -> DataFrame:
    """Keep chats known to be handled by a human agent and not withdrawn, including duplicates."""
    return chats.filter(
        (col("agent_id") != skip_agent) & (col("status") != skip_status)
    )


def deduplicate_chats(chats: DataFrame) -> DataFrame:
    """Deduplicate on all chat columns, keeping differing versions of the same key."""
    return conform_schema(chats, CHAT_HISTORY).distinct()


def agent_chats(chats: DataFrame) -> DataFrame:
    """Return the distinct agent-handled chats, which are the grain of most outputs."""
    return deduplicate_chats(filter_agent_chats(chats))


def get_assignment_times(chats: DataFrame) -> DataFrame:
    """Return the distinct non-null (``tab_id``, ``assigned_at``) pairs of agent chats."""
    columns = ["tab_id", "assigned_at"]
    return (
        filter_agent_chats(chats)
        .select(*columns)
        .filter(all_present(*columns))
        .distinct()
    )


def get_contacted_order_ids(chats: DataFrame) -> DataFrame:
    """Return the distinct ``tab_id`` values that have an agent chat."""
    return filter_agent_chats(chats).select("tab_id").dropna().distinct()


def may_be_contacted(chats: DataFrame) -> Column:
    """Build a Bloom filter predicate on agent chats' ``tab_id``. False positives are possible."""
    return build_bloom_filter(filter_agent_chats(chats).select("tab_id"))


def filter_by_contacted_orders(df: DataFrame, chats: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose ``tab_id`` has an agent chat in ``chats``."""
    with_order_id = df.filter(col("tab_id").isNotNull())
    return lookup(with_order_id, get_contacted_order_ids(chats), ["tab_id"], "inner")
