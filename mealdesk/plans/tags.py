"""Flatten the issue tag snapshot and join tags to chats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline
from pyspark.sql.types import MapType

from mealdesk.functions.columns import all_present
from mealdesk.operators.asof import asof_join, get_latest_value
from mealdesk.operators.copies import count_duplicates, restore_duplicates
from mealdesk.operators.joins import lookup
from mealdesk.operators.sequences import with_lag_lead
from mealdesk.plans.chats import CHAT_IDS, agent_chats
from mealdesk.sources.tables import read_tables


def explode_tags(order_tags: DataFrame) -> DataFrame:
    """Explode ``tag_list`` into one row per entry, with ``code`` and ``added_on`` columns.

    ``tag_list`` may be an array of (code, added_on) structs, or a map from code to a struct
    containing ``added_on``, as exported by key-value stores.
    """
    other_cols = order_tags.drop("tag_list").columns
    if isinstance(order_tags.schema["tag_list"].dataType, MapType):
        entries = order_tags.select(
            *other_cols, explode("tag_list").alias("code", "entry")
        )
        return entries.select(*other_cols, "code", "entry.added_on")
    return order_tags.select(*other_cols, inline("tag_list")).select(
        *other_cols, "code", "added_on"
    )


def decode_tags(order_tags: DataFrame, tag_labels: DataFrame) -> DataFrame:
    """Explode the tag snapshot and look up each entry's ``label``, or null for unknown codes."""
    entries = explode_tags(order_tags).join(tag_labels, "code", "left")
    return entries.select(
        *order_tags.drop("tag_list").columns, "code", "label", "added_on"
    )


def with_superseded_at(entries: DataFrame) -> DataFrame:
    """Add ``superseded_at``: the next strictly later tag timestamp for the same order."""
    keys = ["tab_id", "added_on"]
    tag_times = entries.select(*keys).filter(all_present(*keys)).distinct()
    next_tag_times = with_lag_lead(
        tag_times,
        ["tab_id"],
        "added_on",
        {"next": 1},
        ["added_on"],
        keep=col("next").isNotNull(),
    ).select(*keys, col("next.added_on").alias("superseded_at"))
    return restore_duplicates(lookup(count_duplicates(entries), next_tag_times, keys))


def asof_latest_tag(
    chats: DataFrame,
    order_tags: DataFrame,
    tag_labels: DataFrame,
    at: str = "resolved_at",
    into: str = "tags",
) -> DataFrame:
    """Add the order's latest tag label as of ``at``, which defaults to the chat's resolution time.

    If the latest tag has an unknown code, the result is null rather than an earlier tag's label.
    """
    entries = decode_tags(order_tags, tag_labels).drop("code")
    tagged = asof_join(chats, entries, ["tab_id"], at, "added_on", into)
    return tagged.withColumn(into, col(into)["label"])


def decoded_order_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tag entry with its label and the time it was superseded."""
    order_tags, tag_labels = read_tables(spark, data_dir, "order_tags", "tag_labels")
    return with_superseded_at(decode_tags(order_tags, tag_labels))


def order_latest_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``label`` and timestamp of the latest tag for each tagged order."""
    entries = decode_tags(*read_tables(spark, data_dir, "order_tags", "tag_labels"))
    return get_latest_value(
        entries.filter(col("tab_id").isNotNull()), ["tab_id"], "label", "added_on"
    )


def read_tagged_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all agent chats and add their issue label as ``tags``."""
    chats, *tags = read_tables(
        spark, data_dir, "chat_history", "order_tags", "tag_labels"
    )
    return asof_latest_tag(agent_chats(chats), *tags)


def chat_latest_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent chat with its order's latest issue tag as of resolution."""
    chats, *tags = read_tables(
        spark, data_dir, "chat_history", "order_tags", "tag_labels"
    )
    return asof_latest_tag(agent_chats(chats).select(*CHAT_IDS, "resolved_at"), *tags)
