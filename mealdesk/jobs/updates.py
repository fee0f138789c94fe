"""Upsert late-arriving and corrected chat rows into the chat table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, max_by, struct

from mealdesk.functions.times import to_dt
from mealdesk.operators.copies import count_duplicates
from mealdesk.operators.joins import lookup, union_all
from mealdesk.plans.chats import CHAT_KEY, has_chat_key
from mealdesk.sources.day_table import DayPartitionedTable, collect_distinct_days
from mealdesk.sources.schemas import (
    BIGINT,
    CHAT_UPDATES,
    MERGED_CHATS,
    TEXT,
    TIME,
    build_schema,
)
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import IterationCheckpoint, new_scratch_path

# Index of chats ever stored outside their assignment-date partition. Here dt is the assignment date.
MISFILED_CHATS = build_schema(
    user_id=BIGINT, session_id=TEXT, assigned_at=TIME, filed=TEXT, dt=TEXT
)

_INITIAL_LOAD = -1


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each chat, ignoring updates with an incomplete key."""
    latest = max_by(struct(*MERGED_CHATS.names), "update_id").alias("chat")
    return (
        updates.filter(has_chat_key()).groupBy(*CHAT_KEY).agg(latest).select("chat.*")
    )


def get_superseded_chats(
    chats: DataFrame, latest_updates: DataFrame, *columns: str
) -> DataFrame:
    """Return the distinct keys, days and ``columns`` of chats replaced by ``latest_updates``."""
    existing = chats.filter(has_chat_key()).select(*CHAT_KEY, "dt", *columns).distinct()
    return lookup(existing, latest_updates.select(*CHAT_KEY), CHAT_KEY, "left_semi")


def apply_updates(chats: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_updates``, replacing all rows of each matched chat.

    The result is deduplicated, with each row's count in ``copies``.
    """
    keys = latest_updates.select(*CHAT_KEY)
    salt_cols = [*CHAT_KEY, "landed_at", "tab_id", "dt"]
    unchanged = lookup(count_duplicates(chats), keys, CHAT_KEY, "left_anti", salt_cols)
    return union_all([unchanged, latest_updates.withColumn("copies", lit(1))])


class MergePlan(NamedTuple):
    """The day partitions that a merge rewrites and their full new contents, with ``copies``."""

    rows: DataFrame
    days: list[str]


class ChatStore:
    """The persisted chat table, with a quarantine table for rejected updates."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.chats = DayPartitionedTable(spark, f"{folder}/chats", MERGED_CHATS)
        self.rejected = DayPartitionedTable(
            spark, f"{folder}/rejected_updates", CHAT_UPDATES
        )
        self.misfiled = DayPartitionedTable(
            spark, f"{folder}/misfiled_chats", MISFILED_CHATS
        )
        self._winners = IterationCheckpoint("winners")
        self._news = IterationCheckpoint("chat_news")

    def load(self, history: DataFrame) -> None:
        """Write the initial chat history, before any updates are applied."""
        self._note_misfiled(history, _INITIAL_LOAD)
        self.chats.write(
            count_duplicates(history).withColumn("update_id", lit(None).cast("bigint"))
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Merge batch ``batch_id``. Replaying this batch or an older one is a no-op."""
        self.quarantine(updates, batch_id)
        self.chats.rewrite_days(*self.plan_merge(updates, batch_id))

    def quarantine(self, updates: DataFrame, batch_id: int) -> None:
        """Append updates with an incomplete key to the quarantine table."""
        self.rejected.append_batch(updates.filter(~has_chat_key()), batch_id)

    def plan_merge(self, updates: DataFrame, batch_id: int) -> MergePlan:
        """Build the merge plan for ``updates`` without writing any chat rows.

        A chat is stored either in the partition of its assignment date, derived from its key, or
        in a partition listed in the misfiled-chat index. Only those partitions are scanned, and
        full rows are read only from partitions that gain or lose a row.
        """
        self.chats.recover()
        latest = self._winners.store(get_latest_updates(updates))
        self._note_misfiled(latest, batch_id)
        stored = (
            get_superseded_chats(
                self.chats.read(self._possible_days(latest)), latest, "update_id"
            )
            .groupBy(*CHAT_KEY)
            .agg(
                F.max("update_id").alias("stored_id"),
                collect_set("dt").alias("stored_days"),
            )
        )
        is_newer = col("stored_id").isNull() | (col("update_id") > col("stored_id"))
        changes = self._news.store(
            latest.join(stored, CHAT_KEY, "left").filter(is_newer)
        )
        previous_days = changes.select(explode("stored_days").alias("dt"))
        days = collect_distinct_days(union_all([changes.select("dt"), previous_days]))
        return MergePlan(
            apply_updates(self.chats.read(days), changes.select(*MERGED_CHATS.names)),
            days,
        )

    def _note_misfiled(self, chats: DataFrame, batch_id: int) -> None:
        """Add misfiled chats to the append-only index. Stale entries only cost an extra scan."""
        entries = chats.filter(has_chat_key()).select(
            *CHAT_KEY, col("dt").alias("filed"), to_dt("assigned_at").alias("dt")
        )
        self.misfiled.append_batch(entries.filter("filed != dt").distinct(), batch_id)

    def _possible_days(self, latest_updates: DataFrame) -> set[str]:
        assigned_days = collect_distinct_days(
            latest_updates.select(to_dt("assigned_at").alias("dt"))
        )
        entries = self.misfiled.read(assigned_days).join(
            latest_updates, CHAT_KEY, "left_semi"
        )
        return {
            *assigned_days,
            *collect_distinct_days(entries.select(col("filed").alias("dt"))),
        }


def upsert_chat_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chat history, merge the update feed into it, and return the merged table."""
    history, updates = read_tables(spark, data_dir, "chat_history", "chat_updates")
    store = ChatStore(spark, new_scratch_path(spark, "chat_store"))
    store.load(history)
    store.upsert(updates, batch_id=0)
    return store.chats.read()
