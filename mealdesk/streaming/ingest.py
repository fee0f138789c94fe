"""Streaming jobs that ingest chats and build the chat fact table incrementally."""

from pyspark.sql import DataFrame, SparkSession

from mealdesk.plans.chat_orders import order_details
from mealdesk.plans.chats import filter_agent_chats, has_chat_key
from mealdesk.plans.facts import assemble_facts, issue_history
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.order_index import OrderIndex
from mealdesk.sources.schemas import CHAT_FACTS, CHAT_HISTORY
from mealdesk.sources.tables import Sources, read_table, scan_window
from mealdesk.sources.workspace import new_scratch_path
from mealdesk.streaming.job import StreamJob, deduplicate_stream
from mealdesk.streaming.replay import replay


class ChatIngest(StreamJob):
    """Ingests deduplicated agent chats and quarantines those with an incomplete key.

    Deduplication uses only the ``CHAT_HISTORY`` columns: records that differ only in other
    columns, such as arrival time, are duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.landed = self.table("chats", CHAT_HISTORY)
        self.quarantine = self.table("keyless_chats", CHAT_HISTORY)

    def prepare(self, chats: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_agent_chats(chats).select(*CHAT_HISTORY.names))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.append_batch(batch.filter(has_chat_key()), batch_id)
        self.quarantine.append_batch(batch.filter(~has_chat_key()), batch_id)

    def result(self) -> DataFrame:
        return self.landed.read()


class ChatFactsStream(StreamJob):
    """Appends fact rows for each new chat, matching the output of a batch run over ``window``.

    Orders, tags and chatbot steps are static tables in ``sources``, indexed once when the job is
    created. Each batch reads only the files for its orders and filters them before any shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sources: Sources, window: DayRange
    ) -> None:
        super().__init__(spark, folder)
        self.facts = self.table("chat_facts", CHAT_FACTS)
        self._window = window
        run_sources = sources.for_run(window)
        self._orders = OrderIndex(run_sources.order_history, "order_details")
        self._issues = OrderIndex(issue_history(run_sources), "issue_history")

    def prepare(self, chats: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_agent_chats(scan_window(chats, self._window)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        orders = order_details(self._orders.around(batch))
        facts = assemble_facts(batch, orders, self._issues.around(batch))
        self.facts.append_batch(facts, batch_id)

    def result(self) -> DataFrame:
        return self.facts.read()


def stream_chat_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chat history through ``ChatIngest`` and return the ingested chats."""
    job = ChatIngest(spark, new_scratch_path(spark, "chat_ingest"))
    replay(job, read_table(spark, data_dir, "chat_history"))
    return job.result()


def stream_chat_facts(
    spark: SparkSession, data_dir: str, window: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Replay the chat history through ``ChatFactsStream`` and return the fact table."""
    sources = Sources.read(spark, data_dir)
    job = ChatFactsStream(
        spark, new_scratch_path(spark, "chat_facts_stream"), sources, window
    )
    replay(job, sources.chat_history, period=window)
    return job.result()
