"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from mealdesk.llm.boilerplate import BoilerplateRule, drop_boilerplate
from mealdesk.llm.mixing import CorpusMix
from mealdesk.llm.packing import packing_manifest
from mealdesk.llm.simhash import drop_near_duplicates
from mealdesk.llm.tables import read_corpus_table
from mealdesk.llm.toxicity import ToxicityModel, drop_toxic
from mealdesk.sources.workspace import IterationCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Other rows pass through unchanged, including duplicates. Null and empty texts have no toxic
    words, so they are kept unless most labelled texts without such words are toxic.
    """
    return drop_toxic(
        docs, ToxicityModel.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from the same source and recompute ``n_chars``.

    No rows are dropped. Identical texts within a source count as one page, so their content is
    preserved for the next stage to deduplicate. Null text stays null, and null sources are grouped
    as one site.
    """
    rule = BoilerplateRule(copies_count_once=True)
    cleaned = _unnest_doc_columns(
        drop_boilerplate(_nest_doc_columns(docs), "source", rule), docs.columns
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Texts with no words, including nulls, form a single cluster. Duplicate rows are also collapsed.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to match the target source weights.

    Rows are shuffled and returned in shard order. A null source is treated as a regular source,
    null text has zero words, and duplicate input rows count as one document.
    """
    return _unnest_doc_columns(
        CorpusMix(_nest_doc_columns(docs)).documents(), docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 4,096-token sequences.

    Null or empty text produces one chunk containing only the end-of-document token.
    """
    return packing_manifest(docs)


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so columns added by an operator can't overwrite them."""
    return docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("doc")
    )


def _unnest_doc_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*(c if c == "text" else col("doc")[c].alias(c) for c in columns))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
