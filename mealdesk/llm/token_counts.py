"""Count tokens per document without fully tokenizing each document.

Each distinct pre-token in the corpus is tokenized once. Its subword count is joined to each
document's pre-token frequencies, and the products are summed. The most frequent pre-tokens would be
hot keys in that join and account for nearly all of its rows, so they are joined map-side against a
broadcast table of bounded size. The rest go through a shuffle join.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, octet_length, when, xxhash64

from mealdesk.llm.batches import Batches, map_batches, map_texts, split_batches
from mealdesk.llm.columns import text_or_empty
from mealdesk.llm.pretokens import (
    DICTIONARY_SLICE_BYTES,
    load_tokenizer,
    broadcast_tokenizer,
)
from mealdesk.llm.tables import read_corpus_table
from mealdesk.operators.joins import lookup
from mealdesk.sources.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Cap the number of pre-tokens and their byte length to keep the broadcast table under 50 MB.
MAX_COMMON_PRETOKENS = 1_000_000
MAX_COMMON_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    max_common: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without adding special tokens.

    Null text is treated as empty, with zero bytes and tokens. Rows are deduplicated on id and text;
    a null id is treated like any other id. Other columns are ignored, and empty input returns no
    rows. ``max_common`` only shifts work between the broadcast and shuffle joins and never affects
    the counts.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    vocabulary = materialize(_build_vocabulary(texts, tokenizer), "pretokens")
    common = spark.sparkContext.broadcast(
        _most_frequent_pretokens(vocabulary, max_common)
    )

    frequencies = map_batches(
        texts.withColumn("content", xxhash64("text")),
        partial(_join_common, tokenizer=tokenizer, common=common),
        "doc_id long, content long, n_bytes long, pretoken string, frequency long",
    )
    subword_counts = vocabulary.select("pretoken", "pieces")
    tokens = col("frequency") * when(col("pretoken").isNull(), 1).otherwise(
        col("pieces")
    )
    return (
        lookup(frequencies, subword_counts, ["pretoken"], spread_by=["doc_id"])
        .groupBy("doc_id", "content")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(tokens).alias("tokens"),
            count("n_bytes").alias("copies"),
        )
        .selectExpr("doc_id", "n_bytes", "tokens DIV copies AS n_tokens")
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its ``occurrences`` and subword count (``pieces``)."""

    def count_occurrences(batches: Batches) -> Batches:
        for batch in split_batches(batches, DICTIONARY_SLICE_BYTES):
            encoded = load_tokenizer(tokenizer).split(batch["text"])
            yield pa.record_batch(
                {"pretoken": encoded.distinct, "occurrences": encoded.occurrences()}
            )

    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(load_tokenizer(tokenizer).count_pieces(pretokens))

    return (
        map_batches(
            texts.select("text"), count_occurrences, "pretoken string, occurrences long"
        )
        .groupBy("pretoken")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", map_texts(col("pretoken"), count_pieces, "long"))
    )


def _most_frequent_pretokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short pre-tokens and subword counts from the top frequency bands."""
    banded = vocabulary.filter(octet_length("pretoken") <= MAX_COMMON_BYTES).withColumn(
        "band", floor(4 * log2("occurrences"))
    )
    sizes = dict(sorted(banded.groupBy("band").count().collect(), reverse=True))
    top_bands = [
        band for band, total in zip(sizes, accumulate(sizes.values())) if total <= limit
    ]
    return (
        banded.filter(col("band").isin(top_bands))
        .select("pretoken", "pieces")
        .toArrow()
    )


def _join_common(batches: Batches, tokenizer: Broadcast, common: Broadcast) -> Batches:
    """For each document, yield a row per rare pre-token and one summary row for all common ones.

    The summary row has a null ``pretoken``, and its ``frequency`` is their total token count.
    """
    for batch in split_batches(batches, DICTIONARY_SLICE_BYTES):
        encoded = load_tokenizer(tokenizer).split(batch["text"])
        common_idx = pc.index_in(encoded.distinct, common.value["pretoken"])
        is_rare = common_idx.is_null().to_numpy(zero_copy_only=False)
        n_subwords = common.value["pieces"].take(common_idx).fill_null(0).to_numpy()
        for row_slice, chunk in encoded.slices():
            docs = batch[row_slice]
            doc_idx, codes, counts = chunk.frequencies()
            totals = np.bincount(doc_idx, counts * n_subwords[codes], len(docs)).astype(
                np.int64
            )
            rare = np.flatnonzero(is_rare[codes])
            keys = docs.select(["doc_id", "content"])
            n_bytes = pc.binary_length(docs["text"]).cast(pa.int64())
            yield _build_frequency_batch(
                keys, n_bytes, pa.nulls(len(docs), pa.string()), totals
            )
            pretokens = encoded.distinct.take(codes[rare])
            nulls = pa.nulls(len(rare), pa.int64())
            yield _build_frequency_batch(
                keys.take(doc_idx[rare]), nulls, pretokens, counts[rare]
            )


def _build_frequency_batch(
    keys: pa.RecordBatch, n_bytes: pa.Array, pretoken: pa.Array, frequency: np.ndarray
) -> pa.RecordBatch:
    column_names = [*keys.column_names, "n_bytes", "pretoken", "frequency"]
    return pa.record_batch([*keys.columns, n_bytes, pretoken, frequency], column_names)


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return each document's byte and token counts, flagging those over ``limit`` tokens."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
