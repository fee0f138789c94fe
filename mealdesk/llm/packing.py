"""Best-fit packing of tokenized documents into fixed-capacity training sequences.

Documents are split only if they exceed the capacity. A corpus-wide plan is built from the histogram
of piece lengths (``packing_plan``) and reserves numbered slots for each length. Pieces are then
numbered within each length and assigned to the matching slot.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from mealdesk.llm.batches import (
    Batches,
    lengths_to_offsets,
    unflatten_bytes,
    map_batches,
    positions_in_runs,
    run_indices,
    split_batches,
)
from mealdesk.llm.columns import text_or_empty
from mealdesk.llm.offsets import hash_range_bucket, with_offsets
from mealdesk.llm.packing_plan import PackingPattern, plan_sequences
from mealdesk.llm.pretokens import (
    DICTIONARY_SLICE_BYTES,
    ID_TYPE,
    load_tokenizer,
    broadcast_tokenizer,
)
from mealdesk.llm.tables import read_corpus_table
from mealdesk.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_SLOT_COLUMNS = [
    "length",
    "first_slot",
    "slots",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (unsigned 32-bit, little-endian). Null or empty text produces one piece containing
    only ``end_id``. Duplicate rows and rows with a null id are processed normally. Other columns
    are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    return map_batches(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        partial(
            _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in split_batches(batches, DICTIONARY_SLICE_BYTES):
        for row_slice, ids, offsets in load_tokenizer(tokenizer).encode(batch["text"]):
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = run_indices(piece_counts)
            piece_indices = positions_in_runs(piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": unflatten_bytes(
                        terminated_ids,
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                        pa.binary(),
                    ),
                }
            )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset``.

    Existing columns with those names are replaced, and all others are preserved. Sequences are
    numbered from 0 and filled contiguously from offset 0. Duplicate rows are packed separately,
    empty input produces no rows, and the result is independent of input partitioning. Raises
    ValueError if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select("length", struct("*").alias("row")), "pieces"
    )
    counts = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    sort_hash = xxhash64("row")
    numbered = with_offsets(
        materialized,
        ["length"],
        [sort_hash, "row"],
        hash_range_bucket(spark, sort_hash),
        lit(1),
        "slot",
    )
    slot_ranges = broadcast(_build_slot_ranges(spark, plan_sequences(counts, capacity)))
    return (
        numbered.join(slot_ranges, "length")
        .withColumn("slot", col("slot") - col("first_slot"))
        .filter("slot >= 0 AND slot < slots")
        .selectExpr(
            "row.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def _build_slot_ranges(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Build one row per pattern and length, mapping a slot range to its sequences and offsets."""
    rows, next_slot, first_sequence = [], Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            rows.append(
                (
                    length,
                    next_slot[length],
                    per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_slot[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = col("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"))
        .select(
            "sequence_id",
            aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )


def packing_manifest(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = tokenize_pieces(docs, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for the documents table, using 4,096-token sequences."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))
