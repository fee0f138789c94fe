"""Near-duplicate detection using SimHash (Charikar, STOC 2002) over word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from mealdesk.llm.anchors import link_fingerprints
from mealdesk.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    map_texts,
    positions_in_runs,
    run_indices,
)
from mealdesk.llm.columns import document_key
from mealdesk.llm.tables import read_corpus_table
from mealdesk.operators.components import connected_components
from mealdesk.operators.joins import lookup
from mealdesk.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased. A shingle is ``shingle_words`` words joined by spaces, or all words of a shorter
    text. Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = run_indices(shingle_counts) * 256
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        is_set = 2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None]
        fingerprints[:, byte_idx] = np.packbits(is_set, bitorder="little")
    return pa.array(fingerprints.view("<i8").ravel())


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the number of shingles in each text."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    data, text_offsets = flatten_bytes(
        pc.binary_join(words, pa.scalar(" ", texts.type))
    )
    word_counts = words.value_lengths().to_numpy()
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = (word_counts - widths + 1) * (np.diff(text_offsets) > 0)

    # Every word is followed by a space, except the last word of each text.
    word_offsets = lengths_to_offsets(pc.binary_length(words.flatten()).to_numpy() + 1)
    text_idx = run_indices(shingle_counts)
    first_word = lengths_to_offsets(word_counts)[text_idx] + positions_in_runs(
        shingle_counts
    )
    starts = word_offsets[first_word] - text_idx
    ends = word_offsets[first_word + widths[text_idx]] - text_idx - 1
    shingles = map(data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(text_idx)), shingle_counts


def _with_groups(df: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``group`` column identifying each connected component of similar fingerprints."""
    df = materialize(df, "fingerprints")
    edges = link_fingerprints(df.select("fingerprint").distinct(), max_distance)
    groups = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    grouped = lookup(df, groups, ["fingerprint"])
    return grouped.withColumn("group", coalesce("component", "fingerprint"))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the minimum non-null id in the connected component, or
    null if there is none. Fingerprints are deduplicated before comparison, so all null and empty
    texts, for example, are compared only once. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    grouped = _with_groups(docs.select("doc_id", fingerprint), max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``simhash_components``, with all columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    key = document_key().alias("key")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"].alias("key")
    keys = (
        _with_groups(docs.select(key, fingerprint), max_distance)
        .groupBy("group")
        .agg(min_key)
    )
    deduplicated = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return deduplicated.join(keys, "key").select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
