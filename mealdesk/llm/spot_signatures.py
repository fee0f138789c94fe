"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stop words are frequent in prose and rare in menus and advertisements. A spot signature combines a
stop word (the anchor) with the chain of content words after it, so a page's signature set describes
its main content rather than its boilerplate. Sets are compared by Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    row_number,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)
from xxhash import xxh64_intdigest

from mealdesk.llm.batches import lengths_to_offsets, map_texts
from mealdesk.llm.words import tokenize_words
from mealdesk.operators.components import connected_components
from mealdesk.operators.joins import join_null_safe, lookup
from mealdesk.sources.workspace import materialize

# Stop words by language: articles and the most common prepositions, conjunctions and auxiliaries.
COMMON_WORDS = {
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se un una y",
    "fr": "au dans de des du en est et la le les par pour que qui sur un une",
}

MIN_SIMILARITY = 0.8
SIGNATURE_BITS = 40

# After this many words without a stop word, as in lists or unsupported languages, one word in four
# becomes a fallback anchor. Selection is hash-based, so identical passages get the same anchors.
_MAX_ANCHOR_GAP = 12
_FALLBACK_ANCHOR_RATE = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor.

    Each signature hashes an anchor and ``chain_length`` following content words, sampled with a
    stride of ``distance`` content words.
    """

    anchors: tuple[str, ...] = tuple(" ".join(COMMON_WORDS.values()).split())
    distance: int = 1
    chain_length: int = 2

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signatures of the full text, ignoring case and punctuation.

        The first word is always an anchor and chains are truncated at the end of the text, so the
        set is empty only if the text is null or has no words.
        """
        return map_texts(text, self._of_texts, "array<long>")

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[words.codes]
        is_stop_word = pc.is_in(words.distinct, pa.array(self.anchors, pa.string()))
        is_content = ~is_stop_word.to_numpy(zero_copy_only=False)[words.codes]

        is_anchor = ~is_content
        is_anchor[words.bounds[words.bounds < len(hashes)]] = True
        positions = np.arange(len(hashes))
        gaps = positions - np.maximum.accumulate(positions * is_anchor)
        is_anchor |= (gaps > _MAX_ANCHOR_GAP) & (hashes % _FALLBACK_ANCHOR_RATE == 0)

        anchor_idx = np.flatnonzero(is_anchor)
        text_idx = words.owners()[anchor_idx]
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_offsets = lengths_to_offsets(is_content)
        end = content_offsets[words.bounds[text_idx + 1]]
        chains = hashes[anchor_idx]
        for step in range(1, self.chain_length + 1):
            idx = content_offsets[anchor_idx + 1] + step * self.distance - 1
            chains = (chains * _ODD_MULTIPLIER) ^ content_hashes[
                np.where(idx < end, idx, -1)
            ]

        signatures = (chains >> np.uint64(64 - SIGNATURE_BITS)).astype(np.int64)
        packed = np.sort(text_idx << SIGNATURE_BITS | signatures)
        packed = packed[np.diff(packed, prepend=-1) != 0]
        offsets = (packed >> SIGNATURE_BITS).searchsorted(np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), packed % 2**SIGNATURE_BITS
        )


def fingerprint_text(signatures: Column) -> Column:
    """Encode a signature set as a string with ten hex digits per signature."""
    digits = transform(
        signatures, lambda value: lpad(F.hex(value), SIGNATURE_BITS // 4, "0")
    )
    return lower(array_join(digits, ""))


def length_partition(signatures: Column, threshold: float) -> Column:
    """Return a set's length partition. Sets that meet ``threshold`` are at most one apart."""
    partition_width = -math.log(threshold) + _EPSILON
    return floor(log(greatest(F.size(signatures), lit(1))) / partition_width)


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or null if it is below ``threshold``.

    A length filter skips the intersection for pairs that cannot meet the threshold. Two empty sets
    have similarity 1.
    """
    min_size, max_size = (
        func(F.size(left), F.size(right)) for func in (least, greatest)
    )
    overlap = F.size(array_intersect(left, right))
    similarity = coalesce(try_divide(overlap, min_size + max_size - overlap), lit(1.0))
    if not threshold:
        return similarity
    is_candidate = min_size >= max_size * threshold - _EPSILON
    return when(is_candidate & (similarity >= threshold), similarity)


def compare_texts(
    rows: DataFrame,
    other_columns: dict[str, str],
    threshold: float = MIN_SIMILARITY,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with other text columns in the same row.

    Adds ``fingerprint`` and ``length_partition``. For each name and text column in
    ``other_columns``, also adds ``<name>_fingerprint``, ``near_<name>`` (the similarity) and
    ``matches_<name>`` (whether it meets ``threshold``). Existing columns with these names are
    replaced. Rows are processed independently, so duplicates are preserved and empty input returns
    no rows. Null text is treated as empty.
    """
    sets = [
        method.signatures(col(column)) for column in ("text", *other_columns.values())
    ]
    base = col("set_0")
    new_cols = {
        "fingerprint": fingerprint_text(base),
        "length_partition": length_partition(base, threshold),
    }
    for i, name in enumerate(other_columns, start=1):
        other = col(f"set_{i}")
        in_range = (
            F.abs(new_cols["length_partition"] - length_partition(other, threshold))
            <= 1
        )
        new_cols[f"{name}_fingerprint"] = fingerprint_text(other)
        new_cols[f"near_{name}"] = pruned_jaccard(base, other)
        new_cols[f"matches_{name}"] = (
            in_range & pruned_jaccard(base, other, threshold).isNotNull()
        )
    set_cols = (column.alias(f"set_{i}") for i, column in enumerate(sets))
    with_sets = rows.drop(*new_cols).select(struct("*").alias("row"), *set_cols)
    return with_sets.select(
        "row.*", *(column.alias(name) for name, column in new_cols.items())
    )


def near_duplicate_clusters(
    docs: DataFrame, threshold: float = MIN_SIMILARITY, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

    Clusters are connected components of similar texts. Signature sets are deduplicated, then
    bucketed so that two sets are compared only if they share one of their rarest signatures and
    lie in the same or adjacent length partitions. This blocking loses no similar pairs.

    Each set is first compared with one representative per bucket, which merges groups of near
    duplicates in linear time. Sets still in different clusters are then paired only if both have
    enough signatures left after the shared one (positional filtering), so texts that merely share
    a passage are never paired.

    Null texts and texts with no words form one cluster. ``class_id`` is null only if every id in
    the cluster is null. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    doc_sets = docs.select("doc_id", method.signatures(col("text")).alias("signatures"))
    doc_sets = materialize(
        doc_sets.withColumn("node", md5(to_json("signatures"))), "signatures"
    )
    sets = doc_sets.select("node", "signatures").dropDuplicates(["node"])
    members = materialize(_assign_prefix_buckets(sets, threshold), "cells")

    representatives = members.groupBy("cell").agg(F.min("node").alias("other"))
    edges = _verified(lookup(members, representatives, ["cell"]), sets, threshold)
    clustered = _with_cluster(members, edges)
    cross_edges = _verified(
        _cross_cluster_candidate_pairs(clustered, threshold), sets, threshold
    )

    clustered = _with_cluster(
        doc_sets.select("doc_id", "node"), edges.unionByName(cross_edges)
    )
    cluster_ids = clustered.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return lookup(clustered, cluster_ids, ["class"]).select("doc_id", "class_id")


def _assign_prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to a bucket per prefix signature, in its own length partition and the next.

    This is prefix filtering: with signatures sorted by ascending frequency, two similar sets must
    share a signature in their prefixes. Each row has the bucket key ``cell``, the set's ``size``,
    and ``rest``, the number of signatures from the bucket's signature onwards.
    """
    size = F.size("signatures")
    postings = sets.select(
        "node",
        size.alias("size"),
        length_partition(col("signatures"), threshold).alias("partition"),
        (size - ceil(size * threshold - _EPSILON) + 1).alias("prefix"),
        explode("signatures").alias("signature"),
    )
    frequency_window = Window.partitionBy("node").orderBy("count", "signature")
    return (
        lookup(postings, postings.groupBy("signature").count(), ["signature"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank <= prefix AND count > 1")
        .withColumn("partition", explode(array("partition", col("partition") + 1)))
        .withColumn("rest", col("size") - col("rank") + 1)
        .select("node", "size", "rest", struct("signature", "partition").alias("cell"))
    )


def _with_cluster(rows: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges, "node", "other")
    return lookup(rows, components, ["node"]).withColumn(
        "class", coalesce("component", "node")
    )


def _cross_cluster_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each bucket member with candidate sets of equal or smaller size from other clusters.

    In the bucket of their rarest shared signature, the overlap of two sets is at most the smaller
    ``rest``. This bound is applied per set, then per cluster, and only then per pair.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap >= (total_size - overlap) * threshold - _EPSILON

    size = col("size")
    other_size = col("other_size")
    is_candidate = (other_size <= size) & meets_threshold(
        least("rest", "other_rest"), size + other_size
    )
    others = members.selectExpr(
        "cell",
        "class AS other_class",
        "node AS other",
        "size AS other_size",
        "rest AS other_rest",
    ).filter(meets_threshold(col("other_rest"), 2 * other_size))
    cluster_bounds = others.groupBy("cell", "other_class").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    probes = (
        join_null_safe(members, cluster_bounds, ["cell"], "inner")
        .filter(is_candidate & (col("class") != col("other_class")))
        .drop("other_size", "other_rest")
    )
    return join_null_safe(probes, others, ["cell", "other_class"], "inner").filter(
        is_candidate
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pairs = pairs.filter("node != other").select("node", "other").distinct()
    other_sets = sets.selectExpr("node AS other", "signatures AS other_signatures")
    with_sets = lookup(lookup(pairs, sets, ["node"]), other_sets, ["other"])
    similarity = pruned_jaccard(col("signatures"), col("other_signatures"), threshold)
    return materialize(
        with_sets.filter(similarity.isNotNull()).select("node", "other"), "links"
    )
