"""Link 64-bit fingerprints within a small Hamming distance using the anchor-points algorithm.

Anchors are the codewords of a covering code, so every value has a home anchor within the covering
radius. Any value within t bits of it is within radius + t of that anchor. Replicating each value to
all anchors within radius + t therefore co-locates every close pair at a home anchor (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", ICDT 2014).

Covering all 64 bits would take thousands of replicas per value. However, fingerprints within 4 bits
differ by at most 2 in their low halves or at most 1 in their high halves, so each half is covered
separately by the perfect 31-bit Hamming code (2^26 anchors, radius 1). A pair would be found at both
of its home anchors, so only the larger one is used. The average replication factor is then 87.
"""

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from mealdesk.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    positions_in_runs,
    run_indices,
    slices_by_weight,
)
from mealdesk.operators.joins import lookup
from mealdesk.session import get_shuffle_partitions
from mealdesk.sources.workspace import materialize

CODE_BITS = 31
COVERING_RADIUS = 1

# Limits the broadcast table of flip masks to 73,000 rows.
MAX_DISTANCE = 7

# Skewed anchors are split into comparison tiles with about this many fingerprints per side.
TILE_SIZE = 512

_COMPARISONS_PER_BATCH = 2**20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct values of the long column ``fingerprint``.

    The connected components match those of the graph of all pairs within ``max_distance`` bits.
    Each task returns only a spanning forest of its matches, not every close pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    assignments = assign_anchors(fingerprints, max_distance)
    home_anchors = (
        assignments.filter("is_home").select("anchor").distinct().hint("shuffle_hash")
    )
    candidates = materialize(
        lookup(assignments, home_anchors, ["anchor"], "left_semi"), "visits"
    )
    return map_batches(
        _build_tiles(candidates, tile_size),
        lambda tiles: _link_tiles(tiles, max_distance),
        "one long, other long",
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned ``anchor``, with an ``is_home`` flag."""
    spark = fingerprints.sparkSession
    halves = (
        shiftright("fingerprint", shift).bitwiseAND(2**CODE_BITS - 1)
        for shift in (0, 32)
    )
    word = F.col("word")
    anchor = word.bitwiseXOR(F.col("step"))
    home_anchor = word.bitwiseXOR(F.col("step_home"))
    # Repartition across all tasks before the rows fan out. Use a hash, because after a distinct
    # Spark would skip a shuffle on the plain column and then coalesce the small partitions.
    return (
        fingerprints.repartition(get_shuffle_partitions(spark), xxhash64("fingerprint"))
        .select("fingerprint", posexplode(array(*halves)).alias("half", "word"))
        .withColumn("syndrome", _syndrome(word))
        .join(broadcast(_build_flip_masks(spark, max_distance)), ["half", "syndrome"])
        .filter(anchor >= home_anchor)
        .select(
            (anchor * 2 + F.col("half")).alias("anchor"),
            "fingerprint",
            (anchor == home_anchor).alias("is_home"),
        )
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of a word's set bits. Anchors have syndrome 0."""

    def parity(bit: int) -> Column:
        mask = sum(1 << pos - 1 for pos in range(1, CODE_BITS + 1) if pos >> bit & 1)
        return shiftleft(bit_count(word.bitwiseAND(mask)) % 2, bit)

    return sum(map(parity, range(CODE_BITS.bit_length())))


def _build_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks that map a word to each anchor in range, keyed by half and syndrome."""
    rows = []
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        for num_flips in (
            range(COVERING_RADIUS + threshold + 1) if threshold >= 0 else ()
        ):
            for positions in combinations(range(1, CODE_BITS + 1), num_flips):
                syndrome = reduce(xor, positions, 0)
                mask = sum(1 << pos - 1 for pos in positions)
                rows.append((half, syndrome, mask, 1 << syndrome >> 1))
    names = ["half", "syndrome", "step", "step_home"]
    return spark.createDataFrame(pa.table(list(zip(*rows)), names))


def _build_tiles(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Split each anchor's candidate pairs into tiles, with every pair in exactly one tile.

    A tile pairs a subset of the anchor's home fingerprints (``residents``) with a subset of all
    fingerprints assigned to it (``visitors``).
    """
    grid_sizes = (
        assignments.groupBy("anchor")
        .agg(
            ceil(count_if("is_home") / tile_size).alias("rows"),
            ceil(count("*") / tile_size).alias("columns"),
            count("*").alias("visits"),
        )
        .filter("visits > 1")
    )

    def bucket(count_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), F.col(count_col))

    def all_buckets(count_col: str) -> Column:
        return sequence(lit(0), F.col(count_col) - 1)

    def make_tile(row: Column, col: Column, is_home_side: bool) -> Column:
        return struct(
            row.alias("row"), col.alias("column"), lit(is_home_side).alias("resides")
        )

    probe_tiles = transform(
        all_buckets("rows"), lambda row: make_tile(row, bucket("columns"), False)
    )
    home_tiles = transform(
        all_buckets("columns"), lambda col: make_tile(bucket("rows"), col, True)
    )
    tiles = when(F.col("is_home"), concat(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    fingerprint = F.col("fingerprint")
    is_home_side = F.col("resides")
    return (
        lookup(assignments, grid_sizes, ["anchor"], "inner")
        .select("anchor", "fingerprint", inline(tiles))
        .groupBy("anchor", "row", "column")
        .agg(
            collect_list(when(is_home_side, fingerprint)).alias("residents"),
            collect_list(when(~is_home_side, fingerprint)).alias("visitors"),
        )
        .select("residents", "visitors")
    )


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    def sizes(lists: pa.Array) -> np.ndarray:
        return lists.value_lengths().to_numpy().astype(np.int64)

    for batch in batches:
        comparisons = sizes(batch["residents"]) * sizes(batch["visitors"])
        for chunk in slices_by_weight(comparisons, _COMPARISONS_PER_BATCH):
            home_side = batch["residents"][chunk]
            probe_side = batch["visitors"][chunk]
            tile = run_indices(sizes(home_side))
            starts = lengths_to_offsets(sizes(probe_side))[tile]
            counts = sizes(probe_side)[tile]
            src = home_side.flatten().to_numpy().repeat(counts)
            dst = probe_side.flatten().to_numpy()[
                starts.repeat(counts) + positions_in_runs(counts)
            ]
            is_close = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            edges = _spanning_forest(src[is_close], dst[is_close])
            yield pa.record_batch(edges, ["one", "other"])


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique([src, dst], return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = nodes != nodes[roots]
    return [nodes[has_parent], nodes[roots[has_parent]]]
