"""Frequent sequential pattern mining over each order's chatbot steps, with gaps allowed.

Patterns are mined level by level with Apriori pruning: a candidate is counted only if removing any
one node leaves a frequent pattern. To count support, each candidate is split into a prefix and a
suffix of at most two nodes each. An order supports it if and only if the earliest end of the prefix
precedes the latest start of the suffix. Each order is therefore evaluated independently, and only
the counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    size,
    sort_array,
    struct,
)

from mealdesk.functions.columns import all_present
from mealdesk.operators.intervals import span_aggregates
from mealdesk.operators.joins import lookup, union_all
from mealdesk.session import add_package_to_worker_path
from mealdesk.sources.tables import read_table
from mealdesk.sources.workspace import materialize

Pattern = tuple[str, ...]

MAX_LENGTH = 4

# Each level's candidates are broadcast. Exceeding this limit raises an error.
MAX_CANDIDATES = 1_000_000

# Maximum number of suffix start times a task holds in memory at once.
_MAX_CELLS = 2**23


def _build_step_sequences(steps: DataFrame, node_spans: DataFrame) -> DataFrame:
    """Collect each order's ``steps`` chronologically, compacted without affecting pattern support.

    Any order that supports a, b, c, d matches on its first a, the first b after that, its last d
    and the last c before that. Each timeline is therefore split at every node's first and last
    timestamp, and only each node's first and last step are kept per segment. This bounds the
    sequence length by a function of the number of nodes alone.
    """
    endpoints = array_distinct(array("started_at", "ended_at"))
    boundaries = node_spans.groupBy("tab_id").agg(
        flatten(collect_list(endpoints)).alias("cuts")
    )
    ts = col("created_at")
    segment_keys = [
        array_contains("cuts", ts),
        size(F.filter("cuts", lambda x: x < ts)),
    ]
    return (
        lookup(steps.distinct(), boundaries, ["tab_id"])
        .groupBy("tab_id", "node", *segment_keys)
        .agg(*span_aggregates("created_at", "created_at"))
        .select("tab_id", "node", explode(endpoints).alias("at"))
        .groupBy("tab_id")
        .agg(sort_array(collect_list(struct("at", "node"))).alias("steps"))
        .select("steps")
    )


class _Timelines:
    """Step sequences for a batch of orders, indexed for vectorized search.

    Timestamps are mapped to positions that increase across all orders, so a search that overruns
    its own order returns a position that fails the prefix/suffix comparison.
    """

    def __init__(self, orders: pa.ListArray) -> None:
        timestamps, self._nodes = orders.flatten().flatten()
        offsets = orders.offsets.to_numpy() - orders.offsets[0].as_py()
        is_new_timestamp = np.diff(timestamps.cast("int64"), prepend=0) != 0
        is_new_timestamp[offsets[:-1]] = True
        self._moment = is_new_timestamp.cumsum(dtype=np.int32)
        self._firsts, self.lasts = (
            self._moment[offsets[:-1]],
            self._moment[offsets[1:] - 1],
        )
        self._found: dict[str, np.ndarray] = {}

    def earliest_end(self, prefix: Pattern) -> np.ndarray:
        cursors = self._firsts - 1
        for positions in map(self._moments_of, prefix):
            cursors = positions.take(
                positions.searchsorted(cursors, "right"), mode="clip"
            )
        return cursors

    def latest_start(self, suffix: Pattern) -> np.ndarray:
        cursors = self.lasts + 1
        for positions in map(self._moments_of, reversed(suffix)):
            cursors = positions.take(positions.searchsorted(cursors) - 1, mode="clip")
        return cursors

    def _moments_of(self, node: str) -> np.ndarray:
        if node not in self._found:
            positions = self._moment[np.asarray(pc.equal(self._nodes, node))]
            self._found[node] = np.r_[0, positions, self._moment[-1] + 1].astype(
                np.int32
            )
        return self._found[node]


def _count_partition_support(
    batches: Iterable[pa.RecordBatch], candidates: Sequence[Pattern]
) -> np.ndarray:
    suffixes: dict[Pattern, int] = {}
    by_prefix = defaultdict(list)
    for i, pattern in enumerate(candidates):
        mid = (len(pattern) + 1) // 2
        by_prefix[pattern[:mid]].append(
            (i, suffixes.setdefault(pattern[mid:], len(suffixes)))
        )
    ids_by_prefix = {
        prefix: np.array(id_pairs).T for prefix, id_pairs in by_prefix.items()
    }

    counts = np.zeros(len(candidates), np.int64)
    chunk_rows = max(1, _MAX_CELLS // max(1, len(suffixes)))
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            timelines = _Timelines(batch["steps"].slice(start, chunk_rows))
            suffix_starts = np.array(
                [timelines.latest_start(suffix) for suffix in suffixes]
            )
            for prefix, (candidate_ids, suffix_ids) in ids_by_prefix.items():
                prefix_ends = timelines.earliest_end(prefix)
                eligible = np.flatnonzero(prefix_ends < timelines.lasts)
                matches = (
                    suffix_starts[np.ix_(suffix_ids, eligible)] > prefix_ends[eligible]
                )
                counts[candidate_ids] += matches.sum(axis=1)
    return counts


def _count_support(sequences: DataFrame, candidates: Sequence[Pattern]) -> DataFrame:
    """Return the ``order_count`` for each candidate ``pattern`` with nonzero support."""
    add_package_to_worker_path(sequences.sparkSession)
    candidates_bc = sequences.sparkSession.sparkContext.broadcast(candidates)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _count_partition_support(batches, candidates_bc.value)
        matched_ids = np.flatnonzero(counts)
        patterns = pa.array(
            [candidates_bc.value[i] for i in matched_ids], pa.list_(pa.string())
        )
        yield pa.record_batch({"pattern": patterns, "orders": counts[matched_ids]})

    partial_counts = sequences.mapInArrow(
        count_partition, "pattern array<string>, orders bigint"
    )
    return partial_counts.groupBy("pattern").agg(F.sum("orders").alias("order_count"))


def _generate_candidates(frequent: Collection[Pattern]) -> Iterator[Pattern]:
    """Yield the patterns of length k + 1 whose subsequences of length k are all frequent."""
    nodes_by_prefix = defaultdict(list)
    for pattern in frequent:
        nodes_by_prefix[pattern[:-1]].append(pattern[-1])
    for pattern in frequent:
        for node in nodes_by_prefix[pattern[1:]]:
            if all(
                subseq in frequent
                for subseq in combinations((*pattern, node), len(pattern))
            ):
                yield (*pattern, node)


def _check_candidate_limit(patterns: Iterable[Pattern]) -> list[Pattern]:
    candidates = list(islice(patterns, MAX_CANDIDATES + 1))
    if len(candidates) > MAX_CANDIDATES:
        raise ValueError(
            f"More than {MAX_CANDIDATES} candidate patterns; raise the least support"
        )
    return candidates


def frequent_bot_sequences(
    spark: SparkSession, data_dir: str, min_support_pct: int = 2
) -> DataFrame:
    """Find patterns of two to four nodes present in at least ``min_support_pct`` percent of orders.

    A pattern's steps must have strictly increasing timestamps.
    """
    columns = ["tab_id", "created_at", "node"]
    steps = (
        read_table(spark, data_dir, "bot_events")
        .select(*columns)
        .filter(all_present(*columns))
    )
    node_spans = steps.groupBy("tab_id", "node").agg(
        *span_aggregates("created_at", "created_at")
    )
    node_spans = materialize(node_spans, "node_spans")
    total_orders = node_spans.select("tab_id").distinct().count()
    is_frequent = col("order_count") * 100 >= total_orders * min_support_pct

    def collect_patterns(df: DataFrame) -> set[Pattern]:
        return set(
            _check_candidate_limit(
                tuple(row.pattern) for row in df.take(MAX_CANDIDATES + 1)
            )
        )

    by_node = node_spans.groupBy(array("node").alias("pattern"))
    frequent = collect_patterns(
        by_node.agg(count("*").alias("order_count")).filter(is_frequent)
    )
    node_filter = col("node").isin([node for (node,) in frequent])
    sequences = materialize(
        _build_step_sequences(
            steps.filter(node_filter), node_spans.filter(node_filter)
        ),
        "steps",
    )

    levels = []
    for _ in range(MAX_LENGTH - 1):
        frequent = collect_patterns(levels[-1]) if levels else frequent
        counts = _count_support(
            sequences, _check_candidate_limit(_generate_candidates(frequent))
        )
        levels.append(materialize(counts.filter(is_frequent), "patterns"))
    return union_all(levels).select(
        *(get("pattern", i).alias(f"node_{i + 1}") for i in range(MAX_LENGTH)),
        "order_count",
        (col("order_count") / total_orders).alias("support"),
    )
