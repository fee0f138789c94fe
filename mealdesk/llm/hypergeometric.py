"""Assign blocks from multiple sources to shards by recursive hypergeometric sampling.

If all blocks were shuffled and split in two, the per-source block counts in the first part would
follow the multivariate hypergeometric distribution. Sampling those counts, then recursing into each
part, gives every shard the source mix that a global shuffle would, while keeping each source's
total exact. Samples depend only on the seed and the tree node, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from mealdesk.llm.columns import bind
from mealdesk.session import get_shuffle_partitions

# Number of tree levels expanded within one task before repartitioning.
_LEVELS_PER_STAGE = 5


def draw_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``total`` items occur in ``draws`` without replacement.

    Uses the Gumbel-max trick on the outcomes' log-probabilities. Outcomes more than 5 * sqrt(n)
    from the mean are skipped: by Hoeffding's bound their probability is below 1e-21.
    """
    mean = draws * (successes / greatest(total, lit(1)))
    max_deviation = 5 * sqrt(least(successes, draws))
    lower = greatest(lit(0), draws + successes - total, floor(mean - max_deviation))
    upper = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def gumbel_noise(outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        return -log(-log(uniform))

    def update_state(acc: Column, outcome: Column) -> Column:
        pmf_ratio = (successes - outcome + 1) / outcome
        pmf_ratio *= (draws - outcome + 1) / (total - successes - draws + outcome)
        log_weight = acc["log_weight"] + log(pmf_ratio)
        candidate = make_state(log_weight, log_weight + gumbel_noise(outcome), outcome)
        return candidate.withField("best", greatest(candidate["best"], acc["best"]))

    outcomes = when(upper > lower, sequence(lower + 1, upper)).otherwise(array())
    result = aggregate(
        outcomes, make_state(lit(0.0), gumbel_noise(lower), lower), update_state
    )
    return result["best"]["outcome"]


def draw_multivariate(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample ``draws`` items without replacement and return the number taken from each category.

    ``counts`` holds the size of each category.
    """

    def make_state(total: Column, remaining: Column, samples: Column) -> Column:
        return struct(
            total.alias("total"), remaining.alias("wanted"), samples.alias("taken")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        total = acc["total"]
        remaining = acc["wanted"]
        samples = acc["taken"]
        return bind(
            draw_hypergeometric(count, total, remaining, xxhash64(seed, size(samples))),
            lambda n: make_state(
                total - count, remaining - n, concat(samples, array(n))
            ),
        )

    total = aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)
    initial_state = make_state(total, draws.cast("long"), array().cast("array<long>"))
    return aggregate(counts, initial_state, sample_category)["taken"]


def assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each ``source_no`` to a ``shard``; all but the last shard are full.

    ``quotas`` holds the number of ``blocks`` per source and must be small enough to collect into
    one array. Each tree node covers a range of shards and a range of each source's blocks, so no
    block is assigned twice.
    """
    full_range = struct("source_no", lit(0).cast("long").alias("first"), "blocks")
    nodes = quotas.filter("blocks > 0").agg(
        lit(0).cast("long").alias("shard"),
        lit(num_shards).cast("long").alias("shards"),
        sort_array(collect_list(full_range)).alias("ranges"),
    )
    for level in range(max(num_shards - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )
        nodes = _split_nodes(nodes, blocks_per_shard, seed)
    blocks = sequence("first", col("first") + col("blocks") - 1)
    ranges = nodes.select("shard", inline("ranges"))
    return ranges.select("source_no", explode(blocks).alias("block"), "shard")


def _split_nodes(nodes: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Split each node in two. A single-shard node has an empty left child, so it is unchanged."""
    shard = col("shard")
    num_shards = col("shards")
    half = shiftright("shards", 1)
    node_seed = xxhash64(lit(seed), shard, num_shards)
    left_counts = draw_multivariate(
        col("ranges.blocks"), half * blocks_per_shard, node_seed
    )

    def head(span: Column, count: Column) -> Column:
        return span.withField("blocks", count)

    def tail(span: Column, count: Column) -> Column:
        return head(span, span["blocks"] - count).withField(
            "first", span["first"] + count
        )

    def make_children(counts: Column) -> Column:
        def make_node(first_shard: Column, shard_count: Column, slice_func) -> Column:
            ranges = F.filter(
                zip_with("ranges", counts, slice_func), lambda span: span["blocks"] > 0
            )
            return struct(
                first_shard.alias("shard"),
                shard_count.alias("shards"),
                ranges.alias("ranges"),
            )

        return array(
            make_node(shard, half, head),
            make_node(shard + half, num_shards - half, tail),
        )

    return nodes.select(inline(bind(left_counts, make_children))).filter("shards > 0")
