"""Mix sources by target weight into shuffled, equally sized shards.

Each source gets a target word count. Its documents are reshuffled on every pass, and the resulting
stream is split into disjoint, equally sized blocks up to the target, giving the source an exact
block quota. A tree of hypergeometric draws distributes the quotas across shards, and each shard
shuffles its own documents. No step sorts the whole mix or collects a source into a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from mealdesk.llm.columns import array_length, document_key, text_or_empty, split_words
from mealdesk.llm.hypergeometric import assign_blocks_to_shards
from mealdesk.llm.offsets import hash_range_bucket, with_offsets
from mealdesk.llm.tables import read_corpus_table
from mealdesk.operators.joins import join_null_safe
from mealdesk.sources.workspace import materialize

# The sources table is ranked in a single task and broadcast, so its size is checked first.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a corpus mix.

    ``weights`` maps each source to its weight; unlisted sources get 0. A sequence is assigned
    round-robin to the sources, sorted by code point with nulls last. A total of ``budget`` times
    the corpus word count is allocated by weight. Each source is capped at ``max_passes`` times its
    own word count, and the excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_passes: float = 2
    block_words: int = 2**14
    blocks_per_shard: int = 64
    seed: int = 0


class CorpusMix:
    """A weighted mix of ``docs`` defined by ``config``. Document size is measured in words.

    Null text has size 0, and a null source or id is treated as a regular value. Rows are
    deduplicated on id, text and source. Sources with no words or zero weight contribute nothing,
    and empty input produces an empty mix. The result is deterministic and independent of input
    partitioning. Raises ValueError if there are more than ``MAX_SOURCES`` sources.
    """

    def __init__(self, docs: DataFrame, config: MixConfig = MixConfig()) -> None:
        self._docs, self._recipe = docs, config
        size = array_length(split_words(text_or_empty()))
        doc_sizes = docs.select(_key(), "source", size.alias("size")).distinct()
        self._sized = materialize(doc_sizes, "sizes")
        sources = self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        if (count := sources.count()) > MAX_SOURCES:
            raise ValueError(
                f"{count} sources are more than {MAX_SOURCES}; group them first"
            )
        self.targets = materialize(_with_targets(sources, config), "targets")

        (num_blocks,) = self.targets.agg(F.sum("blocks")).first()
        self.shards = -(-(num_blocks or 0) // config.blocks_per_shard)
        assignments = assign_blocks_to_shards(
            self.targets, self.shards, config.blocks_per_shard, config.seed
        )
        self._draws = self._blocks().join(assignments, ["source_no", "block"])

    def _with_source(self) -> DataFrame:
        return join_null_safe(self._sized, broadcast(self.targets), ["source"], "inner")

    def _blocks(self) -> DataFrame:
        """For each pass, assign every sampled document to the ``block`` containing its midpoint."""
        passes = sequence(lit(0), ceil(col("target") / col("source_size")) - 1)
        sort_hash = xxhash64(lit(self._recipe.seed), "pass", "key")
        doc_offsets = with_offsets(
            self._with_source()
            .filter("target > 0")
            .withColumn("pass", explode(passes)),
            ["source_no", "pass"],
            order=[sort_hash, "key"],
            stretch=hash_range_bucket(self._docs.sparkSession, sort_hash),
            weight=col("size"),
            name="words_before",
        )
        midpoint = expr("pass * source_size + words_before + size / 2")
        block = least(floor(midpoint / self._recipe.block_words), col("blocks") - 1)
        sampled = doc_offsets.filter(midpoint <= col("target"))
        return sampled.select("key", "pass", "source_no", block.alias("block"))

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, words ``taken``, and shards.

        A source's sampled word count is within half a document of its target.
        """
        doc_shards = self._draws.groupBy("key").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        return (
            self._with_source()
            .join(doc_shards, "key", "left")
            .select(
                col("key.id").alias("doc_id"),
                *("size", "source_size", "target"),
                (col("size") * F.size(shards)).alias("taken"),
                "source",
                shards.alias("shards"),
            )
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns, plus ``shard`` and ``position`` in the shard.

        Existing columns with those names are replaced. A row appears once per pass that samples
        it. If duplicates of a document differ in other columns, an arbitrary one is kept.
        """
        keyed_docs = self._docs.drop("shard", "position").select(
            _key(), struct("*").alias("row")
        )
        sort_hash = xxhash64(lit(self._recipe.seed), "shard", "key", "pass")
        shard_window = Window.partitionBy("shard").orderBy(sort_hash, "key", "pass")
        return (
            keyed_docs.dropDuplicates(["key"])
            .join(self._draws, "key")
            .select(
                "row", "shard", (row_number().over(shard_window) - 1).alias("position")
            )
            .select("row.*", "shard", "position")
        )


def _key() -> Column:
    return document_key("source").alias("key")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``source_no``, ``weight``, ``target`` and quota of ``blocks``.

    Uses water-filling: redistributing the excess converges to a level (words per unit of weight)
    shared by all uncapped sources. Sources reach their caps in order of cap / weight. Capping too
    few or too many underestimates the level, so the correct level is the maximum over that order.
    """
    name_window = Window.orderBy(asc_nulls_last("source"))
    weight = col("weight")
    cap = col("source_size") * float(config.max_passes)
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source_no")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0.0))

    remaining_words = F.sum("source_size").over(
        full_window
    ) * config.budget - sum_preceding(cap)
    remaining_weight = F.sum(weight).over(full_window) - sum_preceding(weight)
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return (
        sources.withColumn("source_no", row_number().over(name_window) - 1)
        .withColumn("weight", _source_weight(config.weights))
        .withColumn(
            "level", when(weight > 0, try_divide(remaining_words, remaining_weight))
        )
        .withColumn("target", least(cap, weight * level))
        .withColumn("blocks", ceil(col("target") / config.block_words))
        .drop("level")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    source = col("source")
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = MixConfig()
) -> DataFrame:
    """Mix all sources and return each document's sampled word count and shard assignments."""
    return CorpusMix(read_corpus_table(spark, data_dir, "documents"), config).usage()
