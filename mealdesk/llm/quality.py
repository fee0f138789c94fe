"""Rule-based quality filtering that scans the texts once and reuses the results across policies.

The quality table stores each document's metrics and a bitmask of the rules it fails. A policy is a
versioned mask over those bits. Applying a policy, comparing policies and ablating rules then need
only bitwise operations on a table with a few numbers per document.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    inline,
    lit,
    raise_error,
    shiftleft,
    struct,
    when,
)

from mealdesk.llm.tables import read_corpus_table
from mealdesk.llm.text_measures import compute_text_metrics
from mealdesk.sources.workspace import materialize


class QualityRule(NamedTuple):
    """A rule that sets ``bit`` when a document's metrics match the SQL predicate ``fails``."""

    bit: int
    fails: str


# Persisted quality tables depend on these bits. Give a changed rule a new bit; never reuse one.
RULES: Mapping[str, QualityRule] = {
    "too_short": QualityRule(0, "n_words < 20"),
    "repeated_passages": QualityRule(1, "100 * n_repeat_words > 30 * n_words"),
    "symbols": QualityRule(2, "100 * n_symbols > 20 * n_words"),
    "repeated_lines": QualityRule(3, "100 * n_dup_lines > 50 * n_lines"),
    "odd_word_length": QualityRule(
        4, "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"
    ),
    "capitals": QualityRule(5, "100 * n_capitals > 50 * (word_chars - n_non_letters)"),
    "few_letters": QualityRule(6, "100 * n_non_letters > 40 * word_chars"),
    "stutter": QualityRule(7, "100 * n_stutters > 25 * n_words"),
    "short": QualityRule(8, "n_words < 50"),
    "some_repeated_lines": QualityRule(9, "100 * n_dup_lines > 30 * n_lines"),
}


@dataclass(frozen=True)
class QualityPolicy:
    """A named, versioned set of rules. A document is kept if it passes all of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def label(self) -> str:
        """The policy identifier used in results."""
        return f"{self.name}-v{self.version}"

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << RULES[name].bit for name in self.rules})

    def failures(self) -> Column:
        """Return a row's failed bits for this policy. Errors if any of its rules wasn't evaluated."""
        is_covered = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        error = raise_error(
            f"The ledger lacks rules of {self.label}; evaluate it again"
        )
        return when(is_covered, col("failed_bits").bitwiseAND(self.mask)).otherwise(
            error
        )

    def keeps(self) -> Column:
        """Return whether a quality table row passes this policy."""
        return self.failures() == 0


BASE = QualityPolicy("prose", 1, ("too_short", "repeated_passages"))
STANDARD = QualityPolicy(
    "prose",
    2,
    BASE.rules
    + (
        "symbols",
        "repeated_lines",
        "odd_word_length",
        "capitals",
        "few_letters",
        "stutter",
    ),
)
STRICT = QualityPolicy(
    "strict-prose", 1, STANDARD.rules + ("short", "some_repeated_lines")
)


def evaluate_rules(
    metrics_df: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Set ``failed_bits`` and ``evaluated_bits``. Can refresh a quality table without the texts."""
    bits = (
        shiftleft(expr(rule.fails).cast("long"), rule.bit) for rule in rules.values()
    )
    return metrics_df.withColumns(
        {
            "failed_bits": reduce(
                lambda acc, x: acc.bitwiseOR(x), bits, lit(0).cast("long")
            ),
            "evaluated_bits": lit(sum(1 << rule.bit for rule in rules.values())).cast(
                "long"
            ),
        }
    )


def build_quality_table(docs: DataFrame, output_path: str | None = None) -> DataFrame:
    """Compute text metrics, evaluate every rule once, and persist and return the quality table.

    The table has one row per input row, including duplicates and rows with a null id. Null or
    empty text has no words and fails only the length rules. Other columns are ignored.
    """
    quality_df = evaluate_rules(compute_text_metrics(docs))
    if output_path is None:
        return materialize(quality_df, "ledger")
    quality_df.write.parquet(output_path)
    return docs.sparkSession.read.parquet(output_path)


def apply_policy(quality_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` label and ``failed_rules`` for each document."""
    failures = policy.failures()
    failed_rules = (
        when(getbit(failures, lit(RULES[n].bit)) == 1, n) for n in policy.rules
    )
    return quality_df.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.label),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def _group_by_failed_bits(quality_df: DataFrame) -> DataFrame:
    """Aggregate document and word counts for each distinct combination of bits."""
    return quality_df.groupBy("failed_bits", "evaluated_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def ablate_rules(quality_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Measure the impact of each rule in a policy. Empty input produces no rows.

    For each ``rule``, returns the number of documents ``failing`` it, the ``documents_regained``
    and ``words_regained`` by removing it, and the policy's other bits that are set on all failing
    documents (``always_with``: nonzero means the rule is redundant) or on any (``ever_with``).
    """
    rule_structs = (
        struct(
            lit(name).alias("rule"),
            lit(1 << RULES[name].bit).cast("long").alias("mask"),
        )
        for name in policy.rules
    )
    failures, mask = policy.failures(), col("mask")
    fails_rule = failures.bitwiseAND(mask) != 0
    other_failures = when(fails_rule, failures.bitwiseXOR(mask))

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    return (
        _group_by_failed_bits(quality_df)
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("failing"),
            sum_if("documents", failures == mask).alias("documents_regained"),
            sum_if("words", failures == mask).alias("words_regained"),
            bit_and(other_failures).alias("always_with"),
            bit_or(other_failures).alias("ever_with"),
        )
    )


def compare_policies(
    quality_df: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` by old (``was_kept``) and new (``is_kept``) policy outcome."""
    return (
        _group_by_failed_bits(quality_df)
        .groupBy(old.keeps().alias("was_kept"), new.keeps().alias("is_kept"))
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def document_quality(
    spark: SparkSession, data_dir: str, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Return each document's metrics, its failed rules, and whether it passes ``policy``."""
    quality_df = build_quality_table(read_corpus_table(spark, data_dir, "documents"))
    result_df = apply_policy(quality_df, policy).withColumn(
        "base_failed", ~BASE.keeps()
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return result_df.select(*leading_cols, *result_df.drop(*leading_cols).columns)
