"""Toxicity scoring on deobfuscated text.

Each text is first normalized (``deobfuscation``) using a character model trained on the whole
corpus. The normalized words are then scored with a lexicon (``lexicon``) learned from labelled
texts. There is no built-in word list, so the model works for any language that has labels.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    crc32,
    explode,
    lit,
    substring,
    when,
    xxhash64,
)

from mealdesk.llm.batches import Batches, map_batches, map_texts, split_batches
from mealdesk.llm.columns import text_or_empty
from mealdesk.llm.deobfuscation import deobfuscate_batch, train_character_model
from mealdesk.llm.lexicon import (
    MIN_TEXTS,
    STEM_LENGTHS,
    Lexicon,
    LexiconFit,
    longest_stems,
)
from mealdesk.llm.spot_signatures import SpotSigs
from mealdesk.llm.tables import read_corpus_table
from mealdesk.llm.words import tokenize_words
from mealdesk.sources.workspace import materialize

# Limits for fitting the lexicon: the number of labelled documents (sampled by id hash), the number
# of top-ranked candidate stems, and the total occurrences of those stems in toxic texts.
MAX_TRAINING_ROWS = 30_000
MAX_CANDIDATE_STEMS = 20_000
MAX_CANDIDATE_OCCURRENCES = 500_000

NUM_FOLDS = 5
THRESHOLD = 0.5

_SKETCH_SIZE = 8


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a character model for deobfuscation and a lexicon for scoring."""

    characters: Broadcast
    lexicon: Lexicon

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1), excluding the holdout set.

        Null labels and labels with no matching document are ignored. A document with conflicting
        labels is treated as toxic. Labelled texts are deduplicated. With no labels, every text
        scores 0.25.
        """
        characters = train_character_model(docs)
        sample = _sample_labelled_docs(docs, labels, max_training_rows)
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = (
            texts.join(broadcast(sample), "doc_id")
            .select("text", "is_toxic")
            .distinct()
        )
        return cls(
            characters, _fit_lexicon(materialize(examples, "examples"), characters)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            normalized = deobfuscate_batch(texts, self.characters.value)
            return pa.array(self.lexicon.score(tokenize_words(normalized)))

        return map_texts(text, score_texts, "double")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` labelled ids with the smallest hashes, each with ``is_toxic``."""
    labelled = (
        labels.filter(~is_held_out())
        .dropna(subset=["doc_id", "toxic"])
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("int") == 1).alias("is_toxic"))
        .transform(materialize, "labelled")
    )
    # Prefilter so that only about twice the sample size reaches the single top-k task.
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labelled.filter(
        hash_fraction * labelled.count() <= 2 * sample_size + 100
    )
    return candidates.orderBy(hash_fraction, "doc_id").limit(sample_size)


def _fit_lexicon(examples: DataFrame, characters: Broadcast) -> Lexicon:
    word_counts = map_batches(
        _drop_near_duplicate_examples(examples.withColumn("example", xxhash64("text"))),
        partial(_count_normalized_words, characters=characters),
        "example long, word string, count long",
    )
    word_counts = materialize(word_counts, "words")

    is_toxic = col("example").isNotNull()
    stems = array_distinct(array(*(substring("word", 1, n) for n in STEM_LENGTHS)))
    candidates = (
        word_counts.groupBy("word")
        .agg(
            count_if(is_toxic).alias("toxic"),
            F.sum(when(is_toxic, 0).otherwise(col("count"))).alias("clean"),
        )
        .select(explode(stems).alias("stem"), "toxic", "clean")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((col("toxic") >= MIN_TEXTS) & (col("toxic") > col("clean")))
        .orderBy(col("clean") - col("toxic"), "stem")
        .take(MAX_CANDIDATE_STEMS)
    )
    totals = accumulate(row.toxic for row in candidates)
    clean_counts = {
        c.stem: c.clean
        for c, n in zip(candidates, totals)
        if n <= MAX_CANDIDATE_OCCURRENCES
    }
    selected_stems = examples.sparkSession.createDataFrame(
        pa.table({"stem": pa.array(clean_counts, pa.string())})
    )
    occurrences = (
        word_counts.filter(is_toxic)
        .withColumn("stem", explode(stems))
        .join(broadcast(selected_stems), "stem", "left_semi")
        .groupBy("example", "word")
        .agg(F.max("count"))
    )
    n_toxic_texts = word_counts.agg(count_distinct("example")).first()[0]
    n_clean_texts = examples.filter("NOT is_toxic").count()
    return LexiconFit(
        occurrences.collect(), clean_counts, n_toxic_texts, n_clean_texts
    ).lexicon()


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate toxic examples, which would make all of their rare words look toxic.

    An example is dropped if at least half of the signatures in its bottom-k sketch also occur in
    the sketches of examples with a smaller ``example`` hash.
    """
    sketch = F.slice(SpotSigs().signatures(col("text")), 1, _SKETCH_SIZE)
    is_shared = col("example") > F.min("example").over(Window.partitionBy("signature"))
    duplicates = (
        examples.filter("is_toxic")
        .select("example", explode(sketch).alias("signature"))
        .select("example", is_shared.cast("int").alias("shared"))
        .groupBy("example")
        .agg(avg("shared").alias("shared"))
        .filter("shared >= 0.5")
    )
    return examples.join(broadcast(duplicates), "example", "left_anti")


def _count_normalized_words(batches: Batches, characters: Broadcast) -> Batches:
    """Count normalized words per toxic ``example``, pooling clean texts under a null ``example``."""
    for batch in split_batches(batches):
        normalized = deobfuscate_batch(batch["text"], characters.value)
        is_toxic = batch["is_toxic"]
        names = ["example", "word", "count"]

        toxic = tokenize_words(normalized.filter(is_toxic))
        text_idx, codes, counts = toxic.frequencies()
        ids = batch["example"].filter(is_toxic).take(text_idx)
        yield pa.record_batch(
            [ids, longest_stems(toxic.distinct).take(codes), counts], names
        )

        clean = tokenize_words(normalized.filter(pc.invert(is_toxic)))
        null_ids = pa.nulls(len(clean.distinct), pa.int64())
        yield pa.record_batch(
            [null_ids, longest_stems(clean.distinct), clean.occurrences()], names
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if toxic) for each row.

    The score depends only on the text. Duplicate rows and rows with a null id are scored like any
    other. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score(col("text")) < THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return score_toxicity(docs, ToxicityModel.train(docs, labels))
