"""The counts that quality rules judge a text by, with built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mealdesk.llm.columns import WORD, bind, array_length, text_or_empty, split_words

# A passage counts as repeated if this many words in a row occur twice in the text.
REPEAT_WINDOW = 8


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` with these counts over its whole text, all 0 for a null one:

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``: the characters ``#*$%&|<>``;
    - ``n_capitals`` and ``n_non_letters`` among the characters of words;
    - ``n_lines`` that have a word, and ``n_dup_lines`` of them that equal an earlier line;
    - ``n_repeat_words``: words in a repeated passage, its first occurrence included;
    - ``n_stutters``: words that equal the word before them.
    """

    def matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern)).cast("long")

    split = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        split_words(col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # All other counts of characters need only the few that are left.
        regexp_replace("text", r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    hashed = split.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    return hashed.select(
        "doc_id",
        array_length(col("words")).alias("n_words"),
        length(array_join("words", "")).cast("long").alias("word_chars"),
        matches("unusual", r"[#*$%&|<>]").alias("n_symbols"),
        (array_length(col("lines")) - size(array_distinct("lines"))).alias(
            "n_dup_lines"
        ),
        bind(col("hashes"), _count_repeated_words).cast("long").alias("n_repeat_words"),
        array_length(col("lines")).alias("n_lines"),
        matches("unusual", r"\p{Lu}").alias("n_capitals"),
        matches("unusual", r"[^\p{L}\p{M}]").alias("n_non_letters"),
        bind(col("hashes"), _count_consecutive_repeats).alias("n_stutters"),
    )


def _count_consecutive_repeats(words: Column) -> Column:
    return array_length(
        F.filter(words, lambda word, place: word == get(words, place - 1))
    )


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared by a 64-bit hash, and sorted only if some two are equal."""

    def covered(windows: Column) -> Column:
        placed = transform(
            windows, lambda own, at: struct(own.alias("hash"), at.alias("at"))
        )
        starts = bind(sort_array(placed), _duplicate_window_starts)
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(bind(starts, _count_covered_words))

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, bind(windows, covered)).otherwise(0)


def _duplicate_window_starts(by_hash: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        return window["hash"].isin(
            *(get(by_hash, place + step)["hash"] for step in (-1, 1))
        )

    return sort_array(F.filter(by_hash, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    def new_words(start: Column, place: Column) -> Column:
        return least(start - get(starts, place - 1), lit(REPEAT_WINDOW))

    return aggregate(transform(starts, new_words), lit(0), lambda a, b: a + b)
