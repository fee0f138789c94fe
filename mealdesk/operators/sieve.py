"""Bloom filter for pruning rows that have no join match before any shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from mealdesk.functions.columns import all_present

# Caps the filter at 16 MB. Beyond about ten million keys, the false positive rate rises instead.
MAX_WORDS = 2**21

_KEYS_PER_WORD = 4

# The high bits of a key's hash select four of the 64 bits in its word.
_BIT_SHIFTS = [40, 46, 52, 58]


def build_bloom_filter(keys_df: DataFrame, null_safe: bool = False) -> Column:
    """Build a Bloom filter predicate that tests whether a row's key may be in ``keys_df``.

    Key columns must have the same names and types on both sides. There are no false negatives and
    about 1% false positives. The predicate is never null and is deterministic per key, so it can
    also split several tables consistently. Keys containing a null pass only if ``null_safe``.
    ``keys_df`` is counted eagerly to size the filter.
    """
    is_valid_key = lit(True) if null_safe else all_present(*keys_df.columns)
    keys_df = keys_df.filter(is_valid_key)
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)

    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(key_hash, lit(num_words))
    offsets = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), n.cast("int"))
        for n in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    zero_words = keys_df.sparkSession.range(num_words).selectExpr(
        "id AS place", "0L AS bits"
    )
    words = (
        zero_words.union(keys_df.select(word_index, mask))
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("place", "bits")))["bits"])
    )
    return is_valid_key & (
        get(words.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
    )
