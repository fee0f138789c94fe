"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# Words are delimited by the six ASCII whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD), 0)


def array_length(items: Column) -> Column:
    """Return the length of an array as a long."""
    return size(items).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a lambda would otherwise be re-evaluated per array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def document_key(*extra_cols: str) -> Column:
    """Build a composite document key from the id, a hash of the text, and any ``extra_cols``.

    The key is never null, so rows with a null id join normally, and rows that share an id get
    different keys unless they are duplicates. Its fields are nullable to match the stored schema;
    otherwise a join with stored keys would add a cast and reshuffle the texts.
    """
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return struct(col("doc_id").alias("id"), text_hash.alias("content"), *extra_cols)
