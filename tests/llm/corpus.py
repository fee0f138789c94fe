"""Small test corpora that cover edge cases. All content is synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.rows import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row key page lines places fingerprint group size length offset sequence_id ids piece score "
    "shard position target words content n_words n_lines n_tokens kept place record capture doc"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tTHREE",
    "\n\nIt's they'll 'quoted' don't!'s  \n  x y  z\x85\x1c\x00 end ",
    "a  <|endoftext|>  b<|startoftext|><|endoftext|>\n<|endof",
    "école İstanbul. ΟΔΟΣ ǅ ﬁn Å ²³ ½ ٣٤ 12345,678",
    "食べ物 がおいしい。🙁👩‍👩‍👧 हिन्दी में 𝔘𝔫𝔦 \U0001e4d0a￿",
    "#*$%&|<> ... !!! ???",
]


def make_prose(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate text that mixes random pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo".split()

    def make_word(index: int) -> str:
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.25
            else pseudo_word
        )
        return word + (".\n" if (index + 1) % line_words == 0 else " ")

    return "".join(map(make_word, range(num_words))).strip()


def make_near_duplicate(text: str, seed: int, changes: int = 1) -> str:
    """Return a near-duplicate of ``text`` with ``changes`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build a corpus with exact and near duplicates, edge-case texts and a very long text.

    Also includes duplicate rows and null IDs.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(seed, 5 + 9 * seed) for seed in range(40)),
        make_prose(99, 30_000),
    ]
    texts += [make_prose(30, 275)] * 5 + [
        make_near_duplicate(make_prose(50, 900), seed) for seed in range(8)
    ]
    sources = ["hot", "hot", "b", "É", "Z", None]
    rows = [
        (3 * n - 20, text, sources[n % len(sources)]) for n, text in enumerate(texts)
    ]
    return rows + [
        rows[20],
        rows[20],
        rows[0],
        (None, make_prose(77, 40), "b"),
        (None, None, None),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    schema = StructType.fromDDL(ddl)
    df = frame(spark, (dict(zip(schema.names, row)) for row in rows), schema)
    extras = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return df.withColumns(extras)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def reference_components(ids: list, is_linked) -> list:
    """Return the smallest non-null ID in each index's connected component, by brute force."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [
        min((ids[k] for k in comp if ids[k] is not None), default=None)
        for comp in components
    ]


def to_sorted_tuples(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)
