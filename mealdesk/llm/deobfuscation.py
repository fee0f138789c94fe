"""Restore obfuscated words using a noisy channel model.

The channel replaces letters with homoglyphs (``w0rd``), inserts separators (``w o r d``) and
repeats letters (``wooord``). Each span that matches one of these patterns is expanded into a lattice
of candidate decodings, and Viterbi decoding picks the most likely one under a character language
model trained on the corpus. The unchanged span is always a candidate. All other text is left as is,
including words with a single doubled letter and words split by spaces into multi-letter parts.
"""

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealdesk.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    map_texts,
    positions_in_runs,
    split_batches,
)
from mealdesk.llm.columns import text_or_empty

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._*-"

# Channel model costs, as negative log-probabilities.
_SUBSTITUTION_COST = 1.5
_SEPARATOR_COST = 0.7
_BREAK_COST = 5.0
_DOUBLING_COST = 4.0
_ELONGATION_COST = 1.0
_SEPARATED_REPEAT_COST = 2.5
_SYMBOL_IN_WORD_COST = 8.0

# The model predicts a symbol from the previous three in the word. Symbol 0 is the word boundary, the
# next 26 are a to z, and all other letters share the rest. This fixes the model size at 4 MB.
NGRAM_ORDER = 4
_NUM_SYMBOLS = 32
_NUM_CONTEXTS = _NUM_SYMBOLS ** (NGRAM_ORDER - 1)
_PRIOR_COUNT = 8
_MIN_PROBABILITY = 1e-6
_BEAM_THRESHOLD = 16.0

_SENTINEL = "\0"
_OPENING = r"""[\s("']"""
_CLOSING = r"""[\s.,;:?!)"']"""


def _span_pattern() -> str:
    """Build an RE2 pattern that matches potentially obfuscated spans."""
    letter = "[a-zà-öø-ɏß]"
    glyph = f"(?:{letter}|[{re.escape(''.join(HOMOGLYPHS))}])"
    separator = f"[{SEPARATORS}]"
    indicators = [
        f"{letter}[0-9@$+]|[0-9@$!|+]{letter}|{letter}[._*-]{letter}",
        *(character * 3 for character in ascii_lowercase + "àáâäçèéêíîñóôöúûü"),
        f"(?:{'|'.join(character * 2 for character in ascii_lowercase)}){{3}}",
    ]
    spaced = (
        f"(?:^|{_OPENING}){glyph}(?:{separator}{{1,3}}{glyph}){{2,}}(?:$|{_CLOSING})"
    )
    return f"(?i){spaced}|{glyph}*(?:{'|'.join(indicators)})(?:[._*-]?{glyph})*"


_SPAN = _span_pattern()


def _encode_char(character: str) -> int:
    if character in ascii_lowercase:
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % (_NUM_SYMBOLS - 27) if character.isalpha() else 0


@cache
def _symbol_table() -> np.ndarray:
    return np.array(
        [_encode_char(chr(codepoint).lower()[0]) for codepoint in range(2**16)],
        np.int32,
    )


def train_character_model(docs: DataFrame) -> Broadcast:
    """Train a character n-gram model on the unobfuscated words in the corpus and broadcast it.

    The model stores the cost of each symbol given each context. An empty corpus gives uniform costs.
    """
    texts = docs.select(text_or_empty().alias("text"))
    ngrams = map_batches(texts, _count_ngrams, "gram long, count long")
    totals = ngrams.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(_smoothed_costs(counts))


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in split_batches(batches):
        clean_texts = pc.replace_substring_regex(batch["text"], _SPAN, " ")
        data, _ = flatten_bytes(pc.binary_replace_slice(clean_texts, 0, 0, " "))
        padded = " " * NGRAM_ORDER + str(data, "utf-8") + " "
        codepoints = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        ngrams = symbols = _symbol_table().take(codepoints, mode="clip")
        for shift in range(1, NGRAM_ORDER):
            ngrams = ngrams[:-1] * _NUM_SYMBOLS + symbols[shift:]
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to costs, smoothing rarer contexts more heavily towards the next lower order."""
    counts = counts.reshape([_NUM_SYMBOLS] * NGRAM_ORDER)
    for boundary_pos in range(1, NGRAM_ORDER - 1):
        # Context before a word boundary is irrelevant, so treat it as boundary padding.
        after_boundary = counts.reshape(_NUM_SYMBOLS**boundary_pos, _NUM_SYMBOLS, -1)[
            :, 0
        ]
        after_boundary[0] = after_boundary.sum(axis=0)
        after_boundary[1:] = 0
    counts.flat[0] = 0

    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for num_summed_axes in reversed(range(NGRAM_ORDER)):
        marginal = counts.sum(axis=tuple(range(num_summed_axes)))
        probs = (marginal + _PRIOR_COUNT * probs) / (
            marginal.sum(-1, keepdims=True) + _PRIOR_COUNT
        )
    costs = -np.log(probs.ravel() + _MIN_PROBABILITY).astype(np.float32)
    costs[0] = 0
    return costs


def _candidate_decodings(
    character: str, count: int, is_separated_repeat: bool, is_spaced_out: bool
) -> Iterator[tuple[str, float]]:
    """Yield the candidate decodings of a run of one character, each with its channel cost.

    A separated repeat follows the same character with only separators in between, and may be
    redundant. In a span where every letter is spaced out, separators are rarely real word breaks.
    """
    is_letter = character.isalpha()
    if not is_letter:
        break_cost = _BREAK_COST * (is_spaced_out and count == 1)
        yield character * count, (
            _SYMBOL_IN_WORD_COST if character in HOMOGLYPHS else break_cost
        )
    if character in SEPARATORS:
        yield "", _SEPARATOR_COST
    elif is_separated_repeat:
        yield "", _SEPARATED_REPEAT_COST
    repeat_cost = _DOUBLING_COST if count == 2 else _ELONGATION_COST
    for letter in character if is_letter else HOMOGLYPHS.get(character, ""):
        for length in range(1, min(count, 3) + 1):
            substitution_cost = 0 if is_letter else _SUBSTITUTION_COST * length
            yield letter * length, substitution_cost + repeat_cost * (length < count)


@lru_cache(maxsize=2**12)
def _arcs(*run: str | int) -> list[tuple[str, list[int], float]]:
    return [
        (text, [*map(_encode_char, text)], cost)
        for text, cost in _candidate_decodings(*run)
    ]


def _build_lattice(observed: str) -> Iterator[list[tuple[str, list[int], float]]]:
    """Yield the candidate (text, symbols, cost) arcs for each run of identical characters."""
    previous = None
    is_spaced_out = not re.search(f"[^\n{SEPARATORS}]{{2}}", observed)
    for character, run in groupby(observed):
        yield _arcs(character, len(list(run)), character == previous, is_spaced_out)
        previous = previous if character in SEPARATORS else character


def decode(span: str, costs: np.ndarray) -> str:
    """Return the most likely decoding of a span. Case is preserved only if nothing else changes."""
    prefix, body, suffix = re.fullmatch(
        f"(?s)({_OPENING}?)(.*?)({_CLOSING}?)", span
    ).groups()
    model = costs.data
    # Maps each context to the lowest-cost path ending in it: (cost, linked list of decoded segments).
    beam = {0: (0.0, None)}
    for arcs in _build_lattice(body.lower() + "\n"):
        next_beam = {}
        max_cost = min(cost for cost, _ in beam.values()) + _BEAM_THRESHOLD
        for prev_context, (path_cost, path) in beam.items():
            for text, symbols, cost in arcs if path_cost <= max_cost else ():
                context, cost = prev_context, cost + path_cost
                for symbol in symbols:
                    ngram = context * _NUM_SYMBOLS + symbol
                    cost += model[ngram]
                    context = ngram % _NUM_CONTEXTS if symbol else 0
                if context not in next_beam or cost < next_beam[context][0]:
                    next_beam[context] = cost, (text, path)
        beam = next_beam

    _, (_, path) = beam[0]
    segments = []
    while path:
        text, path = path
        segments.append(text)
    restored = "".join(reversed(segments))
    return span if restored == body.lower() else prefix + restored + suffix


def deobfuscate_batch(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Deobfuscate a batch of non-null texts, decoding each distinct span once."""
    unmarked = pc.replace_substring(texts.cast(pa.string()), _SENTINEL, " ")
    marked = pc.replace_substring_regex(unmarked, _SPAN, rf"{_SENTINEL}\0{_SENTINEL}")
    parts = pc.split_pattern(marked, _SENTINEL)
    is_span = pa.array(positions_in_runs(parts.value_lengths().to_numpy()) % 2 == 1)
    spans = parts.flatten().filter(is_span).dictionary_encode()
    decoded = pa.array(
        [decode(span, costs) for span in spans.dictionary.to_pylist()], pa.string()
    )
    restored = pc.replace_with_mask(
        parts.flatten(), is_span, decoded.take(spans.indices)
    )
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, restored), "")


def deobfuscate_text(text: Column, model: Broadcast) -> Column:
    """Deobfuscate a text column. Nulls become empty strings and NUL characters become spaces."""
    return map_texts(
        text, lambda texts: deobfuscate_batch(texts, model.value), "string"
    )
