"""Learn a lexicon of toxic word stems from document-level labels.

The model is a noisy-OR: each occurrence of a stem makes its passage toxic with that stem's
probability. A text's score is the maximum over its passages, so a few slurs count as much in a book
as in a sentence, while weak signals don't accumulate over a long text. Stems are selected greedily
by log-likelihood gain, starting with those that are rare in clean texts. Texts already covered by a
selected stem are down-weighted.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mealdesk.llm.batches import lengths_to_offsets
from mealdesk.llm.words import DictionaryEncodedTexts

# A stem is a word prefix of one of these lengths. A trailing space marks the end of the word.
STEM_LENGTHS = (4, 5, 6, 7, 8, 10, 24)

# Minimum log-likelihood gain and number of toxic texts required to select a stem.
MIN_GAIN = 4.0
MIN_TEXTS = 3

PASSAGE_WORDS = 100

# Fraction of the uncertainty that remains once a text is covered by a selected stem.
_RESIDUAL_UNCERTAINTY = 0.8
# A stem must occur in more toxic texts than this before its probability can exceed 0.5.
_TEXTS_FOR_CONFIDENCE = 12
# Maximum clean occurrences per toxic text allowed for a stem in each successive pass.
_IMPURITIES = (0.02, 0.2, math.inf)
_PROBABILITY_GRID = np.linspace(0.15, 0.95, 9)
_WEIGHT_SCALE = 2**20


class Lexicon(NamedTuple):
    """Per-stem toxicity probabilities, and the base probability for texts that match no stem."""

    chances: Mapping[str, float]
    base_chance: float

    def score(self, words: DictionaryEncodedTexts) -> np.ndarray:
        """Return each text's toxicity probability, using the highest-weighted stem of each word."""
        stems = pa.array(self.chances, pa.string())
        weights = np.append(-np.log1p(-np.fromiter(self.chances.values(), float)), 0.0)
        prefixes = longest_stems(words.distinct)
        stem_indices = (
            pc.index_in(pc.utf8_slice_codeunits(prefixes, 0, length), stems)
            .fill_null(-1)
            .to_numpy()
            for length in STEM_LENGTHS
        )
        word_weights = np.max([weights[indices] for indices in stem_indices], axis=0)

        hits = np.flatnonzero(word_weights[words.codes])
        text_indices = words.bounds.searchsorted(hits, "right") - 1
        ends = hits.searchsorted(
            np.minimum(hits + PASSAGE_WORDS, words.bounds[text_indices + 1])
        )
        # Fixed-point arithmetic keeps a text's score identical regardless of batching.
        cumsum = lengths_to_offsets(
            np.rint(word_weights[words.codes[hits]] * _WEIGHT_SCALE).astype(np.int64)
        )
        max_weights = np.zeros(len(words.bounds) - 1, np.int64)
        np.maximum.at(max_weights, text_indices, cumsum[ends] - cumsum[:-1])
        return 1 - (1 - self.base_chance) * np.exp(-max_weights / _WEIGHT_SCALE)


def longest_stems(words: pa.Array) -> pa.Array:
    """Append the end-of-word marker to each word and truncate to the maximum stem length."""
    return pc.utf8_slice_codeunits(
        pc.binary_join_element_wise(words, "", " "), 0, STEM_LENGTHS[-1]
    )


class _StemCandidate(NamedTuple):
    """A scored stem. Sorts by lowest loss, with ties broken in favor of the longest stem."""

    loss: float
    shortness: int
    stem: str
    chance: float


class LexiconFit:
    """Greedy selection of candidate stems, given their occurrence counts in clean texts.

    ``occurrences`` holds (toxic text key, word, count) tuples for words with a candidate stem.
    """

    def __init__(
        self,
        occurrences: Iterable[tuple[int, str, int]],
        clean_counts: Mapping[str, int],
        num_toxic_texts: int,
        num_clean_texts: int,
    ) -> None:
        self._clean_counts = clean_counts
        self._toxic_texts = num_toxic_texts
        self._clean_texts = num_clean_texts
        self._explained: set[int] = set()
        self._unclaimed: dict[str, Counter[int]] = defaultdict(Counter)
        for text_key, word, count in sorted(occurrences):
            self._unclaimed[word][text_key] = count
        self._words_of: dict[str, list[str]] = defaultdict(list)
        for word in self._unclaimed:
            for stem in {
                word[:length] for length in STEM_LENGTHS
            } & clean_counts.keys():
                self._words_of[stem].append(word)

    def lexicon(self) -> Lexicon:
        """Fit the lexicon by selecting stems until no remaining candidate gains enough."""
        probs = {}
        for max_impurity in _IMPURITIES:
            # The base probability drops as more texts are covered, so retry rejected stems.
            while selected := dict(self._choose(max_impurity)):
                probs |= selected
        return Lexicon(probs, self._base_chance())

    def _choose(self, max_impurity: float) -> Iterator[tuple[str, float]]:
        """Run lazy greedy selection, rescoring a candidate only when it reaches the top of the heap."""
        heap = sorted(
            filter(None, (self._offer(stem, max_impurity) for stem in self._words_of))
        )
        while heap:
            candidate = self._offer(heapq.heappop(heap).stem, max_impurity)
            if candidate and heap and candidate > heap[0]:
                heapq.heappush(heap, candidate)
            elif candidate:
                for word in self._words_of[candidate.stem]:
                    self._explained.update(self._unclaimed.pop(word, ()))
                yield candidate.stem, candidate.chance

    def _offer(self, stem: str, max_impurity: float) -> _StemCandidate | None:
        counts = Counter()
        clean_count = self._clean_counts[stem]
        for word in self._words_of[stem]:
            counts.update(self._unclaimed.get(word))
        if len(counts) < MIN_TEXTS or clean_count > max_impurity * len(counts):
            return None
        clean_probs = np.array(
            [_RESIDUAL_UNCERTAINTY if key in self._explained else 1.0 for key in counts]
        )
        clean_probs *= 1 - self._base_chance()
        miss_probs = (1 - _PROBABILITY_GRID[:, None]) ** np.fromiter(
            counts.values(), float
        )
        gains = (np.log1p(-clean_probs * miss_probs) - np.log1p(-clean_probs)).sum(
            axis=1
        )
        gains += (clean_count + 0.5) * np.log1p(-_PROBABILITY_GRID)
        prob = min(
            _PROBABILITY_GRID[gains.argmax()],
            len(counts) / (len(counts) + _TEXTS_FOR_CONFIDENCE),
        )
        candidate = _StemCandidate(
            -round(gains.max(), 6), -len(stem), stem, float(prob)
        )
        return candidate if gains.max() >= MIN_GAIN else None

    def _base_chance(self) -> float:
        num_uncovered = self._toxic_texts - len(self._explained)
        return (num_uncovered + 0.5) / (num_uncovered + self._clean_texts + 2)
