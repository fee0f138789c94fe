"""Tokenize and dictionary-encode texts, so each distinct word is processed once per batch."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mealdesk.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    run_indices,
    slices_by_weight,
)

_ITEMS_PER_SLICE = 2**19

# Non-ASCII quotation marks, dashes and other punctuation to trim from tokens.
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…·•、。！，：；？"
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class DictionaryEncodedTexts(NamedTuple):
    """Tokenized texts, where text i has the tokens ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> Self:
        """Dictionary-encode a flat token array whose text boundaries are given by ``offsets``."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return run_indices(np.diff(self.bounds))

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each distinct token across all texts."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as (text index, token code, count) arrays."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def slices(self) -> Iterator[tuple[slice, Self]]:
        """Yield slices of consecutive texts with bounded token counts and a shared dictionary."""
        for text_slice in slices_by_weight(np.diff(self.bounds), _ITEMS_PER_SLICE):
            offsets = self.bounds[text_slice.start : text_slice.stop + 1]
            codes = self.codes[offsets[0] : offsets[-1]]
            yield text_slice, type(self)(self.distinct, codes, offsets - offsets[0])


def tokenize_words(texts: pa.Array) -> DictionaryEncodedTexts:
    """Tokenize non-null texts into lowercase words, stripping punctuation."""
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    cleaned_bytes = np.frombuffer(
        data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), np.uint8
    )
    tokens = pc.ascii_split_whitespace(
        unflatten_bytes(cleaned_bytes, text_offsets, pa.string())
    )
    vocab, codes, offsets = DictionaryEncodedTexts.of(
        tokens.flatten(), tokens.offsets.to_numpy()
    )
    vocab = pc.utf8_trim(vocab, _UNICODE_PUNCTUATION)
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[codes]
    return DictionaryEncodedTexts(
        vocab, codes[is_word], lengths_to_offsets(is_word)[offsets]
    )
