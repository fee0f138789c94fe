"""Split texts into pre-tokens so that each distinct pre-token is tokenized only once.

A BPE tokenizer first splits text into runs of letters, digits, symbols and whitespace, and never
merges across those runs. This module finds the same boundaries for a whole batch at once. Where a
boundary depends on more than the adjacent characters (after an apostrophe, or around special
tokens, combining marks and newer Unicode characters), the runs are left for the tokenizer to split.
The token ids therefore always match those from tokenizing the full text.

A SentencePiece BPE model never merges across the start of a word, so its pre-tokens are words.
"""

import os
import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mealdesk.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    text_slices,
)
from mealdesk.llm.words import DictionaryEncodedTexts

# Larger slices deduplicate more pre-tokens per dictionary, so less text reaches the tokenizer.
DICTIONARY_SLICE_BYTES = 2**25

ID_TYPE = np.dtype("<u4")

_PRETOKENS_PER_CALL = 256
_LETTER, _DIGIT, _SIGN, _SPACE, _DOUBTFUL = range(5)
_WORD_MARK = "▁"
_PROBE_TEXT = "It's 10:45,  they'll pay €3.50 for\tcrème brûlée!\n\n (See no.7_b)  "


class PretokenEncoder(ABC):
    """Base class for tokenizers that encode each distinct pre-token in a batch once."""

    @abstractmethod
    def split(self, texts: pa.Array) -> DictionaryEncodedTexts:
        """Split non-null texts into pre-tokens."""

    @abstractmethod
    def check_cuts(self) -> None:
        """Raise if the tokenizer merges across pre-token boundaries or inserts anything at them."""

    @abstractmethod
    def _pieces(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""

    def count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return self._pieces(pretokens)[1]

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode non-null texts, yielding (row slice, concatenated token ids, per-text offsets)."""
        pretokens = self.split(texts)
        ids, counts = self._pieces(pretokens.distinct)
        packed_ids = unflatten_bytes(
            ids, lengths_to_offsets(counts) * ID_TYPE.itemsize, pa.binary()
        )
        for row_slice, chunk in pretokens.slices():
            ids, pretoken_offsets = flatten_bytes(packed_ids.take(chunk.codes))
            yield row_slice, ids.view(ID_TYPE), pretoken_offsets[
                chunk.bounds
            ] // ID_TYPE.itemsize

    def _ids_of(self, text: str) -> list[int]:
        _, ids, _ = next(self.encode(pa.array([text])))
        return ids.tolist()


class BatchTokenizer(PretokenEncoder):
    """A ``tokenizers`` BPE model loaded from its JSON definition."""

    def __init__(self, definition: str) -> None:
        self._model = Tokenizer.from_str(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self._specials = [
            t.content for t in self._model.get_added_tokens_decoder().values()
        ]

    def split(self, texts: pa.Array) -> DictionaryEncodedTexts:
        data, text_offsets = flatten_bytes(texts)
        starts = (
            (self._starts(texts[row_slice]) + text_offsets[row_slice.start]).astype(
                np.int32
            )
            for row_slice in text_slices(texts)
        )
        pretoken_offsets = np.concatenate([*starts, np.int32([len(data)])])
        bounds = pretoken_offsets.searchsorted(text_offsets.astype(np.int32))
        return DictionaryEncodedTexts.of(
            unflatten_bytes(data, pretoken_offsets, pa.string()), bounds
        )

    def check_cuts(self) -> None:
        probe = _PROBE_TEXT + "".join(
            f"a  {special}  b{special}" for special in self._specials
        )
        if (
            self._ids_of(probe)
            != self._model.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer doesn't split at letters, digits, signs and spaces"
            )

    def _pieces(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, ID_TYPE)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            chunk = pretokens.slice(start, _PRETOKENS_PER_CALL).to_numpy(False).tolist()
            encoding = self._model.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(np.int64(encoding.word_ids), minlength=len(chunk))
            )
        return np.concatenate(ids), np.concatenate(counts)

    def _starts(self, texts: pa.Array) -> np.ndarray:
        """Return the starting byte offset of each pre-token in the concatenated texts."""
        data, text_offsets = flatten_bytes(texts)
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        is_start = self._cuts(
            str(data, "utf-8"), char_starts.searchsorted(text_offsets)
        )
        return char_starts[np.flatnonzero(is_start[:-1])]

    def _cuts(self, joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries in ``joined_text``, including its end position."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        classes = _character_classes().take(code_points, mode="clip")
        for special in self._specials:
            for match in re.finditer(re.escape(special), joined_text):
                classes[match.start() : match.end()] = _DOUBTFUL
        is_space = classes == _SPACE
        is_regular = classes < _SPACE

        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[text_offsets] = True
        is_last_space = is_space[:-1] & is_regular[1:] & ~is_start[1:-1]
        is_contraction = (code_points[:-1] == ord("'")) & (classes[1:] == _LETTER)
        is_start[1:-1] |= (
            is_regular[:-1]
            & is_regular[1:]
            & (classes[:-1] != classes[1:])
            & ~is_contraction
        )
        is_start[1:-1] |= ~is_space[:-1] & is_space[1:]
        # Split off the last whitespace character of a run. If it is a space, it prefixes the next word.
        is_start[:-2] |= is_last_space
        is_start[1:-1] |= is_last_space & (code_points[:-1] != ord(" "))
        return is_start


class SentencePieceTokenizer(PretokenEncoder):
    """A SentencePiece BPE model loaded from its serialized bytes."""

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition)

    def split(self, texts: pa.Array) -> DictionaryEncodedTexts:
        """Split into words, dropping the first space after each, as the model prepends its own."""
        data, text_offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[text_offsets] = True
        is_separator = (data == ord(" ")) & ~is_start[:-1] & ~is_start[1:]
        is_separator[1:] &= (data[:-1] != ord(" ")) & (
            data[:-1] != _WORD_MARK.encode()[-1]
        )
        is_start[1:] |= is_separator
        starts = np.flatnonzero(is_start)
        word_offsets = starts - np.flatnonzero(is_separator).searchsorted(starts)
        words = unflatten_bytes(data[~is_separator], word_offsets, pa.string())
        return DictionaryEncodedTexts.of(words, starts.searchsorted(text_offsets))

    def check_cuts(self) -> None:
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        spans_words = any(_WORD_MARK in piece.lstrip(_WORD_MARK) for piece in pieces)
        if spans_words or self._ids_of(_PROBE_TEXT) != self._model.encode(_PROBE_TEXT):
            raise ValueError("This tokenizer doesn't split at the start of each word")

    def _pieces(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = (self._model.encode(pretoken.as_py()) for pretoken in pretokens)
        ids = pa.array(encoded, pa.large_list(pa.from_numpy_dtype(ID_TYPE)))
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()


@cache
def _character_classes() -> np.ndarray:
    """Build the class lookup table for the Unicode BMP. Higher code points use the last entry."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] == "Z" or character in "\t\n\x0b\x0c\r\x85":
            return _SPACE
        is_stable = category[0] == unicodedata.ucd_3_2_0.category(character)[0]
        is_simple = (
            unicodedata.is_normalized("NFC", character) and len(character.lower()) == 1
        )
        classes = {"L": _LETTER, "N": _DIGIT, "P": _SIGN, "S": _SIGN}
        return (
            classes.get(category[0], _DOUBTFUL)
            if is_stable and is_simple
            else _DOUBTFUL
        )

    return np.array(
        [classify(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Validate and broadcast a tokenizer file. Relative paths resolve against ``$TOKENIZER_DIR``.

    ``.model`` files are loaded with ``sentencepiece``, and all others with ``tokenizers``.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    payload = path.suffix, path.read_bytes()
    _build_tokenizer(*payload).check_cuts()
    return spark.sparkContext.broadcast(payload)


def load_tokenizer(broadcast: Broadcast) -> PretokenEncoder:
    """Return the broadcast tokenizer, loading it once per worker."""
    return _build_tokenizer(*broadcast.value)


@lru_cache(maxsize=1)
def _build_tokenizer(suffix: str, definition: bytes) -> PretokenEncoder:
    if suffix == ".model":
        return SentencePieceTokenizer(definition)
    return BatchTokenizer(definition.decode())
