"""Tests that pre-tokenization and token counts match the tokenizer library run on whole texts."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from mealdesk.llm.pretokens import BatchTokenizer, SentencePieceTokenizer
from mealdesk.llm.token_counts import (
    TOKENIZER_FILE,
    count_tokens,
    document_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    reference_token_ids,
    make_edge_case_documents,
    make_prose,
    table,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x85 　'sdtA7².!é́İΣ食",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "|>",
]


def read_tokenizer_definition(file: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


@cache
def tokenizer(file: str) -> BatchTokenizer:
    return BatchTokenizer(read_tokenizer_definition(file))


def assert_same_ids(file: str, texts: list[str]) -> None:
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in tokenizer(file).encode(pa.array(texts, pa.string()))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [reference_token_ids(file, text) for text in texts]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_token_ids_match_library_for_arbitrary_texts(file, texts):
    assert_same_ids(file, texts)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_token_ids_match_library_for_common_unicode_scripts(file):
    code_points = [*range(0x3400), *range(0xF900, 0x10100)]
    assert_same_ids(
        file,
        [f"a{c}1{c}.{c} {c}\n" for c in map(chr, code_points)] + EDGE_CASE_TEXTS[1:],
    )


def test_encodes_texts_across_multiple_slices():
    texts = [make_prose(1, 100) * 4_000, "", make_prose(2, 50)]
    slices = tokenizer(TOKENIZER_FILES[1]).encode(pa.array(texts * 2))
    counts = [
        end - start
        for *_, offsets in slices
        for start, end in zip(offsets, offsets[1:])
    ]
    single_count, double_count = (
        len(reference_token_ids(TOKENIZER_FILES[1], make_prose(1, 100) * n))
        for n in (1, 2)
    )
    assert (
        counts
        == [
            single_count + 3_999 * (double_count - single_count),
            0,
            len(reference_token_ids(TOKENIZER_FILES[1], texts[2])),
        ]
        * 2
    )


def test_splits_plain_text_into_individual_pretokens():
    pretokens, indices, _ = tokenizer(TOKENIZER_FILES[0]).split(
        pa.array(["Go  on, 42x\n\nnow"])
    )
    assert "|".join(pretokens.take(indices).to_pylist()) == "Go| | on|,| 42|x|\n|\n|now"


def test_rejects_incompatible_pretokenizer():
    definition = json.loads(read_tokenizer_definition(TOKENIZER_FILES[0]))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="doesn't split"):
        BatchTokenizer(json.dumps(definition)).check_cuts()


@pytest.mark.parametrize("max_common", [0, 50, 10**6])
def test_token_counts_match_library_regardless_of_join_strategy(spark, max_common):
    rows = make_edge_case_documents() + [(1, "another text under a used id", "b")]
    expected = [
        (doc_id, len(text.encode()), len(reference_token_ids(TOKENIZER_FILE, text)))
        for doc_id, text in {(doc_id, text or "") for doc_id, text, _ in rows}
    ]
    counts = count_tokens(table(spark, rows), max_common=max_common)
    assert to_sorted_tuples(counts.collect()) == to_sorted_tuples(expected)


@cache
def piece_models() -> tuple[SentencePieceTokenizer, SentencePieceProcessor]:
    model_bytes = Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_FILE).read_bytes()
    return SentencePieceTokenizer(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.sampled_from([*" ▁с", "<s>"])
        ).map("".join)
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_texts(texts):
    batch_tokenizer, reference_tokenizer = piece_models()
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in batch_tokenizer.encode(pa.array(texts, pa.string()))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [reference_tokenizer.encode(text) for text in texts]


def test_token_counts_match_sentencepiece(spark):
    rows = [
        (n, text, None) for n, (_, text, _) in enumerate(make_edge_case_documents())
    ]
    counts = count_tokens(
        table(spark, rows), SENTENCEPIECE_FILE, max_common=50
    ).collect()
    expected = {n: len(piece_models()[1].encode(text or "")) for n, text, _ in rows}
    assert {row.doc_id: row.n_tokens for row in counts} == expected


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(table(spark, [])).isEmpty()


def test_flags_only_documents_above_token_limit(spark, tmp_path):
    rows = [(n, " a" * n, None) for n in (1024, 1025)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts = document_token_counts(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(counts) == [
        (1024, 2048, 1024, False),
        (1025, 2050, 1025, True),
    ]
