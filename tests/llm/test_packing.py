"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealdesk.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_pieces,
    packing_manifest,
    tokenize_pieces,
)
from mealdesk.llm.packing_plan import SumIndex, best_fit, plan_sequences
from tests.llm.corpus import (
    to_sorted_tuples,
    reference_token_ids,
    make_edge_case_documents,
    table,
)


def count_sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def expected_pieces(rows, capacity):
    for doc_id, text, _ in rows:
        token_ids = [*reference_token_ids(TOKENIZER_FILE, text), 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def assert_gapless(packed, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    assert sorted(end_offsets) == list(range(len(end_offsets)))


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10), st.integers(1, 30))
def test_sum_index_fills_gap_with_fewest_available_pieces(lengths, gap):
    subset_sizes = [k for k in (1, 2, 3) if gap in map(sum, combinations(lengths, k))]
    complement = SumIndex(Counter(lengths), 30).take_complement(gap)
    assert len(complement) == min(subset_sizes, default=0)
    assert (
        not complement
        or sum(complement) == gap
        and Counter(complement) <= Counter(lengths)
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned = Counter()
    for lengths, sequences in plan_sequences(counts, 50):
        assert 0 < sum(lengths.elements()) <= 50
        assigned.update(
            {length: count * sequences for length, count in lengths.items()}
        )
    assert assigned == counts


def test_exact_fills_use_fewer_sequences_than_best_fit():
    counts = {5: 1, 4: 1, 3: 3, 2: 1}
    assert count_sequences(best_fit(counts, 10)) == 3
    assert count_sequences(plan_sequences(counts, 10)) == 2


@pytest.mark.parametrize("documents", [300, 20_000])
def test_packing_is_near_optimal_for_typical_lengths(documents):
    rng = random.Random(1)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(documents)]
    assert (
        count_sequences(plan_sequences(Counter(lengths), 4096))
        <= 1.001 * sum(lengths) / 4096 + 1
    )


def test_manifest_pieces_match_reference_tokenizer(spark):
    rows = make_edge_case_documents()
    packed = packing_manifest(table(spark, rows)).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 4096)
    ]
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(expected)
    assert_gapless(packed, 4096)

    repartitioned = packing_manifest(table(spark, rows[::-1]).repartition(3)).collect()
    assert to_sorted_tuples(repartitioned) == to_sorted_tuples(packed)


def test_sequences_unpack_to_original_pieces(spark):
    rows = make_edge_case_documents()[:40]
    sequences = assemble_sequences(
        pack_pieces(tokenize_pieces(table(spark, rows), 128), 128)
    )
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences.collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 128])
    ]
    expected = [(doc_id, ids) for doc_id, *_, ids in expected_pieces(rows, 128)]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_packing_equal_length_pieces_preserves_extra_columns(spark):
    pieces = table(
        spark, [(n % 500, 7) for n in range(2_000)], "doc_id long, length long"
    )
    packed = pack_pieces(pieces, 64).collect()
    assert_gapless(packed, 64)
    assert len(packed) == 2_000
    assert {row.row for row in packed} == {"extra"}


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(table(spark, [(length,)], "length long"), 64)


def test_empty_input_returns_no_sequences(spark):
    assert packing_manifest(table(spark, [])).isEmpty()
