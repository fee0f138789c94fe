"""Tests for SimHash fingerprints and anchor-point linking against a brute-force reference."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from mealdesk.llm.anchors import assign_anchors, link_fingerprints
from mealdesk.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_components,
    simhash_components,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    reference_components,
    make_edge_case_documents,
    table,
    split_on_whitespace,
)


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(values: list[int], distance: int):
    return lambda i, j: ((values[i] ^ values[j]) % 2**64).bit_count() <= distance


def make_clustered_fingerprints(distance: int) -> list[int]:
    """Return signed fingerprints: pairs at and just beyond ``distance``, and one dense cluster."""
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values = {
        *centres,
        *(flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)),
    }
    values |= {flip_bits(centres[5], rng.randrange(5)) for _ in range(150)}
    return [value - 2**63 for value in values]


def make_fingerprint_df(spark, values):
    return table(spark, [(value,) for value in values], "fingerprint long")


@pytest.fixture(scope="module")
def expected():
    """Return each edge-case document with its expected fingerprint and component."""
    rows = make_edge_case_documents()
    values = [reference_simhash(text) for _, text, _ in rows]
    return list(
        zip(
            rows,
            values,
            reference_components(
                [row[0] for row in rows], within_hamming_distance(values, 4)
            ),
        )
    )


@pytest.mark.parametrize(
    "distance, tile_side", [(0, 512), (1, 512), (4, 512), (4, 8), (5, 512)]
)
def test_anchor_point_components_match_brute_force(spark, distance, tile_side):
    values = make_clustered_fingerprints(distance)
    links = link_fingerprints(
        make_fingerprint_df(spark, values), distance, tile_side
    ).collect()
    edges = {frozenset(link) for link in links}
    actual = reference_components(values, lambda i, j: {values[i], values[j]} in edges)
    assert actual == reference_components(
        values, within_hamming_distance(values, distance)
    )
    assert len(links) < 3 * len(values)


def test_assigns_one_home_anchor_per_half_and_only_codewords_within_radius(spark):
    values = make_clustered_fingerprints(4)
    assignments = assign_anchors(make_fingerprint_df(spark, values), 4).collect()
    assert sum(assignment.is_home for assignment in assignments) == 2 * len(values)
    for anchor, fingerprint, is_home in assignments[::50]:
        codeword, half = divmod(anchor, 2)
        assert not any(
            sum(codeword >> p - 1 & p >> d & 1 for p in range(1, 32)) % 2
            for d in range(5)
        )
        distance = (codeword ^ (fingerprint >> 32 * half) % 2**31).bit_count()
        assert distance <= (1 if is_home else 3 - half)


def test_rejects_distance_above_maximum(spark):
    with pytest.raises(ValueError, match="from 0 to 7"):
        link_fingerprints(make_fingerprint_df(spark, []), 8)


def test_edge_case_components_match_reference(spark, tmp_path, expected):
    table(spark, make_edge_case_documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = near_duplicate_components(spark, str(tmp_path)).collect()
    rows = [(row[0], f"{value:016x}", component) for row, value, component in expected]
    assert (
        len({value for _, value, _ in rows})
        > len({component for *_, component in rows}) + 3
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(rows)


def test_deduplication_keeps_one_full_row_per_component(spark, expected):
    docs = table(spark, make_edge_case_documents())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = {
        (*row, "extra") for row, _, component in expected if row[0] == component
    }
    assert to_sorted_tuples(
        row[:4] for row in deduplicated.collect()
    ) == to_sorted_tuples(representatives)


def test_empty_input_returns_no_components(spark):
    assert simhash_components(table(spark, [])).isEmpty()
