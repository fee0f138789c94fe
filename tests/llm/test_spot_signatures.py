"""Tests for spot signature extraction and matching against a reference implementation."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from mealdesk.llm import spot_signatures
from mealdesk.llm.spot_signatures import (
    SpotSigs,
    compare_texts,
    near_duplicate_clusters,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    reference_components,
    make_edge_case_documents,
    make_prose,
    make_near_duplicate,
    table,
)

PAIR_SCHEMA = "text string, other string"


def reference_signatures(text: str | None, method: SpotSigs = SpotSigs()) -> set[tuple]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    content_words = [word for word in words if word not in method.anchors]
    signatures, last_anchor, offset = set(), 0, 0
    for position, word in enumerate(words):
        is_anchor = word in method.anchors
        offset += not is_anchor
        last_anchor = position if is_anchor else last_anchor
        is_fallback_anchor = (
            position - last_anchor > 12 and xxh64_intdigest(word.encode()) % 4 == 0
        )
        if position == last_anchor or is_fallback_anchor:
            following = content_words[
                offset : offset + method.distance * method.chain_length
            ]
            signatures.add((word, *following[method.distance - 1 :: method.distance]))
    return signatures


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize("method", [SpotSigs(), SpotSigs(("the", "is"), 2, 3)])
def test_similarities_match_reference(spark, method):
    long_text = make_prose(1, 30_000)
    listing = " ".join(f"item{n}" for n in range(300))
    pairs = [
        (
            make_prose(n, 20 * n),
            make_near_duplicate(make_prose(n, 20 * n), n, changes=5),
        )
        for n in range(1, 20)
    ]
    pairs += [
        (left, right) for left in EDGE_CASE_TEXTS[:5] for right in EDGE_CASE_TEXTS[:5]
    ]
    pairs += [(long_text, long_text[:-9_000]), (listing, listing[:-300])] * 2
    comparisons = compare_texts(
        table(spark, pairs, PAIR_SCHEMA), {"twin": "other"}, method=method
    ).collect()
    assert len(comparisons) == len(pairs)
    for row in comparisons:
        left, right = reference_signatures(row.text, method), reference_signatures(
            row.other, method
        )
        assert row.near_twin == pytest.approx(jaccard(left, right))
        assert row.matches_twin == (jaccard(left, right) >= 0.8)
        assert len(row.fingerprint) == 10 * len(left)
        assert (row.fingerprint == row.twin_fingerprint) == (left == right)
        assert row.row == "extra"


def test_similarity_is_robust_to_navigation_boilerplate(spark):
    article = make_prose(5, 200)
    page = f"Home | News | Sport | Weather | Login\n{article.upper()}\nImprint | Jobs | Contact"
    (row,) = compare_texts(
        table(spark, [(article, page)], PAIR_SCHEMA), {"twin": "other"}
    ).collect()
    assert row.near_twin > 0.85


def test_clusters_match_brute_force(spark):
    revisions = [make_prose(60, 400)]
    for step in range(12):
        revisions.append(make_near_duplicate(revisions[-1], step, changes=8 + step))
    prefixes = [
        make_prose(61, 600)[: int(3_000 * 0.87**step)] for step in (0, 1, 2, 3, 6)
    ]
    rows = make_edge_case_documents() + [
        (900 - n, text, None) for n, text in enumerate(revisions + prefixes)
    ]
    ids = [row[0] for row in rows]
    sets = [reference_signatures(row[1]) for row in rows]
    expected = reference_components(ids, lambda i, j: jaccard(sets[i], sets[j]) >= 0.8)
    assert 2 < len(set(expected[-18:])) < 15
    actual = near_duplicate_clusters(table(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(zip(ids, expected))


def make_text_with_signatures(signatures) -> str:
    """Build a text with exactly one signature for each of the given names."""
    return " ".join(f"the {name} {name}" for name in signatures)


def test_pruning_keeps_pairs_at_similarity_threshold(spark):
    rng = random.Random(5)
    groups = [[f"f{group}s{n}" for n in range(6 + group % 20)] for group in range(60)]
    sets = [
        set(rng.sample(names, len(names) - rng.randint(0, len(names) // 3)))
        for names in groups * 8
    ]
    ids = list(range(len(sets)))
    expected = reference_components(ids, lambda i, j: jaccard(sets[i], sets[j]) >= 0.8)
    assert 100 < len(set(expected)) < 400
    rows = [
        (n, make_text_with_signatures(sorted(names)), None)
        for n, names in enumerate(sets)
    ]
    assert sorted(near_duplicate_clusters(table(spark, rows)).collect()) == list(
        zip(ids, expected)
    )


def test_shared_passage_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    original_verify = spot_signatures._verified
    candidate_counts = []

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.select("node", "other").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(spot_signatures, "_verified", verify_spy)
    passage = [f"shared{n}" for n in range(42)]
    rows = [
        (n, make_text_with_signatures(passage + [f"d{n}s{m}" for m in range(8)]), None)
        for n in range(300)
    ]
    actual = near_duplicate_clusters(table(spark, rows)).collect()
    assert all(row.class_id == row.doc_id for row in actual)
    assert sum(candidate_counts) <= len(rows)


def test_empty_input_returns_no_rows(spark):
    assert compare_texts(table(spark, [], PAIR_SCHEMA), {"twin": "other"}).isEmpty()
    assert near_duplicate_clusters(table(spark, [])).isEmpty()
