"""Tests for corpus mixing: per-source targets, sampling and sharding."""

from collections import Counter, defaultdict
from dataclasses import replace
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from mealdesk.llm.hypergeometric import (
    assign_blocks_to_shards,
    draw_hypergeometric,
    draw_multivariate,
)
from mealdesk.llm.mixing import CorpusMix, MixConfig
from mealdesk.session import session_settings
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    make_prose,
    table,
    split_on_whitespace,
)

SMALL_SHARD_RECIPE = MixConfig(block_words=500, blocks_per_shard=20)
ROWS = make_edge_case_documents() + [
    (1000 + n, make_prose(n, 40), "abcde"[n * n % 5]) for n in range(900)
]
ROWS += [(5000, "", "wordless")]


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_passes: float
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), set(weights)
    remaining_budget = budget * sum(sizes.values())
    while uncapped:
        share = remaining_budget / sum(weights[name] for name in uncapped)
        capped = {
            name
            for name in uncapped
            if share * weights[name] > max_passes * sizes[name]
        }
        for name in uncapped:
            targets[name] = min(share * weights[name], max_passes * sizes[name])
        remaining_budget -= sum(targets[name] for name in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(table(spark, ROWS), SMALL_SHARD_RECIPE)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def assert_meets_targets(usage, weights, config):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes, weights, config.budget, config.max_passes)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
        assert row.taken <= config.max_passes * row.size


def test_sources_meet_targets_from_iterative_budget_redistribution(usage):
    documents = {(doc_id, text, source) for doc_id, text, source in ROWS}
    expected = [
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in documents
    ]
    assert to_sorted_tuples(row[:2] for row in usage) == to_sorted_tuples(expected)
    source_names = [*sorted({row[2] for row in ROWS} - {None}), None]
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(source_names)}
    assert_meets_targets(usage, weights, SMALL_SHARD_RECIPE)


@pytest.mark.parametrize("budget", [0.2, 50])
def test_explicit_weights_exclude_unlisted_sources(spark, budget):
    config = MixConfig({"a": 1, "b": 4, None: 0.5}, budget, max_passes=3)
    assert_meets_targets(
        CorpusMix(table(spark, ROWS), config).usage().collect(), config.weights, config
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, usage):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        repartitioned = (
            CorpusMix(table(spark, ROWS[::-1]).repartition(5), SMALL_SHARD_RECIPE)
            .usage()
            .collect()
        )
    assert to_sorted_tuples(repartitioned) == to_sorted_tuples(usage)
    reseeded = (
        CorpusMix(table(spark, ROWS), replace(SMALL_SHARD_RECIPE, seed=1))
        .usage()
        .collect()
    )
    assert to_sorted_tuples(reseeded) != to_sorted_tuples(usage)


def test_shards_contain_sampled_rows_in_shuffled_order(mix, usage):
    shards = defaultdict(list)
    for row in sorted(mix.documents().collect(), key=lambda row: row.position):
        assert row.position == len(shards[row.shard])
        assert row[:3] in ROWS and row.key == "extra"
        shards[row.shard].append(row)
    sampled = [(row.doc_id, shard) for shard, rows in shards.items() for row in rows]
    assert to_sorted_tuples(sampled) == to_sorted_tuples(
        (r.doc_id, s) for r in usage for s in r.shards
    )
    assert len(shards) > 8
    assert len({row.source for row in shards[0][:20]}) > 1


def test_empty_input_returns_empty_mix(spark):
    mix = CorpusMix(table(spark, []))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr("mealdesk.llm.mixing.MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources are more than 2"):
        CorpusMix(table(spark, ROWS[:10]))


def test_assigns_each_block_once_and_fills_shards(spark):
    quotas = [(0, 700), (1, 0), (2, 1), (3, 302)]
    assignments = assign_blocks_to_shards(
        table(spark, quotas, "source_no int, blocks long"), 101, 10, 0
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (src, b) for src, n in quotas for b in range(n)
    ]
    assert Counter(row.shard for row in assignments) == {
        **dict.fromkeys(range(100), 10),
        100: 3,
    }
    assert 320 < sum(row.source_no == 0 and row.shard < 50 for row in assignments) < 380


def test_draws_follow_the_multivariate_hypergeometric_distribution(spark):
    counts = lit([5, 0, 3, 2]).cast("array<long>")
    trials = 20_000
    draws = (
        spark.range(trials)
        .groupBy(draw_multivariate(counts, lit(4), col("id")))
        .count()
    )
    outcomes = draws.collect()
    assert len(outcomes) == 11
    for (a, b, c, d), observed in outcomes:
        expected = (
            trials * comb(5, a) * comb(0, b) * comb(3, c) * comb(2, d) / comb(10, 4)
        )
        assert abs(observed - expected) < 4 * expected**0.5


def test_large_draws_have_expected_mean_and_stddev(spark):
    successes, population, sample_size = (
        lit(n).cast("long") for n in (100_000, 400_000, 200_000)
    )
    draw = draw_hypergeometric(successes, population, sample_size, col("id")).alias(
        "draw"
    )
    mean, stddev = (
        spark.range(200).select(draw).agg(avg("draw"), F.stddev("draw")).first()
    )
    assert mean == pytest.approx(50_000, abs=40)
    assert stddev == pytest.approx((200_000 * 0.25 * 0.75 * 0.5) ** 0.5, rel=0.2)
