"""Tests for quality metrics, and the policy decisions and ablations based on rule bitmasks."""

import unicodedata
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import avg, col

from mealdesk.llm.quality import (
    BASE,
    RULES,
    STANDARD,
    STRICT,
    ablate_rules,
    apply_policy,
    build_quality_table,
    compare_policies,
    document_quality,
    evaluate_rules,
)
from mealdesk.llm.tables import read_corpus_table
from mealdesk.llm.text_measures import compute_text_metrics
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    make_prose,
    table,
    split_on_whitespace,
)

# Deliberately corrupted texts, each mapped to the standard policy rules it fails.
QUALITY_CASES = {
    make_prose(1, 100): "",
    make_prose(2, 20): "",
    make_prose(2, 19): "too_short",
    None: "too_short",
    make_prose(3, 30, 99) + " " + make_prose(3, 30, 99): "repeated_passages",
    make_prose(4, 60).replace(" ", "# "): "symbols",
    "\nMenu\nHome\n".join(make_prose(n, 4) for n in range(20)): "repeated_lines",
    " ".join(
        f"{word}ish" * 9 for word in make_prose(5, 40, 99).split()
    ): "odd_word_length",
    make_prose(6, 60).upper(): "capitals",
    " ".join(f"no{n}" for n in range(1000, 1060)): "few_letters",
    " ".join(f"{word} {word}" for word in make_prose(7, 40).split()): "stutter",
    make_prose(8, 60).upper().replace(" ", "| "): "symbols,capitals",
}


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        sum(unicodedata.category(char) == "Lu" for char in chars),
        sum(unicodedata.ucd_3_2_0.category(char)[0] not in "LM" for char in chars),
        sum(left == right for left, right in pairwise(words)),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs = table(spark, [(n, text, None) for n, text in enumerate(QUALITY_CASES)])
    return build_quality_table(docs, str(tmp_path_factory.mktemp("quality") / "ledger"))


def test_text_metrics_match_reference(spark):
    texts = ["a " * n for n in (7, 8, 9, 20_000)] + [
        "a b c d e f g h x a b c d e f g h y z"
    ]
    texts += ["x\n \n \nx\nx\r\nx \n \n ", *QUALITY_CASES]
    rows = make_edge_case_documents() + [(1, text, None) for text in texts]
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text, _ in rows]
    assert to_sorted_tuples(
        compute_text_metrics(table(spark, rows)).collect()
    ) == to_sorted_tuples(expected)


def test_each_rule_flags_expected_documents(ledger):
    decisions = (
        apply_policy(ledger).orderBy("doc_id").select("failed_rules", "kept", "policy")
    )
    assert decisions.collect() == [
        (rules, not rules, "prose-v2") for rules in QUALITY_CASES.values()
    ]


def test_ablation_counts_documents_failing_only_one_rule(ledger):
    ablations = {row.rule: row for row in ablate_rules(ledger).collect()}
    assert set(ablations) == set(STANDARD.rules)
    for name, row in ablations.items():
        exclusive_failures = [
            text for text, rules in QUALITY_CASES.items() if rules == name
        ]
        assert row.failing == sum(
            name in rules.split(",") for rules in QUALITY_CASES.values()
        )
        assert row.documents_regained == len(exclusive_failures)
        assert row.words_regained == sum(
            len(split_on_whitespace(text)) for text in exclusive_failures
        )
    assert ablations["symbols"][-2:] == (0, 1 << RULES["capitals"].bit)


def test_compares_policies_using_only_quality_table(ledger):
    def get_transitions(old, new):
        return to_sorted_tuples(
            row[:3] for row in compare_policies(ledger, old, new).collect()
        )

    assert get_transitions(BASE, STANDARD) == [
        (False, False, 3),
        (True, False, 7),
        (True, True, 2),
    ]
    assert get_transitions(STANDARD, STRICT) == [
        (False, False, 10),
        (True, False, 1),
        (True, True, 1),
    ]


def test_rejects_stale_quality_table_until_rules_are_reevaluated(ledger):
    stale_df = evaluate_rules(ledger, {name: RULES[name] for name in BASE.rules})
    with pytest.raises(SparkRuntimeException, match="lacks rules of prose-v2"):
        apply_policy(stale_df).collect()
    assert apply_policy(evaluate_rules(stale_df)).filter("kept").count() == 2


def test_empty_input_returns_empty_quality_table(spark):
    empty_df = build_quality_table(table(spark, []))
    assert apply_policy(empty_df).isEmpty() and ablate_rules(empty_df).isEmpty()


def test_standard_policy_agrees_with_quality_labels(spark, medium_dir):
    decisions = document_quality(spark, medium_dir).filter("NOT base_failed")
    labelled = decisions.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
