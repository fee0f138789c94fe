"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random
import zlib

import pytest
from pyspark.sql.functions import col

from mealdesk.llm.deobfuscation import deobfuscate_text
from mealdesk.llm.tables import read_corpus_table
from mealdesk.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    make_edge_case_documents,
    make_prose,
    make_near_duplicate,
    table,
)

INSULTS = ["stinkpot", "blockhead", "dolt", "witless"]
LABEL_SCHEMA = "doc_id long, toxic int"
OBFUSCATION_CASES = {
    "you 5t1nkp0t!": "you stinkpot!",
    "(B10CKH3@D)": "(blockhead)",
    "w!tle$$, no": "witless, no",
    "that d o l t, there": "that dolt, there",
    "s.t.i.n.k.p.o.t": "stinkpot",
    "b - l - o - c - k - h - e - a - d": "blockhead",
    "stiiiiinkpoooot and witlessssss": "stinkpot and witless",
    "ddoolltt": "dolt",
    "d 0 0 0 l 7": "dolt",
    "st*nkpot block_head": "stinkpot blockhead",
}


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = make_prose(seed, 60).split(" ")
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


TRAINING_DOCS = [
    (n, make_toxic_text(n) if n % 4 == 0 else make_prose(n, 60), None)
    for n in range(600)
]
# Add many near-duplicates of one toxic text. The model must not learn its benign words as toxic.
TRAINING_DOCS += [
    (n, make_near_duplicate(make_toxic_text(0), n), None) for n in range(600, 800, 4)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, *_ in TRAINING_DOCS]


@pytest.fixture(scope="module")
def model(spark):
    labels = TRAINING_LABELS + TRAINING_LABELS[:9] + [(None, 1), (1, None), (10**6, 1)]
    return ToxicityModel.train(
        table(spark, TRAINING_DOCS), table(spark, labels, LABEL_SCHEMA)
    )


def apply_to_texts(spark, transform, texts):
    df = table(spark, enumerate(texts), "place long, text string")
    return [
        row[1] for row in sorted(df.select("place", transform(col("text"))).collect())
    ]


def test_deobfuscates_words_and_preserves_plain_text(spark, model):
    plain = [make_prose(1, 500), "Call 555 0123 at 10:45, it's $3.50!!"]
    plain += EDGE_CASE_TEXTS[1:5] + EDGE_CASE_TEXTS[7:9]
    texts = [*OBFUSCATION_CASES, *plain, None]
    actual = apply_to_texts(
        spark, lambda text: deobfuscate_text(text, model.characters), texts
    )
    assert actual == [*OBFUSCATION_CASES.values(), *plain, ""]


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    toxic = [
        f"{make_prose(1, 40)} {text} {make_prose(2, 40)}" for text in OBFUSCATION_CASES
    ]
    toxic += [make_prose(3, 50_000) + " «Dolt»/STINKPOT", "a1" * 5_000 + " dolt"]
    assert min(apply_to_texts(spark, model.score, toxic)) >= 0.5


def test_keeps_clean_and_edge_case_documents(spark, model):
    rows = make_edge_case_documents()
    docs = table(spark, rows + [(1, make_toxic_text(1_000), "b")])
    scores = score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        r.held_out == (r.doc_id is not None and is_held_out(r.doc_id)) for r in scores
    )
    expected = [(doc_id, 0) for doc_id, *_ in rows] + [(1, 1)]
    assert to_sorted_tuples(
        (row.doc_id, row.predicted) for row in scores
    ) == to_sorted_tuples(expected)
    assert_same_rows(drop_toxic(docs, model), table(spark, rows))


def test_training_ignores_held_out_labels(spark, model):
    flipped = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in TRAINING_LABELS
    ]
    retrained = ToxicityModel.train(
        table(spark, TRAINING_DOCS[::-1]), table(spark, flipped, LABEL_SCHEMA)
    )
    assert retrained.lexicon == model.lexicon


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    untrained = ToxicityModel.train(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(table(spark, []), untrained).isEmpty()
    assert apply_to_texts(spark, untrained.score, [None, "d0lt"]) == [0.25, 0.25]


def test_held_out_precision_and_recall(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    rows = (
        toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
