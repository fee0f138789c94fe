"""End-to-end tests that run each stage on the previous stage's output. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from mealdesk.sources.workspace import materialize
from tests.llm.corpus import (
    make_edge_case_documents,
    make_prose,
    make_near_duplicate,
    table,
)

CLEAN = {1000 + n: make_prose(200 + n, 80) for n in range(400)}
TOXIC = {
    2000 + n: f"{make_prose(700 + n, 30)} stinkpot {make_prose(800 + n, 30)} dolt"
    for n in range(40)
}
DUPLICATE_DOCS = {
    3000: CLEAN[1001],
    3001: make_prose(900, 4_000),
    3002: make_near_duplicate(make_prose(900, 4_000), 1),
}
DUPLICATE_DOCS |= dict.fromkeys(range(3100, 3400), CLEAN[1002])
OBFUSCATED_DOCS = {4000: f"{make_prose(901, 50)} 5t1nkp0t and d o l t"}
FOOTER = "\nFollow us for more"


def write_corpus(spark, data_dir, rows):
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    table(spark, rows).withColumns(metadata_cols).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC] if rows]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts_by_id = {**CLEAN, **TOXIC, **DUPLICATE_DOCS, **OBFUSCATED_DOCS}
    rows = make_edge_case_documents() + [
        (i, text + FOOTER * (i % 2), "web") for i, text in texts_by_id.items()
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs[name] = docs.collect()
    return outputs


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_toxicity_filter_removes_only_toxic_documents(outputs):
    assert set(ids(outputs["input"]) - ids(outputs["toxicity"])) == {
        *TOXIC,
        *OBFUSCATED_DOCS,
    }


def test_line_dedup_removes_boilerplate_and_keeps_all_documents(outputs):
    rows = outputs["line_dedup"]
    assert ids(rows) == ids(outputs["toxicity"])
    assert {row.doc_id: row.text for row in rows if row.doc_id in CLEAN} == CLEAN
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    id_counts = ids(outputs["simhash_near_dedup"])
    assert set(id_counts.values()) == {1}
    assert {doc_id for doc_id in id_counts if doc_id in CLEAN | DUPLICATE_DOCS} == {
        *CLEAN,
        3001,
    }


def test_mixing_samples_unmodified_rows_at_most_twice(outputs):
    assert max(ids(outputs["source_mixing"]).values()) == 2
    assert set(outputs["source_mixing"]) <= set(outputs["simhash_near_dedup"])
    assert all(
        row.shard == row.n_lines == row.doc == "extra"
        for row in outputs["source_mixing"]
    )


def test_every_sampled_row_is_packed(outputs):
    first_pieces = [row for row in outputs["best_fit_packing"] if row.piece == 0]
    assert ids(first_pieces) == ids(outputs["source_mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
