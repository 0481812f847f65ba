"""End-to-end tests for the corpus pipeline. The toxic term and email address are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rehome.llm.queries import read_table
from rehome.runtime import checkpoint
from tests.llm.corpora import edge_case_rows, random_text
from tests.support import create_arrow_table, assert_rows_equal

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def write_corpus(data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    tables = {
        "documents": create_arrow_table(DOCUMENT_COLUMNS, rows),
        "labels": create_arrow_table({"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": create_arrow_table(
            {"item_id": "bigint", "text": "string"}, benchmark_items
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and the output rows of each stage, keyed by stage name."""
    rng = random.Random(0)
    benchmark_text = random_text(rng, 30)
    texts = {doc_id: random_text(rng, 60) for doc_id in range(200)}
    texts |= {
        doc_id: f"{random_text(rng, 9)} blorp {random_text(rng, 9)} blorp {random_text(rng, 9)}"
        for doc_id in range(20)
    }
    texts |= {
        300: texts[50],
        301: f"{texts[50]} more",
        302: f"{texts[51][:90]} {benchmark_text}",
        303: "é ann@post.example ok",
    }
    rows = [
        *texts.items(),
        *edge_case_rows(),
        (904, "another text under a repeated id"),
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )

    docs_df = read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS row", "2 AS place", "3 AS leaks", "4 AS spans"
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_removes_toxic_documents(results):
    assert_rows_equal(
        results["toxicity"],
        [row for row in results["input"] if row.doc_id not in range(20)],
    )


def test_keeps_one_row_per_duplicate_group(results):
    retained_rows = {
        row for row in results["toxicity"] if row.doc_id not in (300, 301, 909, None)
    }
    assert_rows_equal(
        results["near_duplicates"],
        [row for row in retained_rows if row.doc_id != 904 or row.text == "one"],
    )


def test_removes_contaminated_documents(results):
    assert_rows_equal(
        results["decontamination"],
        [row for row in results["near_duplicates"] if row.doc_id != 302],
    )


def test_redacts_pii(results):
    redacted_row = (303, "é [EMAIL] ok", None, "web", 12, 1, 2, 3, 4)
    assert_rows_equal(
        results["personal_data"],
        [
            redacted_row if row.doc_id == 303 else row
            for row in results["decontamination"]
        ],
    )


def test_packs_all_remaining_documents(results):
    packed_doc_ids = [
        (chunk.doc_id,) for chunk in results["packing"] if chunk.start == 0
    ]
    assert_rows_equal(
        packed_doc_ids, [(row.doc_id,) for row in results["personal_data"]]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
