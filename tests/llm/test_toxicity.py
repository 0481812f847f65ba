import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rehome.llm.batches import ALPHANUMERIC, WordBatch, ngram_hashes, to_text_batch
from rehome.llm.crf import Chain, SpanTagger
from rehome.llm.queries import document_toxicity, read_table
from rehome.llm.toxicity import (
    _first_context_occurrences,
    drop_toxic,
    fit_on_documents,
    fit_on_spans,
    score_toxicity,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, to_document_rows
from tests.support import assert_rows_equal, create_df, sample_site_path

# Synthetic insults for testing: two whole words and one stem with several suffixes.
INSULTS = [
    "blorp",
    "quizzle",
    *(f"grumb{suffix}" for suffix in "ax ix ot ul ek yz".split()),
]

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        " ".join(f"{random_text(rng, 20)} {rng.choice(INSULTS)}" for _ in range(3))
        for _ in range(60)
    ]
    rows = [
        *enumerate(toxic_texts + [random_text(rng, 60) for _ in range(300)]),
        *edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(360)]
    labels += [(0, 1), (900, 1), (901, 0), (904, None), (None, 1)]
    return fit_on_documents(
        documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    tagger = SpanTagger(rng.normal(0, 2, 8).astype(np.float32), np.array([-0.5, 1.3]))
    chain = Chain(rng.integers(8, size=(2, length)), np.arange(length) % 4 != 0)
    tag_sequences = np.array(list(product((0, 1), repeat=length)))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    potentials = np.exp(
        tag_sequences @ (tagger.weights[chain.features].sum(0) - 0.5)
        + 1.3 * pairs @ chain.continues[1:]
    )
    unary_marginals, pairwise_marginals = tagger.marginals(chain)
    assert unary_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum(), rel=1e-5
    )
    assert pairwise_marginals == pytest.approx(
        potentials @ pairs / potentials.sum(), rel=1e-5
    )


def test_detects_spans_at_any_position_with_code_point_offsets(spark, model):
    rng = random.Random(1)
    texts = [
        "😀 été Blorp quizzle, then grumbov.",
        f"{random_text(rng, 50_000)} blorp",
        random_text(rng, 50_000),
    ]
    scored_rows = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in scored_rows
    ]
    assert span_texts == [["Blorp quizzle", "grumbov"], ["blorp"], []]
    assert [row.score >= 0.5 for row in scored_rows] == [True, True, False]


def test_fits_on_labeled_spans(spark):
    rng = random.Random(2)
    prefixes = [f"é {random_text(rng, 10)} " for _ in range(40)]
    rows = [
        (f"{prefix}blorp {random_text(rng, 5)}", [(len(prefix), len(prefix) + 5)])
        for prefix in prefixes
    ]
    rows += [(random_text(rng, 20), []), (None, []), ("blorp", None)]
    model = fit_on_spans(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: bigint, end: bigint>>"
        )
    )
    assert score_toxicity(
        documents(spark, [(1, "thanre blorp")]), model
    ).first().spans == [(7, 12)]


def test_fit_keeps_peak_driver_memory_below_twice_model_size(spark, model):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [
            (doc_id, random_text(rng, 1000) + " blorp" * (doc_id % 2))
            for doc_id in range(400)
        ],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(400)]
    )
    tracemalloc.start()
    try:
        fitted_model = fit_on_documents(docs_df, labels_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * model.tagger.weights.nbytes
    assert_rows_equal(
        drop_toxic(docs_df, fitted_model).select("doc_id"),
        [(doc_id,) for doc_id in range(0, 400, 2)],
    )


@pytest.mark.parametrize("length", [0, 1, 7, 500])
def test_context_hashes_span_chunk_boundaries(length):
    rng = np.random.default_rng(length)
    word_ids = rng.integers(4, size=length, dtype=np.int32)
    toxic_mask = rng.random(length) < 0.5
    context_hashes = ngram_hashes(np.pad(word_ids, 1).astype(np.uint64), 3) + toxic_mask
    assert (
        _first_context_occurrences(word_ids, toxic_mask, step=7).tolist()
        == np.unique(context_hashes, return_index=True)[1].tolist()
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs_df = documents(spark, [*edge_case_rows(), (1, "you blorp, you quizzle")])
    assert_rows_equal(drop_toxic(docs_df, model), to_document_rows(edge_case_rows()))
    assert_rows_equal(
        score_toxicity(docs_df, model)
        .filter("doc_id IN (900, 901)")
        .select("score", "spans"),
        [(0.0, [])] * 2,
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_drops_nothing_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "blorp blorp")])
    assert (
        drop_toxic(
            docs_df, fit_on_documents(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 1
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    folder = sample_site_path("sf0.1")
    predictions_df = (
        document_toxicity(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.85 * actual_positives
        and true_positives >= 0.9 * predicted_positives
    )


def test_scores_match_brute_force_and_drop_threshold_is_inclusive(spark, model):
    rng, (bias, transition_weight) = random.Random(5), model.tagger.transitions
    texts = [
        " ".join(
            rng.choice([*INSULTS, *random_text(rng, 30).split()]) for _ in range(8)
        )
        for _ in range(20)
    ]
    docs_df = documents(spark, enumerate(texts))
    scored_rows = score_toxicity(docs_df, model).collect()
    for row in scored_rows:
        features = Chain.of(
            WordBatch(to_text_batch(pa.array([row.text])), ALPHANUMERIC)
        ).features
        tag_sequences = np.array(list(product((0, 1), repeat=8)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(1)
        potentials = np.exp(
            tag_sequences @ (model.tagger.weights[features].sum(0) + bias)
            + transition_weight * pair_counts
        )
        evidence = ((potentials @ tag_sequences / potentials.sum()) ** 2).sum()
        assert row.score == pytest.approx(
            1 - 0.5 ** (evidence / model.tolerance), abs=1e-5
        )
    max_score = max(row.score for row in scored_rows)
    retained_ids = [(row.doc_id,) for row in scored_rows if row.score < max_score]
    assert_rows_equal(
        drop_toxic(docs_df, model, max_score).select("doc_id"), retained_ids
    )
