import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rehome.expected import expected_sql
from rehome.llm import max_sketches
from rehome.llm.batches import to_text_batch
from rehome.llm.lexical_search import search
from rehome.llm.max_sketches import (
    TopKDocuments,
    MaxSketches,
    Bm25Scorer,
    TermCounts,
    WeightedQueries,
)
from rehome.llm.numbering import hash_words
from rehome.llm.queries import benchmark_neighbours
from tests.llm.corpora import (
    WORDS,
    colliding_words,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, sample_site_path


def count_terms(text):
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
    )


def ranking_by_brute_force(rows, items, places):
    docs = [
        (doc_id, count_terms(text))
        for doc_id, text in rows
        if doc_id is not None and count_terms(text)
    ]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def compute_bm25(query, terms):
        length_norm = 75 + 25 * terms.total() * len(docs) // total_terms
        shared_terms = query.keys() & terms.keys()
        return sum(
            query[t]
            * idf[t]
            * (10**9 * terms[t] // (1000 * terms[t] + 12 * length_norm))
            for t in shared_terms
        )

    for item_id, query in ((item_id, count_terms(text)) for item_id, text in items):
        top_docs = sorted(
            (-compute_bm25(query, terms), doc_id) for doc_id, terms in docs
        )[:places]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        )


def queries(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def counted(texts):
    return TermCounts(to_text_batch(pa.array(texts)))


@pytest.mark.parametrize("coordinates", [1, max_sketches.COORDINATES_PER_TERM])
def test_sketches_give_upper_bounds_on_exact_scores(monkeypatch, coordinates):
    monkeypatch.setattr(max_sketches, "COORDINATES_PER_TERM", coordinates)
    monkeypatch.setattr(max_sketches, "LOOKUPS_AT_ONCE", 7)
    rng = random.Random(0)
    term_counts = counted(
        [random_text(rng, rng.choice([0, 1, 9, 80, 700])) for _ in range(60)]
    )
    impacts = np.random.default_rng(0).integers(1, 1_000_001, len(term_counts.cells))
    impact_matrix = np.zeros((len(term_counts.vocabulary), 60), np.int64)
    impact_matrix[term_counts.term, term_counts.text] = impacts
    weights = np.arange(len(impact_matrix)) % 5
    query_offsets = np.array([0, 1, 1, 30, len(impact_matrix)])
    exact_scores = np.array(
        [
            weights[start:end] @ impact_matrix[start:end]
            for start, end in zip(query_offsets, query_offsets[1:])
        ]
    )
    assert (
        MaxSketches(term_counts, impacts).upper_bounds(
            hash_words(term_counts.vocabulary), weights, query_offsets
        )
        >= exact_scores
    ).all()


def test_upper_bounds_prune_most_documents_before_rescoring():
    rng = random.Random(1)
    query_terms = counted([random_text(rng, 20) for _ in range(10)])
    texts = [random_text(rng, 60) for _ in range(2000)]
    top_docs = TopKDocuments(
        WeightedQueries(
            query_terms,
            np.full(len(query_terms.vocabulary), 3000),
            2000,
            120_000,
            Bm25Scorer(),
        ),
        5,
    )
    top_docs.challenge(np.arange(2000), to_text_batch(pa.array(texts)))
    assert (top_docs.scores > 0).all() and top_docs.rescored < 0.05 * 10 * 2000


@pytest.mark.parametrize("places, block_bytes", [(20, 1 << 20), (3, 30_000)])
def test_rankings_match_brute_force(spark, places, block_bytes):
    rng, (word_a, word_b) = random.Random(2), colliding_words()
    texts = (
        [random_text(rng, rng.choice([3, 40, 300])) for _ in range(300)]
        + ["tied, Tied TIED"] * 40
        + [word_a]
    )
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (999, random_text(rng, 400_000))]
    rng.shuffle(rows)
    query_texts = [random_text(rng, rng.randint(1, 12)) for _ in range(280)] + [
        " ".join(WORDS["north"] + WORDS["south"])
    ]
    query_texts += [
        "tied tied",
        "ONE least",
        "İstanbul σας",
        word_a,
        word_b,
        "unheard",
        "?!",
        "",
        None,
        edge_case_rows()[8][1],
    ]
    items = list(enumerate(query_texts))
    edge_case_items = [(0, query_texts[0]), (1, ""), (None, "one")]
    result_df = search(
        documents(spark, rows),
        queries(spark, items + edge_case_items),
        places,
        block_bytes=block_bytes,
    )
    assert_rows_equal(result_df, ranking_by_brute_force(rows, items, places))


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, items):
    assert search(documents(spark, rows), queries(spark, items)).collect() == []


def test_report_matches_expected_sql(spark):
    data_dir = sample_site_path("sf0.01")
    assert_matches_sql(
        benchmark_neighbours(spark, data_dir),
        data_dir,
        expected_sql(benchmark_neighbours),
    )
