import random
from collections import Counter

import pytest
import regex

from rehome.llm.fingerprints import (
    HEX_DIGITS,
    NUM_SAMPLES,
    TERM_PATTERN,
    fingerprint_texts,
    fingerprint_weights,
    fingerprint_similarity,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, uses_python_udf
from tests.support import create_df


def generalised_jaccard(left, right):
    terms = left.keys() | right.keys()
    return sum(min(left[t], right[t]) for t in terms) / sum(
        max(left[t], right[t]) for t in terms
    )


def signature_similarity(left, right):
    offsets = range(0, len(left), HEX_DIGITS)
    return sum(
        left[i : i + HEX_DIGITS] == right[i : i + HEX_DIGITS] for i in offsets
    ) / len(offsets)


def test_collision_rate_approximates_generalised_jaccard_for_float_weights(spark):
    rng = random.Random(0)
    base = Counter({term: rng.lognormvariate(0, 1.5) for term in range(40)})
    weighted_sets = [
        base,
        Counter({term: 3 * weight for term, weight in base.items()}),
        Counter(
            {term: weight * rng.uniform(0.5, 1.5) for term, weight in base.items()}
        ),
        Counter({term + 20: weight for term, weight in base.items()}),
        Counter({99: 1.0}),
    ]
    rows = [
        (key, term, weight)
        for key, weights in enumerate(weighted_sets)
        for term, weight in weights.items()
    ]
    rows += [(0, 77, 0.0), (0, 78, -1.0), (0, 79, None), (0, 0, base[0] / 2)]
    terms_df = spark.createDataFrame(rows, "id int, term int, weight double")
    fingerprints = dict(fingerprint_weights(terms_df, ["id"], samples=4000).collect())
    for key, weights in enumerate(weighted_sets):
        assert signature_similarity(
            fingerprints[0], fingerprints[key]
        ) == pytest.approx(generalised_jaccard(base, weights), abs=0.025)


def test_text_fingerprints_match_unpruned_term_frequency_fingerprints(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, num_words).title() + ", été. ÉTÉ"
        for num_words in (1, 20, 400, 5000)
    ]
    term_counts = [Counter(regex.findall(TERM_PATTERN, text.lower())) for text in texts]
    rows = [
        (doc_id, *entry)
        for doc_id, counts in enumerate(term_counts)
        for entry in counts.items()
    ]
    terms_df = create_df(
        spark, "doc_id bigint, word string, weight int", rows
    ).selectExpr("*", "xxhash64(word) AS term")
    unpruned_df = fingerprint_weights(terms_df, ["doc_id"])
    assert dict(
        fingerprint_texts(documents(spark, enumerate(texts))).collect()
    ) == dict(unpruned_df.collect())


def test_sample_is_recomputed_when_all_terms_are_pruned(spark):
    # Inflate the total weight to force a case that would otherwise take billions of texts to occur.
    rows = [
        (key or None, 9 * key + term, 1, 2**key)
        for key in range(20)
        for term in range(3)
    ]
    terms_df = create_df(spark, "id int, term int, weight int, total int", rows)
    unpruned_rows = fingerprint_weights(terms_df, ["id"]).collect()
    assert sorted(
        fingerprint_weights(terms_df, ["id"], total="total").collect(), key=str
    ) == sorted(unpruned_rows, key=str)


def test_edge_case_rows(spark):
    result_df = fingerprint_texts(documents(spark, edge_case_rows()))
    rows = result_df.collect()
    fingerprints = dict(rows)
    assert not uses_python_udf(result_df)
    assert (
        len(rows) == len(fingerprints)
        and fingerprints.keys() == dict(edge_case_rows()).keys()
    )
    assert {len(value) for value in fingerprints.values()} == {NUM_SAMPLES * HEX_DIGITS}
    assert (
        fingerprints[900] == fingerprints[901] == fingerprints[902] != fingerprints[904]
        and fingerprints[908] == fingerprints[909]
    )


def test_empty_input(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []


def test_similarity_counts_only_fully_matching_samples(spark):
    pairs_df = create_df(
        spark,
        "a string, b string",
        [("aaaabbbb", "aaaabbbb"), ("aaaabbbb", "aaaabbbc"), ("aaaa", "aaab")],
    )
    assert [
        similarity
        for (similarity,) in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [1, 0.5, 0]
