import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rehome.expected import expected_sql
from rehome.llm import lookups
from rehome.llm.batches import to_text_batch
from rehome.llm.combinations import LEVEL_SHIFT, JaccardConfig, frequency_level
from rehome.llm.jaccard_join import TaskSizes, jaccard_components, jaccard_join
from rehome.llm.numbering import ShingleSets
from rehome.llm.queries import resemblance_groups
from tests.llm.corpora import (
    colliding_words,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    reference_connected_components,
    shingles,
)
from tests.support import assert_matches_sql, assert_rows_equal, sample_site_path


def corpus():
    rng, (word_a, word_b) = random.Random(1), colliding_words()
    original = random_text(rng, 150)
    template = random_text(rng, 80)
    words = random_text(rng, 43).split()
    texts = [replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(150)]
    texts += [f"{template} {random_text(rng, rng.randint(3, 12))}" for _ in range(60)]
    mutated = random_text(rng, 135)
    texts += [
        mutated := replace_random_words(rng, mutated, 1).partition(" ")[2]
        for _ in range(25)
    ]
    texts += [random_text(rng, 50)] * 30 + [random_text(rng, 30) for _ in range(20)]
    # Boundary cases: 34 of 40 shared shingles is exactly at the threshold, and 28 of 34 is just below it.
    texts += [" ".join(words), " ".join(words[:37]), " ".join(words[:31])]
    texts += ["A b", "a\tB\n", "É b", "é b", "a b c d", "a a a a a", "a a a a"]
    texts += [word_a, word_b, f"{word_a} x y z {word_b} x y z"]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def similar_pairs_by_brute_force(texts, config):
    shingle_sets = {
        doc_id: shingles(text, config.shingle_words)
        for doc_id, text in sorted(texts.items())
    }
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if 0 < config.percent * union_size <= 100 * intersection_size:
            yield left_id, right_id, intersection_size, union_size


def tokens_from_frequencies(frequencies):
    return frequency_level(frequencies) << LEVEL_SHIFT | np.arange(
        len(frequencies), dtype=np.uint64
    )


def is_candidate_pair(config, *token_sets):
    (left, left_size), (right, right_size) = (
        (dict(zip(*config.signatures(*token_set))), token_set[1])
        for token_set in token_sets
    )
    return any(
        right_size <= left[signature] and left_size <= right[signature]
        for signature in left.keys() & right.keys()
    )


@pytest.mark.parametrize("size", [1, 4, 5, 13])
def test_shingle_counts_and_overlaps_are_exact(size):
    texts = [text for _, text in corpus()]
    shingle_sets = ShingleSets(to_text_batch(pa.array(texts)), size)
    expected = [shingles(text, size) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, expected)) and len(
        set(shingle_sets.hashes())
    ) == len(set().union(*expected))
    non_empty_indices = np.flatnonzero(shingle_sets.sizes)
    assert shingle_sets.overlaps(0, non_empty_indices).tolist() == [
        len(expected[0] & expected[i]) for i in non_empty_indices
    ]


@pytest.mark.parametrize("percent", [10, 50, 75, 85, 100])
@pytest.mark.parametrize("class_ends", [(), (32, 1024), (2, 4, 8)])
def test_sets_at_threshold_always_share_a_signature(percent, class_ends):
    rng = np.random.default_rng(percent)
    config = JaccardConfig(percent=percent, class_ends=class_ends)
    for union_size in [*range(1, 80), *rng.integers(80, 700, 40).tolist()]:
        tokens = np.sort(
            tokens_from_frequencies(
                rng.choice(rng.choice([2, 3, 6, 99, 9999], 2), union_size)
            )
        )
        num_unshared = union_size - config.least_overlap(union_size)
        # The worst case is when the rarest tokens are the unshared ones.
        for ordering in (tokens, rng.permutation(tokens)):
            is_left = rng.random(num_unshared) < rng.random()
            shared = ordering[num_unshared:]
            left = np.append(ordering[:num_unshared][is_left], shared)
            right = np.append(ordering[:num_unshared][~is_left], shared)
            assert is_candidate_pair(config, (left, len(left)), (right, len(right)))
            assert is_candidate_pair(config, (shared, len(left)), (right, len(right)))


def test_token_combinations_reduce_candidate_pairs_for_frequent_tokens():
    rng = np.random.default_rng(0)
    tokens = tokens_from_frequencies(np.full(1000, 5000))
    token_sets = [(rng.choice(tokens, 100, replace=False), 100) for _ in range(20)]
    single_token_candidates, combination_candidates = (
        sum(is_candidate_pair(config, *pair) for pair in combinations(token_sets, 2))
        for config in (JaccardConfig(class_ends=()), JaccardConfig())
    )
    assert combination_candidates < single_token_candidates / 3


def test_signature_count_is_linear_in_set_size():
    assert (
        len(
            JaccardConfig().signatures(
                tokens_from_frequencies(np.full(50_000, 5000)), 50_000
            )[0]
        )
        < 2 * 50_000
    )


def test_templated_pages_are_candidates_only_if_threshold_is_reachable():
    template = tokens_from_frequencies(np.full(146, 4000))
    assert not is_candidate_pair(JaccardConfig(), (template, 171), (template, 171))
    assert is_candidate_pair(JaccardConfig(), (template, 170), (template, 170))


@pytest.mark.parametrize(
    "sizes, broadcast_rows",
    [(TaskSizes(), lookups.BROADCAST_ROWS), (TaskSizes(400, 2000), 0)],
)
def test_components_match_brute_force(spark, monkeypatch, sizes, broadcast_rows):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    rows = corpus()
    config = JaccardConfig(4, 85, (3, 40))
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None}
    roots = reference_connected_components(
        texts, [pair[:2] for pair in similar_pairs_by_brute_force(texts, config)]
    )
    expected = [
        (doc_id, len(shingles(texts[doc_id], 4)), root)
        for doc_id, root in roots.items()
    ]
    assert_rows_equal(
        jaccard_components(documents(spark, rows), config, sizes), expected
    )


def test_join_returns_each_similar_pair_of_distinct_texts_once(spark):
    rows = corpus()
    config = JaccardConfig(4, 85, (3, 40))
    # Of the two texts with doc_id 999, 'a b' is kept because it has the greater SHA-256.
    result = jaccard_join(
        documents(spark, [*rows, (999, "a b"), (999, "one")]),
        config,
        TaskSizes(400, 9000),
    )
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None} | {999: "a b"}
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
        if shingles(text)
    }
    assert_rows_equal(
        result.members,
        [
            (doc_id, len(shingles(text, 4)), min_id_by_text.get(text, doc_id))
            for doc_id, text in texts.items()
        ],
    )
    assert_rows_equal(
        result.links,
        similar_pairs_by_brute_force(
            {doc_id: text for text, doc_id in min_id_by_text.items()}, config
        ),
    )


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_report_matches_expected_sql(spark):
    data_dir = sample_site_path("sf0.01")
    assert_matches_sql(
        resemblance_groups(spark, data_dir), data_dir, expected_sql(resemblance_groups)
    )
