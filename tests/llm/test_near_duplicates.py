import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import greatest, least

from rehome.llm import lookups, near_duplicates
from rehome.llm.batches import iter_text_batches
from rehome.llm.components import connected_components
from rehome.llm.minhash import (
    CirculantSketcher,
    BucketMember,
    MinHashConfig,
    find_nearest_candidates,
)
from rehome.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from rehome.operators import membership
from tests.llm.corpora import (
    colliding_words,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    reference_connected_components,
    shingles,
    to_document_rows,
)
from tests.support import assert_rows_equal, create_df


def groups_by_brute_force(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0
        < 75 * len(shingle_sets[a] | shingle_sets[b])
        <= 100 * len(shingle_sets[a] & shingle_sets[b])
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in reference_connected_components(
            shingle_sets, similar_pairs
        ).items()
    ]


def test_signature_is_the_minimum_under_each_circular_shift():
    sketcher = CirculantSketcher(MinHashConfig(bands=4, band_rows=2, universe_bits=5))
    items = np.array([1, 7, 30, 31], np.uint64)
    expected = [
        np.roll(sketcher.values, -shift)[sketcher.scatter[items]].min()
        for shift in range(8)
    ]
    assert sketcher.signature(items << np.uint64(59)).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    sketcher = CirculantSketcher(MinHashConfig(bands=500))
    items = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    matches = sketcher.signature(items[:2400]) == sketcher.signature(items[600:])
    assert matches.mean() == pytest.approx(0.6, abs=0.04)


def test_bitmap_filter_has_no_false_negatives_across_widths():
    words = random_text(random.Random(0), 90).split()
    texts = [" ".join(words[:length]) for length in range(1, 90)]
    sketches = (
        CirculantSketcher(MinHashConfig())
        .sketch(next(iter_text_batches(pa.array(texts))))
        .to_pylist()
    )
    members = [
        BucketMember(i, i, sketch["n_shingles"], sketch["bitmap"])
        for i, sketch in enumerate(sketches)
    ]
    candidate_pairs = {
        (candidate.doc_id, probe.doc_id)
        for probe, candidate, _ in find_nearest_candidates(members, members, 75, 99)
    }
    shingle_sets = list(map(shingles, texts))
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(89), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_components_are_independent_of_task_size(spark, links_per_task):
    rng = random.Random(0)
    edges = [sorted(rng.sample(range(-10, 50), 2), reverse=True) for _ in range(45)] + [
        [3, 3]
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(-10, 50), edges).items()
        if node != root
    ]
    edge_lookup = lookups.Lookup(
        create_df(spark, "high bigint, low bigint", edges).coalesce(2)
    )
    assert_rows_equal(connected_components(edge_lookup, links_per_task).rows, expected)


def test_groups_match_brute_force_when_buckets_span_many_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    original = random_text(rng, 120)
    words = random_text(rng, 40).split()
    texts = [replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(120)]
    mutated = random_text(rng, 100)
    texts += [mutated := replace_random_words(rng, mutated, 2) for _ in range(25)]
    texts += [random_text(rng, 50)] * 40 + [random_text(rng, 30) for _ in range(20)]
    texts += [
        " ".join(words[:31]),
        " ".join(words),
        " ".join(words[:23]),
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        "a b c d e",
    ]
    template, (word_a, word_b) = random_text(rng, 60), colliding_words()
    texts += [f"{template} {random_text(rng, rng.randint(8, 25))}" for _ in range(60)]
    texts += [word_a, word_b, f"{word_a} w x y z {word_b} w x y z"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_rows_equal(
        group_near_duplicates(documents(spark, rows), block_size=4),
        groups_by_brute_force(rows),
    )


@pytest.mark.parametrize("filter_words", [1, 3, membership.MAX_FILTER_WORDS])
def test_deduplication_is_independent_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(2)
    texts = [random_text(rng, 20) for _ in range(60)]
    retained_rows = [
        *enumerate(texts),
        (200, None),
        (201, ""),
        (202, "the greater text"),
    ]
    dropped_rows = [
        *enumerate(texts[:50], 100),
        (0, texts[0]),
        (202, "a lesser text"),
        (None, "without an id"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, retained_rows + dropped_rows)),
        to_document_rows(retained_rows),
    )


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    rng = random.Random(3)
    original_propose = near_duplicates._propose
    pair_counts = []

    def propose_spy(tiles_df, *args):
        sizes_df = tiles_df.groupBy(
            "bucket", least("block", "facing"), greatest("block", "facing")
        ).count()
        pair_counts[-1] += sizes_df.selectExpr(
            "coalesce(sum(count * count), 0)"
        ).first()[0]
        return original_propose(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_propose", propose_spy)
    template = random_text(rng, 150)
    for num_pages in (4000, 16_000):
        pages = [f"{template} {random_text(rng, 50)}" for _ in range(num_pages)]
        pair_counts.append(0)
        groups_df = group_near_duplicates(
            documents(
                spark, enumerate([*pages, replace_random_words(rng, pages[7], 3)])
            )
        )
        assert_rows_equal(
            groups_df.filter("NOT kept").select("doc_id", "component_id"),
            [(num_pages, 7)],
        )
    assert pair_counts[1] < 5 * pair_counts[0]


def test_large_component_is_not_replicated_per_block_of_non_members(spark):
    members_df = spark.range(428).selectExpr(
        "id AS doc_id", "7 AS bucket", "428 AS size", "if(id < 400, 0, id) component"
    )
    multi_component_df = near_duplicates._find_multi_component_buckets(
        members_df, 4
    ).join(members_df, "bucket")
    tiles = defaultdict(list)
    for row in near_duplicates._build_all_pairs_tiles(multi_component_df, 4).collect():
        tiles[row.block, row.facing].append(row.doc_id)
    assert sum(map(len, tiles.values())) < 2 * 428
    covered_pairs = {
        (a, b)
        for (block, other_block), ids in tiles.items()
        for a in ids
        for b in tiles.get((other_block, block), ())
    }
    assert covered_pairs >= {(a, b) for a in range(400, 428) for b in range(a)}


def test_tiles_are_built_once_per_pass(spark, monkeypatch):
    original_checkpoint = lookups.checkpoint_measured
    plans = []

    def checkpoint_spy(df, **metrics):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(lookups, "checkpoint_measured", checkpoint_spy)
    rng = random.Random(4)
    original = random_text(rng, 100)
    rows = [
        *enumerate(
            replace_random_words(rng, original, num_edits)
            for num_edits in (0, 1, 1, 2, 4, 6)
        )
    ]
    assert_rows_equal(
        group_near_duplicates(documents(spark, rows)), groups_by_brute_force(rows)
    )
    # Buckets are exploded twice: once for their largest components and once for the rest.
    assert max(plan.count("Generate inline(") for plan in plans) == 2


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
