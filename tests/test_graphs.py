"""Tests for the graph and set similarity operators, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from rehome import runtime
from rehome.operators import loops, neighbours, subtrees
from rehome.operators.graphs import resolve_chains, reachable
from rehome.operators.loops import DEEP, find_cycles, compute_subtree_weights
from rehome.operators.neighbours import APPROXIMATION_RATIO, find_nearest_sets
from rehome.operators.overlaps import BLOCK_SIZE, find_overlapping_sets
from tests.support import assert_rows_equal, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def chain_edges(*nodes):
    return list(zip(nodes, nodes[1:], strict=False))


def shortest_distances(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    distances = {}
    for start in list(adjacency):
        frontier, distance = adjacency[start], 1
        while frontier:
            distances.update({(start, node): distance for node in frontier})
            frontier = {
                dst
                for node in frontier
                for dst in adjacency[node]
                if (start, dst) not in distances
            }
            distance += 1
    return distances


# A long chain, a long cycle with a tail, an even-length cycle and a self-loop.
SINGLE_PARENT_EDGES = [
    *chain_edges(*range(1, DEEP + 30)),
    *chain_edges(*range(190, 200), *range(300 + DEEP, 290, -1), 300 + DEEP),
    *chain_edges(500, 501, 502, 503, 500),
    *chain_edges(601, 600, 600),
]

# The same graph with multi-parent nodes: a shortcut edge, a path between two cycles, and overlapping cycles.
MULTI_PARENT_EDGES = [
    *SINGLE_PARENT_EDGES,
    *[(3, 40), (503, 195)],
    *chain_edges(*range(700, 720), 705),
    *chain_edges(710, 690, 691, 692, 702),
    *chain_edges(691, 800, 801, 1),
]


def test_reachable_finds_shortest_distances(spark):
    result_df = reachable(
        create_df(spark, "node bigint, reached bigint", MULTI_PARENT_EDGES)
    )
    assert_rows_equal(
        result_df,
        [
            (*pair, distance)
            for pair, distance in shortest_distances(MULTI_PARENT_EDGES).items()
        ],
    )


# Two high-degree nodes in the same cycle, a third outside any cycle, and a separate cycle.
HIGH_DEGREE_EDGES = [
    *[(hub, parent) for hub in (50, 51, 52) for parent in range(100, 140)],
    *chain_edges(100, 7, 8, 50),
    *chain_edges(101, 51),
    *chain_edges(102, 300, 301, 300),
    *chain_edges(400, 401, 52),
]


def check_cycles(spark, edges):
    distances = shortest_distances(edges)
    components = defaultdict(list)
    for src, dst in distances:
        if (dst, src) in distances:
            components[src].append(dst)
    cycles_df = find_cycles(create_df(spark, "node bigint, reached bigint", edges))
    assert_rows_equal(
        cycles_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def check_weight_below(spark, edges):
    parents = {parent: None for _, parent in edges} | dict(edges)
    expected = Counter()
    for node, ancestor in {
        *shortest_distances(edges),
        *zip(parents, parents, strict=True),
    }:
        expected[ancestor] += node % 3
    nodes_df = create_df(
        spark,
        "node bigint, up bigint, weight bigint",
        [(node, parent, node % 3) for node, parent in parents.items()],
    )
    assert_rows_equal(compute_subtree_weights(nodes_df), (+expected).items())


def random_graphs(parent_counts):
    """Return the edges of hundreds of small disjoint graphs, sampling each node's parent count from `parent_counts`."""
    rng, edges = random.Random(0), set()
    for base_id in range(0, 30_000, 100):
        nodes = range(base_id, base_id + rng.randint(1, 30))
        edges |= {
            (node, rng.choice(nodes))
            for node in nodes
            for _ in range(rng.choice(parent_counts))
        }
    return sorted(edges)


@pytest.mark.parametrize(
    "steps", [MULTI_PARENT_EDGES, HIGH_DEGREE_EDGES], ids=["deep", "hubs"]
)
def test_find_cycles_matches_brute_force(spark, steps):
    check_cycles(spark, steps)


def test_subtree_weights_in_deep_hierarchy(spark):
    check_weight_below(spark, SINGLE_PARENT_EDGES)


def test_deep_hierarchy_algorithm_matches_brute_force_on_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(loops, "DEEP", 2)
    check_cycles(spark, random_graphs([0, 1, 1, 1, 1, 1, 1, 1, 2, 3]))
    check_weight_below(spark, random_graphs([0, *[1] * 15]))


def test_high_degree_node_in_long_cycle_needs_few_materializations(spark, monkeypatch):
    scratch_calls = []
    original_scratch_path = runtime.scratch_path
    monkeypatch.setattr(
        runtime,
        "scratch_path",
        lambda *args: scratch_calls.append(args) or original_scratch_path(*args),
    )
    edges = [
        *chain_edges(*range(1000), 0),
        *[(0, parent) for parent in range(2000, 2400)],
    ]
    cycles_df = find_cycles(create_df(spark, "node bigint, reached bigint", edges))
    assert_rows_equal(cycles_df, [(node, 0, 1000) for node in range(1000)])
    assert len(scratch_calls) <= 40


def count_subtrees(spark, nodes, edges, items):
    return subtrees.subtree_counts(
        create_df(spark, "node bigint", [(node,) for node in nodes]),
        create_df(spark, "node bigint, reached bigint", edges),
        create_df(spark, "item bigint, node bigint", items),
    )


def test_subtree_counts_match_brute_force_on_random_graphs(spark):
    rng = random.Random(1)
    edges = random_graphs([0, *[1] * 12, 2, 3])
    nodes = [
        base_id + offset for base_id in range(0, 30_000, 100) for offset in range(1, 30)
    ]
    items = {
        (base_id + rng.randrange(9), base_id + rng.randrange(30))
        for base_id in [*range(0, 30_000, 100)] * 16
    }
    subtree_nodes = {node: {node} for node in nodes}
    direct_items = defaultdict(set)
    for node, ancestor in shortest_distances(edges):
        subtree_nodes.get(ancestor, set()).add(node)
    for item, node in items:
        direct_items[node].add(item)
    expected = [
        (
            n,
            len(subtree_nodes[n]) - 1,
            len(direct_items[n]),
            len(set().union(*(direct_items[d] for d in subtree_nodes[n]))),
        )
        for n in nodes
    ]
    assert_rows_equal(count_subtrees(spark, nodes, edges, items), expected)


def test_subtree_counts_generate_no_ancestor_pairs_for_chain(spark, monkeypatch):
    closure_dfs = []
    monkeypatch.setattr(
        subtrees,
        "reachable",
        lambda *args: closure_dfs.append(reachable(*args)) or closure_dfs[-1],
    )
    items = [(node // 2, node) for node in range(300)]
    counts_df = count_subtrees(spark, range(300), chain_edges(*range(300)), items)
    assert_rows_equal(
        counts_df, [(node, node, 1, node // 2 + 1) for node in range(300)]
    )
    assert [df.count() for df in closure_dfs] == [0]


def test_resolve_chains_resolves_all_acyclic_paths(spark):
    rows = [(src, dst, 1, f"<{src}", None) for src, dst in SINGLE_PARENT_EDGES] + [
        (900, 901, 1, "<900", None)
    ]
    root = DEEP + 29
    schema = "node bigint, reached bigint, hops int, trail string, outcome string"
    chains = resolve_chains(
        create_df(spark, schema, [*rows, (root, root, 0, f"<{root}", "top")]),
        dead_end="lost",
    ).collect()
    expected = [
        (
            n,
            root,
            root - n,
            "".join(f"<{node}" for node in range(root, n - 1, -1)),
            "top",
        )
        for n in range(1, root + 1)
    ]
    assert_rows_equal(
        [chain for chain in chains if chain.outcome],
        [*expected, (900, 901, 1, "<900", "lost")],
    )
    assert len(chains) == len(rows) + 1


def create_memberships_df(spark, sets):
    return create_df(
        spark,
        "owner bigint, member bigint",
        [(owner, member) for owner in sets for member in sets[owner]],
    )


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_overlaps_are_exact_with_high_frequency_members(spark):
    rng = random.Random(0)
    sets = {
        owner: {rng.randrange(3, 150) for _ in range(3)}
        | {member for member in (0, 1, 2) if rng.random() < 0.6}
        for owner in range(4 * BLOCK_SIZE)
    }
    sets[1000] = set(range(150))
    pairs = [
        (a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 2
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), jaccard(sets[a], sets[b])) for a, b in pairs
    ]
    assert_rows_equal(
        find_overlapping_sets(create_memberships_df(spark, sets)), expected
    )


def sparse_sets(chance):
    sets = {
        owner: {0, *[int(chance.paretovariate(0.5)) for _ in range(owner % 6)]}
        for owner in range(400)
    }
    return (
        sets
        | {
            1000 + offset: set(range(offset, 3 * BLOCK_SIZE + offset))
            for offset in range(3)
        }
        | {2000: {-1}}
    )


def dense_sets(chance):
    return {
        owner: set(chance.sample(range(14), chance.randint(2, 9)))
        for owner in range(600)
    }


@pytest.mark.parametrize("make_sets", [sparse_sets, dense_sets])
def test_nearest_sets_approximate_exact_top_k(spark, make_sets):
    sets = make_sets(random.Random(0))
    matches = defaultdict(list)
    for row in sorted(
        find_nearest_sets(create_memberships_df(spark, sets), 5).collect(),
        key=lambda row: row.place,
    ):
        assert (
            row.owner != row.other
            and row.jaccard == jaccard(sets[row.owner], sets[row.other]) > 0
        )
        matches[row.owner].append((-row.jaccard, row.other))
        assert row.place == len(matches[row.owner]) <= 5
    assert all(rows == sorted(set(rows)) for rows in matches.values())

    optimal_total = sum(
        sum(sorted(jaccard(sets[a], sets[b]) for b in sets if b != a)[-5:])
        for a in sets
    )
    assert (
        -sum(neg_similarity for rows in matches.values() for neg_similarity, _ in rows)
        >= 0.93 * optimal_total
    )


def check_similarity_at_each_rank(spark, sets):
    """Assert that each owner (indexed from 0) gets at least APPROXIMATION_RATIO of the optimal similarity at every rank."""
    membership = np.zeros((len(sets), 1 + max(map(max, sets))), np.float32)
    for owner, members in enumerate(sets):
        membership[owner, list(members)] = 1
    sizes = membership.sum(1)
    actual = np.zeros((len(sets), 5))
    for owner, neighbour, similarity, rank in find_nearest_sets(
        create_memberships_df(spark, dict(enumerate(sets))), 5
    ).collect():
        assert owner != neighbour and similarity == jaccard(
            sets[owner], sets[neighbour]
        )
        actual[owner, rank - 1] = similarity
    for owners in np.array_split(np.arange(len(sets)), len(sets) // 500 + 1):
        intersections = membership[owners] @ membership.T
        intersections[np.arange(len(owners)), owners] = 0
        optimal = np.sort(
            np.partition(
                intersections / (sizes[owners, None] + sizes - intersections), -5
            )[:, -5:]
        )[:, ::-1]
        assert (actual[owners] >= APPROXIMATION_RATIO * optimal - 1e-6).all()


@pytest.mark.parametrize(
    "owners, sizes, members", [(1500, [64, 65, 80, 200], 400), (20_000, [10], 100)]
)
def test_nearest_sets_meet_approximation_ratio_with_many_large_sets(
    spark, owners, sizes, members
):
    rng = random.Random(0)
    check_similarity_at_each_rank(
        spark,
        [set(rng.sample(range(members), rng.choice(sizes))) for _ in range(owners)],
    )


def test_nearest_sets_meet_approximation_ratio_above_array_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ARRAY_MEMBERS", 6)
    monkeypatch.setattr(neighbours, "TILE_SETS", 40)
    check_similarity_at_each_rank(
        spark, [*dense_sets(random.Random(1)).values(), *[{1, 2, 3}] * 50, {20}]
    )
