"""Cycle detection and subtree aggregation for hierarchies of arbitrary depth.

For shallow hierarchies, the transitive closure is the cheapest approach. It grows quadratically with the
length of a chain or cycle, so deep hierarchies use pointer jumping with one row per node instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rehome.operators.graphs import reachable, reachable_from
from rehome.operators.skew import (
    checkpoint_with_hot_keys,
    hot_keys_from_sketch,
    null_safe_isin,
    key_frequency_sketch,
    salted_join,
)
from rehome.runtime import checkpoint, checkpoint_measured

# Depth at which to switch from the transitive closure to pointer jumping.
DEEP = 64


def compute_subtree_weights(nodes: DataFrame, hot: Sequence = ()) -> DataFrame:
    """Return ``(node, below)``, where ``below`` is the total weight of the node and its descendants.

    ``nodes`` has one ``(node, up, weight)`` row per node, and ``hot`` lists the most frequent ``up`` values. A node
    that leads into a cycle contributes once to each node on it. Nodes with a total of 0 are omitted.
    """
    closure = reachable(
        nodes.filter("up IS NOT NULL").selectExpr("node", "up AS reached"),
        hot,
        give_up_at=DEEP,
    )
    if closure is None:
        return (
            _traverse_to_roots(nodes, hot)
            .filter("below > 0")
            .selectExpr("node", "below")
        )
    node_weights = nodes.filter("weight > 0").selectExpr("node", "weight")
    descendant_weights = (
        closure.filter("node != reached")
        .join(node_weights, "node")
        .selectExpr("reached AS node", "weight")
    )
    return (
        descendant_weights.unionByName(node_weights)
        .groupBy("node")
        .agg(expr("sum(weight) AS below"))
    )


def find_cycles(steps: DataFrame) -> DataFrame:
    """Return ``(node, loop_id, loop_size)`` for each node on a cycle, given ``(node, reached)`` edges.

    Nodes are grouped into strongly connected components, each identified by its smallest node.
    """
    steps, hubs, hot = checkpoint_with_hot_keys(steps, "node", "reached")
    # A hub (high out-degree node) would inflate the closure by pairing all its descendants with all its ancestors.
    closure = None if hubs else reachable(steps, hot, give_up_at=DEEP)
    return (
        _with_cycle_id_and_size(_find_long_cycle_members(steps, hubs, hot))
        if closure is None
        else _group_mutually_reachable(closure)
    )


def _find_contracted_cycle_members(steps: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for cycle members after chain contraction. Cycles through hubs are extracted first."""
    steps, hubs, hot = checkpoint_with_hot_keys(steps, "node", "reached")
    if not hubs:
        return _group_mutually_reachable(reachable(steps, hot)).selectExpr(
            "node", "loop_id AS label"
        )
    members = checkpoint(_find_hub_cycle_members(hubs, steps, hot))
    remaining_edges = steps.filter(~null_safe_isin("node", hubs)).join(
        members, "node", "left_anti"
    )
    return members.unionByName(_find_contracted_cycle_members(remaining_edges))


def _with_cycle_id_and_size(members: DataFrame) -> DataFrame:
    members, hot_labels = checkpoint_with_hot_keys(members, "label")
    components = members.groupBy("label").agg(
        expr("min(node) AS loop_id"), expr("count(1) AS loop_size")
    )
    return salted_join(members, components, "label", hot_labels).drop("label")


def _find_hub_cycle_members(
    hubs: Sequence, steps: DataFrame, hot: Sequence
) -> DataFrame:
    """Return ``(node, label)`` for nodes that both reach and are reachable from the same hub."""
    ancestors = reachable_from(hubs, steps, hubs)
    descendants = reachable_from(
        hubs, steps.selectExpr("reached AS node", "node AS reached"), hot
    )
    return (
        ancestors.join(descendants, ["start", "node"])
        .groupBy("node")
        .agg(expr("min(start) AS label"))
    )


def _group_mutually_reachable(closure: DataFrame) -> DataFrame:
    mutual_pairs = closure.join(
        closure.selectExpr("reached AS node", "node AS reached"),
        ["node", "reached"],
        "left_semi",
    )
    return mutual_pairs.groupBy("node").agg(
        expr("min(reached) AS loop_id"), expr("count(1) AS loop_size")
    )


def _find_long_cycle_members(
    steps: DataFrame, hubs: Sequence, hot: Sequence
) -> DataFrame:
    """Return ``(node, label)`` for cycle members, with one label per strongly connected component.

    A branch node has multiple outgoing edges. Contract the chains between branch nodes into single edges,
    find the cycles among the branch nodes, then add back the chains that lie on those cycles.
    """
    chains = checkpoint(
        steps.groupBy("node").agg(
            expr("if(min(reached) = max(reached), min(reached), NULL) AS up")
        )
    )
    chain_roots = _traverse_to_roots(chains.selectExpr("*", "0L AS weight"), hot)
    unbranched_members = chain_roots.filter("loop IS NOT NULL").selectExpr(
        "node", "loop AS label"
    )

    branch_edges = salted_join(
        steps, chains.filter("up IS NULL"), "node", hubs, "left_semi"
    )
    contracted_edges, hot_roots = checkpoint_with_hot_keys(
        salted_join(
            branch_edges,
            chain_roots.selectExpr("node AS reached", "top").dropna(),
            "reached",
            hot,
        ),
        "top",
    )
    branch_labels = _find_contracted_cycle_members(
        contracted_edges.selectExpr("node", "top AS reached").distinct()
    )
    root_labels = checkpoint(branch_labels.selectExpr("node AS top", "label"))
    labeled_edges = salted_join(
        contracted_edges, root_labels.toDF("node", "left_loop"), "node", hubs
    )
    cycle_edges = salted_join(labeled_edges, root_labels, "top", hot_roots).filter(
        "label = left_loop"
    )
    entry_nodes = cycle_edges.selectExpr("reached AS node", "1L AS weight").distinct()
    visited = _traverse_to_roots(
        chains.join(entry_nodes, "node", "left").fillna({"weight": 0}), hot
    ).filter("below > 0")
    branched_members = salted_join(
        visited.selectExpr("node", "top"), root_labels, "top", hot_roots
    ).drop("top")
    return unbranched_members.unionByName(branched_members)


def _traverse_to_roots(nodes: DataFrame, hot: Sequence) -> DataFrame:
    """Compute ``(node, top, loop, below)`` from ``(node, up, weight)`` rows by pointer jumping.

    ``top`` is the node's root, if it has one; ``loop`` is the smallest node of its cycle, if it is on one.
    After k iterations, ``jump`` is the ancestor 2^k hops up, ``lowest`` is the smallest node on the path before
    that ancestor, and ``below`` is the total weight of nodes fewer than 2^k hops down.
    """
    state = nodes.selectExpr(
        "node",
        "up AS jump",
        "coalesce(up, node) AS top",
        "node AS lowest",
        "weight AS below",
    )
    prev_target_count = None
    while True:
        ancestor_state = state.selectExpr(
            "node AS jump", "struct(jump, top, lowest) AS ahead"
        )
        incoming_weights = state.groupBy(expr("jump AS node")).agg(
            expr("sum(below) AS arriving")
        )
        state, metrics = checkpoint_measured(
            salted_join(state, ancestor_state, "jump", hot, "left")
            .join(incoming_weights, "node", "left")
            .selectExpr(
                "node",
                "ahead.jump AS jump",
                "coalesce(ahead.top, top) AS top",
                "least(ahead.lowest, lowest) AS lowest",
                "coalesce(try_add(below, arriving), below) AS below",
                "arriving IS NOT NULL AS landed_on",
                "ahead.lowest < lowest AS lowered",
                "ahead.lowest AS lowest_ahead",
            ),
            replaces=state,
            landings="count_if(landed_on)",
            lowered="count_if(lowered)",
            census=key_frequency_sketch("jump"),
        )
        hot = hot_keys_from_sketch(nodes.sparkSession, metrics["census"])
        # The set of jump targets shrinks each iteration until only cycle members remain.
        if metrics["landings"] == prev_target_count and not metrics["lowered"]:
            break
        prev_target_count = metrics["landings"]

    # Weights on a cycle were counted repeatedly. Recompute its total from all nodes that lead into it.
    rootless_nodes = state.filter("jump IS NOT NULL").join(nodes, "node")
    cycle_weights = rootless_nodes.groupBy(expr("lowest_ahead AS loop")).agg(
        expr("sum(weight) AS below")
    )
    cycle_nodes = state.filter("landed_on").selectExpr("node", "lowest AS loop")
    cycle_nodes, hot_cycles = checkpoint_with_hot_keys(cycle_nodes, "loop")
    non_cycle_nodes = state.filter("NOT landed_on").selectExpr(
        "node", "if(jump IS NULL, top, NULL) AS top", "below"
    )
    return non_cycle_nodes.unionByName(
        salted_join(cycle_nodes, cycle_weights, "loop", hot_cycles),
        allowMissingColumns=True,
    )
