"""Traversal of graphs of arbitrary depth that may contain cycles.

Traversals from all nodes use path doubling, so a depth of a thousand takes ten iterations.
Each iteration is checkpointed and collects metrics to check convergence and detect new hot keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rehome.operators.lookups import filter_referenced
from rehome.operators.reshape import union_batches
from rehome.operators.skew import (
    hot_keys_from_sketch,
    null_safe_isin,
    key_frequency_sketch,
    salted_join,
)
from rehome.runtime import checkpoint_measured


def reachable(
    edges: DataFrame, hot: Sequence = (), give_up_at: float = math.inf
) -> DataFrame | None:
    """Compute the transitive closure as ``(node, reached)`` pairs with their shortest-path ``distance``.

    ``edges`` holds distinct ``(node, reached)`` pairs, and ``hot`` lists nodes with a very high in-degree.
    A node on a cycle reaches itself. Each iteration extends only the pairs at the current maximum distance,
    so each path is generated once rather than once per split point.

    Return None if the traversal stops early because a distance has reached ``give_up_at``.
    """
    closure = edges.selectExpr("node", "reached", "1 AS distance")
    stride = 1
    while True:
        frontier = closure.filter(f"distance = {stride}").selectExpr(
            "node", "reached AS via"
        )
        extensions = closure.selectExpr(
            "node AS via", "reached", f"distance + {stride} AS distance"
        )
        extended_paths = salted_join(frontier, extensions, "via", hot).drop("via")
        stride *= 2
        closure, metrics = checkpoint_measured(
            closure.unionByName(extended_paths)
            .groupBy("node", "reached")
            .agg(expr("min(distance) AS distance")),
            replaces=closure,
            extendable=f"count_if(distance = {stride})",
            census=key_frequency_sketch("reached"),
        )
        if not metrics["extendable"]:
            return closure
        if stride >= give_up_at:
            return None
        hot = hot_keys_from_sketch(edges.sparkSession, metrics["census"])


def reachable_from(
    start_nodes: Sequence, edges: DataFrame, hot: Sequence = ()
) -> DataFrame:
    """Return all reachable ``(start, node)`` pairs by breadth-first search from a few start nodes.

    Each iteration advances one hop. ``hot`` lists nodes with a very high out-degree.
    """
    visited = edges.filter(null_safe_isin("node", start_nodes)).selectExpr(
        "node AS start", "reached AS node", "true AS is_new"
    )
    while True:
        successors = salted_join(
            edges, visited.filter("is_new"), "node", hot
        ).selectExpr("start", "reached AS node", "is_new")
        visited, metrics = checkpoint_measured(
            successors.unionByName(visited.withColumn("is_new", lit(False)))
            .groupBy("start", "node")
            .agg(expr("every(is_new) AS is_new")),
            replaces=visited,
            new="count_if(is_new)",
        )
        if not metrics["new"]:
            return visited.drop("is_new")


def resolve_chains(edges: DataFrame, dead_end: str) -> DataFrame:
    """Follow each node's path to its end in a graph with at most one outgoing edge per node.

    ``edges`` and the result have one row per ``node``:

    - ``reached``: the edge's target or, in the result, the end of the path;
    - ``hops``: the edge weight, summed along the path;
    - ``trail``: a string, concatenated along the path from end to start;
    - ``outcome``: set on terminal edges, otherwise null. A path takes the outcome of its last edge,
      or ``dead_end`` if it reaches a node without a row. It stays null if the path enters a cycle.

    ``edges`` is read several times, so checkpoint it if it is expensive to compute.
    """
    spark = edges.sparkSession
    terminal_edges = edges.filter("outcome IS NOT NULL")
    nonterminal_edges = edges.filter("outcome IS NULL")
    # Most paths end after one edge. Include those in the iterations only if another path leads to them.
    referenced_terminals = filter_referenced(
        terminal_edges, nonterminal_edges.selectExpr("reached AS node"), "node"
    )
    metric_exprs = {
        "unfinished": "count_if(outcome IS NULL)",
        "census": key_frequency_sketch("reached"),
    }
    paths, metrics = checkpoint_measured(
        nonterminal_edges.unionByName(referenced_terminals), **metric_exprs
    )

    resolved = [paths.filter("outcome IS NOT NULL")]
    prev_unresolved_count = None
    paths = paths.filter("outcome IS NULL")
    # A terminating path has a node at every smaller distance from its end. So once an iteration resolves
    # no paths, all remaining paths lead into cycles.
    while metrics["unfinished"] not in (0, prev_unresolved_count):
        prev_unresolved_count = metrics["unfinished"]
        successors = union_batches([paths, *resolved]).selectExpr(
            "node AS reached", "struct(reached, hops, trail, outcome) AS ahead"
        )
        extended_paths = salted_join(
            paths,
            successors,
            "reached",
            hot_keys_from_sketch(spark, metrics["census"]),
            "left",
        )
        paths, metrics = checkpoint_measured(
            extended_paths.withColumn("outcome", lit(dead_end)).selectExpr(
                "node",
                "coalesce(ahead.reached, reached) AS reached",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "concat_ws('', ahead.trail, trail) AS trail",
                "if(ahead IS NULL, outcome, ahead.outcome) AS outcome",
            ),
            **metric_exprs,
        )
        resolved.append(paths.filter("outcome IS NOT NULL"))
        paths = paths.filter("outcome IS NULL")
    return union_batches([terminal_edges, *resolved[1:], paths])
