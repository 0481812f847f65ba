"""Distinct counts over the subtrees of a hierarchy that allows multiple parents and cycles.

Upward paths merge only at nodes with multiple children and diverge only at nodes with multiple parents. Each
non-branching chain is therefore contracted into one segment, and the transitive closure is computed on segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rehome.operators.graphs import resolve_chains, reachable
from rehome.operators.loops import find_cycles
from rehome.operators.reshape import union_batches
from rehome.operators.sequences import with_sequence_columns
from rehome.operators.skew import checkpoint_with_hot_keys, hot_keys, salted_join
from rehome.runtime import checkpoint


def subtree_counts(nodes: DataFrame, steps: DataFrame, items: DataFrame) -> DataFrame:
    """For each of ``nodes``, count its ``descendants``, its ``own`` items and its subtree's ``total`` distinct items.

    ``steps`` holds distinct child-to-parent ``(node, reached)`` edges, and ``items`` distinct ``(item, node)`` pairs.
    """
    steps, hot_children, hot_parents = checkpoint_with_hot_keys(
        steps, "node", "reached"
    )
    segments, long_segments = _build_segments(nodes, steps, hot_parents)
    # An edge that is not internal to a segment runs from the top of one to the bottom of another, or of the same one.
    outgoing = salted_join(
        steps,
        segments.filter("depth = 0").select("node", "segment"),
        "node",
        hot_children,
    )
    edges = salted_join(
        outgoing,
        segments.selectExpr("node AS reached", "segment AS above"),
        "reached",
        hot_parents,
    )
    edges, hot = checkpoint_with_hot_keys(
        edges.selectExpr("segment AS node", "above AS reached").distinct(), "reached"
    )
    ancestors = reachable(edges, hot).selectExpr("node AS segment", "reached AS above")

    items, hot_items, hot_nodes = checkpoint_with_hot_keys(items, "item", "node")
    direct_items, hot_segments = checkpoint_with_hot_keys(
        salted_join(_with_item_weights(items, hot_items), segments, "node", hot_nodes)
        .groupBy("item", "weight", "segment")
        .agg(expr("max_by(node, struct(depth, node)) AS node")),
        "segment",
    )
    # An item counts from its deepest node in a segment upwards, or for the whole segment if rolled up from below.
    rolled_up_items = salted_join(
        direct_items, ancestors, "segment", hot_segments
    ).selectExpr("item", "weight", "above AS segment")
    item_counts = checkpoint(
        union_batches([direct_items, rolled_up_items])
        .groupBy("item", "weight", "segment")
        .agg(expr("if(count(node) = count(1), min(node), NULL) AS node"))
        .groupBy("segment", "node")
        .agg(expr("sum(weight) AS weight"))
    )

    lengths = segments.groupBy("segment").agg(expr("count(1) AS length"))
    descendant_lengths = salted_join(
        ancestors, lengths, "segment", hot_keys(ancestors, "segment")
    ).selectExpr(
        "above AS segment",
        "if(segment = above, 0, length) AS length",
        "segment = above AS is_loop",
    )
    per_segment = (
        union_batches([lengths, descendant_lengths, item_counts.filter("node IS NULL")])
        .groupBy("segment")
        .agg(
            expr("sum(length) AS nodes"),
            expr("any(is_loop) AS is_loop"),
            expr("sum(weight) AS throughout"),
        )
    )
    per_node = (
        union_batches(
            [
                segments,
                item_counts.dropna().drop("segment"),
                items,
                nodes.selectExpr("node", "true AS is_asked"),
            ]
        )
        .groupBy("node")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("segment", "depth", "weight", "is_asked")
            ],
            expr("count(item) AS own"),
        )
        .filter("segment IS NOT NULL")
        .withColumn("height", -col("depth"))
    )
    totals = with_sequence_columns(
        per_node,
        "segment",
        "height",
        long_segments,
        weight="coalesce(weight, 0)",
        owners=per_segment,
    )
    return totals.filter("is_asked").selectExpr(
        "node",
        "nodes - 1 - if(is_loop, 0, depth) AS descendants",
        "own",
        "position + coalesce(throughout, 0) AS total",
    )


def _build_segments(
    nodes: DataFrame, steps: DataFrame, hot_parents: Sequence
) -> tuple[DataFrame, list]:
    """Return each node's ``segment`` (the id of its top node) and ``depth`` within it, plus the hot segment keys.

    A cycle with no branches forms one segment, with every node at depth 0.
    """
    degrees = checkpoint(
        union_batches([nodes, steps, steps.selectExpr("reached AS node", "1 AS child")])
        .groupBy("node")
        .agg(
            expr("if(count(reached) = 1, min(reached), NULL) AS up"),
            expr("count(child) AS children"),
        )
    )
    single_child_nodes = degrees.filter("children = 1").selectExpr(
        "node AS up", "node AS onward"
    )
    chains = salted_join(
        degrees, single_child_nodes, "up", [None, *hot_parents], "left"
    ).selectExpr(
        "node",
        "coalesce(onward, node) AS reached",
        "int(onward IS NOT NULL) AS hops",
        "'' AS trail",
        "if(onward IS NULL, 'top', NULL) AS outcome",
    )
    paths = resolve_chains(checkpoint(chains), dead_end="top")
    segments = paths.filter("outcome IS NOT NULL").selectExpr(
        "node", "reached AS segment", "hops AS depth"
    )
    unresolved = paths.filter("outcome IS NULL").select("node")
    if not unresolved.isEmpty():
        cycles = find_cycles(
            degrees.join(unresolved, "node").selectExpr("node", "up AS reached")
        )
        segments = segments.union(cycles.selectExpr("node", "loop_id", "0"))
    return checkpoint_with_hot_keys(segments, "segment")


def _with_item_weights(items: DataFrame, hot: Sequence) -> DataFrame:
    """Add a ``weight``, collapsing each node's single-node items into one row since they roll up identically."""
    stats = items.groupBy("item").agg(
        expr("min(node) AS node"), expr("count(1) AS nodes")
    )
    single_node = (
        stats.filter("nodes = 1")
        .groupBy("node")
        .agg(expr("min(item) AS item"), expr("count(1) AS weight"))
    )
    multi_node = stats.filter("nodes > 1").selectExpr("item", "1L AS weight")
    return salted_join(items, multi_node, "item", hot).unionByName(single_node)
