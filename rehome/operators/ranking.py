"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint_measured


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute ``(node, in_links, out_links, score)`` from ``node`` rows and distinct ``(origin, node)`` links.

    A node's adjacency list is stored in one row, since its outgoing links all come from a single page.
    In-degree is unbounded: contributions are partially aggregated before the shuffle.

    A dangling node distributes its score across all nodes. The score not propagated along links is therefore
    a uniform ``base``, derived from the scores summing to 1. This lets the iterations track only nodes with
    outgoing links, at one shuffle and no join per iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    node_count = max(nodes.count(), 1)
    adjacency = (
        links.groupBy("origin")
        .agg(expr("collect_list(node) AS targets"))
        .toDF("node", "targets")
    )
    ranks, counts = checkpoint_measured(
        adjacency.selectExpr("*", "0D AS gain"), senders="count(1)"
    )
    gain = expr("coalesce(sum(share), 0) AS gain")

    def compute_contribs(ranks: DataFrame, base: float) -> DataFrame:
        contrib_expr = f"{float(damping)!r}D * ({base!r}D + gain) / size(targets)"
        return ranks.selectExpr("explode(targets) AS node", f"{contrib_expr} AS share")

    def iterate(ranks: DataFrame, base: float) -> DataFrame:
        grouped = union_batches([ranks, compute_contribs(ranks, base)]).groupBy("node")
        state_aggs = expr("any_value(targets, true) AS targets"), expr(
            "sum(gain) AS earlier_gain"
        )
        return grouped.agg(*state_aggs, gain).dropna()

    def next_base(base: float, total_gain: float | None) -> float:
        return (
            1 - damping * (base * counts["senders"] + (total_gain or 0))
        ) / node_count

    # A checkpoint's total gain determines the base one iteration ahead, so only checkpoint every second iteration.
    base, totals = 1 / node_count, {"gain": 0}
    for _ in range((iterations - 1) // 2):
        mid_base = next_base(base, totals["gain"])
        next_ranks = iterate(iterate(ranks, base), mid_base)
        ranks, totals = checkpoint_measured(
            next_ranks, replaces=ranks, halfway="sum(earlier_gain)", gain="sum(gain)"
        )
        base = next_base(mid_base, totals["halfway"])
    if iterations % 2 == 0:
        next_ranks, base = iterate(ranks, base), next_base(base, totals["gain"])
        ranks, totals = checkpoint_measured(
            next_ranks, replaces=ranks, gain="sum(gain)"
        )

    return (
        union_batches(
            [
                nodes,
                ranks.selectExpr("node", "size(targets) AS out_links"),
                compute_contribs(ranks, base),
            ]
        )
        .groupBy("node")
        .agg(
            expr("count(share) AS in_links"),
            expr("coalesce(sum(out_links), 0) AS out_links"),
            gain,
        )
        .selectExpr(
            "node",
            "in_links",
            "out_links",
            f"{next_base(base, totals['gain'])!r}D + gain AS score",
        )
    )
