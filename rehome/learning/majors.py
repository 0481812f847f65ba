"""Suggest additional majors based on their co-occurrence in other scholarships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from rehome.learning.text import HOLDOUT_MODULUS
from rehome.operators.keys import assign_ids
from rehome.operators.lookups import count_children
from rehome.operators.reshape import union_batches
from rehome.operators.sequences import top_per_group
from rehome.operators.skew import (
    checkpoint_with_hot_keys,
    hot_keys,
    salted_join,
    grid_salted_join,
)
from rehome.plans.labels import decode_majors
from rehome.runtime import checkpoint, shuffle_partitions
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import MAJOR_CODES

# Fixed-point scales: for each of its codes, a node splits NODE_WEIGHT across its other codes, and each code splits
# CODE_WEIGHT across its co-occurring codes. Integer sums are order-independent, which keeps suggestions deterministic.
NODE_WEIGHT, CODE_WEIGHT = 1 << 20, 1 << 30

# Broadcast threshold: this many code pairs take about 20 MB as a hash table.
BROADCAST_PAIRS = 250_000


def suggest_majors(
    spark: SparkSession, source: Location, places: int = 5, hold_out: bool = True
) -> DataFrame:
    """Suggest the most likely additional majors for each node that already has majors.

    Candidates are scored by co-occurrence with each of the node's codes on other nodes. Popularity breaks ties and
    fills any remaining slots. A node that lists nearly every major carries little signal about any pair, so its pairs
    are down-weighted. The model is a sparse table of observed pairs, so the code lookup table can be any size.

    With ``hold_out``, every fifth node with multiple codes has one code held out from both training and
    scoring. The hit rate on that ``hidden_code`` measures model quality.
    """
    site = Site(spark, source)
    node_codes = (
        decode_majors(site, "code")
        .groupBy("nid")
        .agg(expr("sort_array(collect_set(code)) AS codes"))
    )
    is_held_out = (
        f"{bool(hold_out)} AND nid % {HOLDOUT_MODULUS} = 0 AND size(codes) > 1"
    )
    holdout_code_expr = f"if({is_held_out}, codes[int(pmod(nid DIV {HOLDOUT_MODULUS}, size(codes)))], NULL)"
    nodes, hot_lists = checkpoint_with_hot_keys(
        node_codes.selectExpr("*", f"{holdout_code_expr} AS hidden_code")
        .selectExpr(
            "nid", "hidden_code", "array_except(codes, array(hidden_code)) AS visible"
        )
        .withColumn("list", expr("md5(array_join(visible, ','))")),
        "list",
    )
    # Nodes with the same codes get the same suggestions, so score each distinct list once, keyed by its smallest nid.
    code_lists = checkpoint(
        nodes.groupBy("list", "visible")
        .agg(expr("min(nid) AS first"), expr("count(1) AS nodes"))
        .repartition(shuffle_partitions(spark), "first")
    )
    ranking = _rank_by_popularity(site, nodes)
    top_candidates = top_per_group(
        _score_candidates(code_lists, ranking, places),
        ["first"],
        "score DESC, rank",
        places,
    )
    suggestions = top_candidates.join(
        code_lists.select("first", "list"), "first"
    ).selectExpr("list", "place", "code AS suggested_code")
    return salted_join(nodes, suggestions, "list", hot_lists).select(
        "nid", "place", "suggested_code", "hidden_code"
    )


def _rank_by_popularity(site: Site, nodes: DataFrame) -> DataFrame:
    """Rank every ``code`` in the lookup table by node count, with ``rank`` 1 for the most frequent."""
    node_codes = nodes.selectExpr("nid", "explode(visible) AS code")
    code_counts = count_children(
        site[MAJOR_CODES].select("code"), node_codes, "code", "nid", "nodes"
    )
    return assign_ids(
        code_counts.selectExpr("code", "-nodes AS rarity"), "rank", ["rarity", "code"]
    ).drop("rarity")


def _compute_affinities(code_lists: DataFrame, ranking: DataFrame) -> DataFrame:
    """For each ``listed`` code, return every co-occurring ``code`` with its ``rank`` and normalized ``score``."""
    weight_expr = f"nodes * greatest({NODE_WEIGHT} DIV (size(visible) - 1), 1)"
    listed_codes = code_lists.filter("size(visible) > 1").selectExpr(
        "visible", f"{weight_expr} AS weight", "explode(visible) AS listed"
    )
    pairs = listed_codes.selectExpr(
        "listed", "explode(visible) AS code", "weight"
    ).filter("listed != code")
    pair_weights, hot_codes = checkpoint_with_hot_keys(
        pairs.groupBy("listed", "code").agg(expr("sum(weight) AS weight")), "code"
    )
    totals = pair_weights.groupBy("listed").agg(
        expr(f"sum(weight) + {NODE_WEIGHT} AS total")
    )
    enriched_pairs = salted_join(
        salted_join(pair_weights, totals, "listed", hot_codes),
        ranking,
        "code",
        hot_codes,
    )
    return checkpoint(
        enriched_pairs.selectExpr(
            "listed", "code", "rank", f"ceil(weight / total * {CODE_WEIGHT}) AS score"
        )
    )


def _join_affinities(listed_codes: DataFrame, affinities: DataFrame) -> DataFrame:
    """Join each row to all codes that co-occur with its ``listed`` code.

    Each code has many pairs, so the rows replicated to salt a hot key far outnumber the original pairs. Spark ignores
    this replication when choosing a broadcast join. A small model is therefore broadcast without salting, and a large
    one is never broadcast.
    """
    if affinities.count() <= BROADCAST_PAIRS:
        return listed_codes.join(broadcast(affinities), "listed")
    return grid_salted_join(
        listed_codes,
        affinities.hint("merge"),
        "listed",
        hot_keys(listed_codes, "listed"),
    )


def _score_candidates(
    code_lists: DataFrame, ranking: DataFrame, places: int
) -> DataFrame:
    """Score the codes missing from each list, drawn from co-occurring codes and enough popular ones to fill ``places``."""
    affinities = _compute_affinities(code_lists, ranking)
    # Partition by list so that its scores are produced in one task and partially aggregated before the shuffle.
    code_lists = code_lists.select("first", "visible").repartition(
        shuffle_partitions(code_lists.sparkSession), "first"
    )
    listed_codes = code_lists.selectExpr("first", "explode(visible) AS listed")
    ranks = code_lists.selectExpr(
        "first", f"explode(sequence(1L, size(visible) + {int(places)})) AS rank"
    )
    # Spark's size estimate ignores the explode, so set the join strategy explicitly to avoid broadcasting the ranks.
    if ranking.count() <= BROADCAST_PAIRS:
        popular_codes = ranks.join(broadcast(ranking), "rank")
    else:
        popular_codes = salted_join(
            ranks, ranking.hint("merge"), "rank", hot_keys(ranks, "rank")
        )
    candidate_dfs = [
        _join_affinities(listed_codes, affinities).drop("listed"),
        popular_codes.withColumn("score", lit(0)),
        listed_codes.selectExpr("first", "listed AS code", "true AS is_listed"),
    ]
    aggregations = [
        expr("sum(score) AS score"),
        expr("min(rank) AS rank"),
        expr("count(is_listed) AS listings"),
    ]
    return (
        union_batches(candidate_dfs)
        .groupBy("first", "code")
        .agg(*aggregations)
        .filter("listings = 0")
    )
