"""Rewrite and analyze the internal links in node bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, split, when

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.paths import NODE_LINK_PATTERN, extract_linked_ids
from rehome.operators.ranking import page_rank
from rehome.operators.skew import checkpoint_with_hot_keys, salted_join
from rehome.plans.posts import (
    PUBLISHED,
    migrated_nodes,
    classify_nodes,
    post_nodes,
    with_current_text,
    with_post_name,
)
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import NODES, REVISIONS


def _extract_links(site: Site, nodes: DataFrame) -> DataFrame:
    """Return one row per link in the nodes' current revisions: ``place``, raw ``written`` id and ``target_nid``.

    Links are extracted before the join to avoid shuffling the bodies.
    """
    revision_links = (
        site[REVISIONS]
        .filter("contains(body, '/node/')")
        .select("vid", extract_linked_ids("body").alias("ids"))
    )
    node_links = salted_join(nodes, revision_links, "vid", site.hot_keys(NODES, "vid"))
    links = node_links.selectExpr(*nodes.columns, "posexplode(ids) AS (place, written)")
    return links.selectExpr("*", "bigint(written) AS target_nid")


def rewrite_internal_links(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rewrite links in post bodies from the old node URLs to the new post names.

    A link is left unchanged and counted as ``unresolved`` if its target is not migrated to a post or has no name.
    """
    site = Site(spark, source, config)
    nodes = migrated_nodes(site).selectExpr("nid", "vid")
    post_names = with_post_name(site, post_nodes(site).selectExpr("nid")).filter(
        "post_name != ''"
    )
    links, hot_keys = checkpoint_with_hot_keys(
        _extract_links(site, nodes.drop("nid").distinct()), "target_nid"
    )
    href_expr = (
        """coalesce('href="/' || post_name || '/"', 'href="/node/' || written || '"')"""
    )
    # collect_list is bounded: it holds the links of a single body, so it is no larger than the output row.
    replacements = (
        salted_join(
            links,
            post_names.withColumnRenamed("nid", "target_nid"),
            "target_nid",
            hot_keys,
            "left",
        )
        .groupBy("vid")
        .agg(
            expr(
                f"sort_array(collect_list(struct(place, {href_expr} AS href))).href AS hrefs"
            ),
            expr("count(post_name) AS rewritten"),
            expr("count_if(post_name IS NULL) AS unresolved"),
        )
    )
    posts = salted_join(
        with_current_text(site, nodes),
        replacements,
        "vid",
        site.hot_keys(NODES, "vid"),
        "left",
    )
    rewritten_body_expr = "array_join(zip_with(pieces, hrefs, (piece, href) -> concat_ws('', piece, href)), '')"
    return posts.withColumn(
        "pieces", when(isnotnull("hrefs"), split("body", NODE_LINK_PATTERN))
    ).selectExpr(
        "nid AS id",
        f"coalesce({rewritten_body_expr}, body, '') AS post_content",
        "coalesce(rewritten, 0) AS rewritten",
        "coalesce(unresolved, 0) AS unresolved",
    )


def find_broken_links(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find links in published posts that will be broken on the new site.

    ``reason`` describes the link target: 'absent', 'other_type', 'no_revision' or 'private'.
    """
    site = Site(spark, source, config)
    published = (
        migrated_nodes(site)
        .filter(f"status = {PUBLISHED}")
        .selectExpr("nid AS id", "vid")
    )
    links, hot_keys = checkpoint_with_hot_keys(
        _extract_links(site, published)
        .groupBy("id", "target_nid")
        .agg(expr("count(1) AS occurrences")),
        "target_nid",
    )
    target_outcomes = classify_nodes(site).withColumnRenamed("nid", "target_nid")
    classified_links = salted_join(
        links, target_outcomes, "target_nid", hot_keys, "left"
    ).selectExpr(
        "id", "target_nid", "coalesce(fate, 'absent') AS reason", "occurrences"
    )
    return classified_links.filter("reason != 'publish'")


def rank_nodes_by_links(
    spark: SparkSession, source: Location, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the internal links of all node types to identify the most important URLs.

    Links are deduplicated. Self-links and links to missing nodes are ignored.
    """
    site = Site(spark, source)
    links = _extract_links(site, site[NODES].selectExpr("nid", "vid")).filter(
        "nid != target_nid"
    )
    links, hot_keys = checkpoint_with_hot_keys(
        links.selectExpr("nid AS origin", "target_nid AS node").distinct(), "node"
    )
    nodes = site[NODES].selectExpr("nid AS node")
    ranked = page_rank(
        nodes, salted_join(links, nodes, "node", hot_keys), damping, iterations
    )
    return ranked.withColumnRenamed("node", "nid")
