"""Build redirects for legacy URLs and assign unique post names and category slugs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.paths import parse_node_id
from rehome.operators.graphs import resolve_chains
from rehome.operators.naming import assign_unique_names
from rehome.operators.skew import salted_join
from rehome.plans.categories import build_categories
from rehome.plans.posts import (
    migrated_nodes,
    post_nodes,
    with_node_path,
    with_post_name,
)
from rehome.runtime import checkpoint
from rehome.schema import Table, columns
from rehome.sources.locations import Location, open_target
from rehome.sources.site import Site
from rehome.sources.tables import ALIASES

REDIRECTS = Table(
    "redirects",
    columns(old_path="string", id="bigint", post_name="string", claimants="bigint"),
    key=("old_path",),
)


def build_redirect_map(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write and return the redirects from each post's old paths to its new name.

    A post's old paths are its node path and its aliases. If several posts share a path (``claimants`` > 1),
    it redirects to the oldest post.
    """
    site = Site(spark, source, config)
    posts = with_node_path(with_post_name(site, post_nodes(site).selectExpr("nid")))
    node_paths = with_node_path(migrated_nodes(site)).selectExpr("src", "src AS dst")
    paths = (
        site[ALIASES]
        .filter("dst != '' AND dst != src")
        .distinct()
        .unionByName(node_paths)
    )
    redirects = (
        salted_join(paths, posts, "src", site.hot_keys(ALIASES, "src"))
        .groupBy(expr("dst AS old_path"))
        .agg(
            expr("min(nid) AS id"),
            expr("min_by(post_name, nid) AS post_name"),
            expr("count(1) AS claimants"),
        )
    )
    return open_target(spark, target).save(REDIRECTS, redirects)


def make_post_names_unique(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each post a unique name, since truncating aliases to their last segment causes many collisions.

    Names are compared in lowercase. A post with an empty name uses its id as the base name.
    """
    site = Site(spark, source, config)
    posts = with_post_name(site, post_nodes(site).selectExpr("nid"))
    base_names = posts.selectExpr(
        "nid AS id", "if(post_name = '', string(nid), lower(post_name)) AS base_name"
    )
    return assign_unique_names(base_names).withColumnRenamed("name", "post_name")


def make_category_slugs_unique(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each category a unique slug, since only one category per slug can have a page.

    Slugs collide when names are duplicated or differ only inside parentheses. The oldest category keeps the slug
    and the others get a numeric suffix. A category with an empty slug uses its id as the base slug.
    """
    categories = build_categories(Site(spark, source, config))
    slugs = assign_unique_names(
        categories.selectExpr(
            "term_id AS id", "if(slug = '', string(term_id), slug) AS base_name"
        )
    )
    return slugs.toDF("term_id", "base_slug", "slug")


def resolve_alias_chains(spark: SparkSession, source: Location) -> DataFrame:
    """Resolve alias chains to their final target so that each old path needs only one redirect.

    A path with several sources uses the minimum ``src``. ``outcome`` is 'node' if the chain reaches a
    node path, 'other' if it ends anywhere else, and 'loop' if it enters a cycle.
    """
    aliases = Site(spark, source)[ALIASES].filter("src != '' AND dst != ''")
    edges = (
        aliases.groupBy(expr("dst AS node"))
        .agg(expr("min(src) AS reached"))
        .withColumn("nid", parse_node_id("reached"))
        .selectExpr(
            "node",
            "reached",
            "1 AS hops",
            "'' AS trail",
            "if(nid IS NULL, NULL, 'node') AS outcome",
        )
    )
    chains = resolve_chains(checkpoint(edges), dead_end="other").withColumn(
        "nid", parse_node_id("reached")
    )
    return chains.selectExpr(
        "node AS path",
        "coalesce(outcome, 'loop') AS outcome",
        "if(outcome IS NULL, NULL, reached) AS target",
        "nid",
        "if(outcome IS NULL, NULL, hops) AS hops",
    )
