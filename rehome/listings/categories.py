"""Serving tables for category and post pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import parse_amount, parse_date
from rehome.operators.neighbours import find_nearest_sets
from rehome.operators.overlaps import find_overlapping_sets
from rehome.operators.sequences import top_per_group
from rehome.plans.attributes import (
    AMOUNT_FIELD,
    DEADLINE_FIELD,
    NEED_FIELD,
    latest_fields,
)
from rehome.plans.categories import category_links
from rehome.plans.posts import published_nodes
from rehome.sources.locations import Location
from rehome.sources.site import Site


def _published_posts_with_fields(site: Site, *fields: str) -> DataFrame:
    """Return the ``nid``, ``title`` and ``amount`` of published posts, plus ``fields`` from their latest version."""
    posts = published_nodes(site).selectExpr("nid", "coalesce(title, '') AS title")
    return posts.join(latest_fields(site, AMOUNT_FIELD, *fields), "nid").withColumn(
        "amount", parse_amount(AMOUNT_FIELD)
    )


def deadline_calendar(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate published post counts and award totals by category and deadline month.

    A post is counted in each of its categories. Awards that cannot be parsed as an amount are excluded from the total.
    """
    site = Site(spark, source, config)
    posts = (
        _published_posts_with_fields(site, DEADLINE_FIELD, NEED_FIELD)
        .withColumn("deadline", parse_date(DEADLINE_FIELD))
        .filter("deadline IS NOT NULL")
        .selectExpr(
            "nid",
            "trunc(deadline, 'month') AS deadline_month",
            f"{NEED_FIELD} = '1' AS need",
            "amount",
        )
    )
    return (
        category_links(site, posts)
        .groupBy("tid", "deadline_month")
        .agg(
            expr("count(1) AS post_count"),
            expr("count_if(need) AS need_count"),
            expr("coalesce(sum(amount), 0) AS total_amount"),
        )
    )


def top_awards_per_category(
    spark: SparkSession,
    source: Location,
    places: int = 3,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each category's largest published awards for its landing page; older posts rank first on ties."""
    site = Site(spark, source, config)
    posts = (
        _published_posts_with_fields(site)
        .selectExpr("nid", "title", "amount")
        .filter("amount IS NOT NULL")
    )
    top_awards = top_per_group(
        category_links(site, posts), ["tid"], "amount DESC, nid", places
    )
    return top_awards.selectExpr("tid", "place", "nid AS id", "title", "amount")


def category_cooccurrence(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the Jaccard similarity of each pair of categories that share at least two nodes.

    A high ``jaccard`` indicates a redundant category; a moderate one indicates a useful follow-up filter.
    """
    links = category_links(Site(spark, source, config)).selectExpr(
        "tid AS owner", "nid AS member"
    )
    return find_overlapping_sets(links).selectExpr(
        "owner_a AS tid_a", "owner_b AS tid_b", "shared AS shared_nodes", "jaccard"
    )


def related_posts(
    spark: SparkSession,
    source: Location,
    places: int = 5,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """For each published post, find the published posts with the most similar categories.

    ``similarity`` is the exact Jaccard index of the two category sets. At each rank it is at least 95% of
    the optimum. This tolerance avoids most pairwise comparisons within large categories.
    """
    site = Site(spark, source, config)
    links = category_links(site, published_nodes(site).selectExpr("nid"))
    neighbours = find_nearest_sets(
        links.selectExpr("nid AS owner", "tid AS member"), places
    )
    return neighbours.selectExpr(
        "owner AS id", "other AS related_id", "jaccard AS similarity", "place"
    )
