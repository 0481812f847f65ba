"""Reconciliation reports that track the migration outcome of every source row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, SPAM_NAME_BYTES, MigrationConfig
from rehome.functions.values import epoch_to_datetime
from rehome.operators.reshape import union_batches
from rehome.operators.skew import salted_join
from rehome.plans.attributes import build_attributes
from rehome.plans.categories import (
    importable_terms,
    count_nodes_per_term,
    passes_spam_filter,
)
from rehome.plans.posts import PUBLISHED, classify_nodes, post_nodes
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import HIERARCHY, NODES, TERM_DATA, TERM_NODES


def reconcile_nodes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each node becomes a post, the reason if not, and its category link and attribute counts.

    Links and attributes are migrated even if their node is not. ``stranded`` flags the nodes that leave
    orphaned links or attributes in the target.
    """
    site = Site(spark, source, config)
    categories = importable_terms(site).selectExpr("tid", "true AS is_category")
    links = salted_join(
        site[TERM_NODES].distinct(),
        categories,
        "tid",
        site.hot_keys(TERM_NODES, "tid"),
        "left",
    )
    attributes = build_attributes(site).selectExpr("post_id AS nid", "meta_key")
    counts = (
        union_batches([site[NODES].selectExpr("nid"), links, attributes])
        .groupBy("nid")
        .agg(
            expr("count(is_category) AS category_links"),
            expr("count(meta_key) AS attribute_rows"),
        )
    )
    nodes = counts.join(classify_nodes(site), "nid", "left").fillna({"fate": "absent"})
    has_orphans = (
        "fate NOT IN ('publish', 'private') AND category_links + attribute_rows > 0"
    )
    return nodes.selectExpr(
        "nid", "fate", "category_links", "attribute_rows", f"{has_orphans} AS stranded"
    )


def reconcile_category_links(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down each term's source links into duplicates, links to posts, orphaned links and dropped links.

    The four counts sum to ``source_rows``. Links are dropped when their term is not migrated, in which case
    ``status`` gives the reason.
    """
    site = Site(spark, source, config)
    links = site[TERM_NODES].groupBy("nid", "tid").count()
    posts = post_nodes(site).selectExpr("nid", "true AS is_post")
    terms = (
        salted_join(links, posts, "nid", site.hot_keys(TERM_NODES, "nid"), "left")
        .groupBy("tid")
        .agg(
            expr("sum(count) AS source_rows"),
            expr("count(1) AS nodes"),
            expr("count(is_post) AS posts"),
        )
        .join(site[TERM_DATA].selectExpr("tid", "true AS is_known"), "tid", "left")
        .join(
            site[HIERARCHY].selectExpr("tid", "true AS is_placed").distinct(),
            "tid",
            "left",
        )
    )
    status_expr = "CASE WHEN is_known IS NULL THEN 'no_term' WHEN is_placed IS NULL THEN 'no_hierarchy' ELSE 'migrated' END"
    return terms.withColumn("status", expr(status_expr)).selectExpr(
        "tid",
        "status",
        "source_rows",
        "source_rows - nodes AS repeated_rows",
        "if(status = 'migrated', posts, 0) AS post_links",
        "if(status = 'migrated', nodes - posts, 0) AS stranded_links",
        "if(status = 'migrated', 0, nodes) AS dropped_links",
    )


def filter_spam_terms(
    spark: SparkSession, source: Location, name_bytes: int = SPAM_NAME_BYTES
) -> DataFrame:
    """Report which categories pass the spam filter and how many links would be lost with each rejected one.

    The filter drops names of ``name_bytes`` or more UTF-8 bytes, so it is stricter for multibyte scripts. Review
    this report before setting ``spam_name_bytes``.
    """
    site = Site(spark, source)
    categories = importable_terms(site).join(count_nodes_per_term(site), "tid")
    return categories.withColumn("kept", passes_spam_filter(name_bytes)).selectExpr(
        "tid",
        "name",
        "octet_length(name) AS name_bytes",
        "kept",
        "if(kept, 0, nodes) AS lost_links",
    )


def list_authors_to_create(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the author accounts referenced by migrated posts, since users are not migrated.

    Author 0 represents anonymous posts and posts with a null author.
    """
    posts = post_nodes(Site(spark, source, config))
    return posts.groupBy(expr("coalesce(uid, 0) AS post_author")).agg(
        expr("count(1) AS post_count"),
        expr(f"count_if(status = {PUBLISHED}) AS published_count"),
        F.min(epoch_to_datetime("created", config.time_zone)).alias("first_post"),
        F.max(epoch_to_datetime("changed", config.time_zone)).alias("last_modified"),
    )
