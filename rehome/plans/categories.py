"""Builds the category taxonomy from the source site's terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rehome.functions.text import slugify_without_parens
from rehome.operators.lookups import filter_referenced
from rehome.operators.skew import salted_join
from rehome.sources.site import Site
from rehome.sources.tables import HIERARCHY, TERM_DATA, TERM_NODES


def passes_spam_filter(byte_limit: int) -> Column:
    """Test whether a term's name is non-null and shorter than ``byte_limit`` UTF-8 bytes."""
    return expr(f"coalesce(octet_length(name) < {int(byte_limit)}, false)")


def min_parent_per_term(site: Site) -> DataFrame:
    """Return the minimum ``parent`` for each ``tid`` in the hierarchy, since the target site allows only one."""
    return site[HIERARCHY].groupBy("tid").agg(expr("min(parent) AS parent"))


def count_nodes_per_term(site: Site) -> DataFrame:
    """Count the distinct ``nodes`` linked to each ``tid``. Terms with no links are omitted."""
    return site[TERM_NODES].groupBy("tid").agg(expr("count(DISTINCT nid) AS nodes"))


def non_spam_terms(site: Site) -> DataFrame:
    """Return the terms that pass the spam filter, or all terms if it is disabled."""
    limit = site.config.spam_name_bytes
    return (
        site[TERM_DATA]
        if limit is None
        else site[TERM_DATA].filter(passes_spam_filter(limit))
    )


def importable_terms(site: Site) -> DataFrame:
    """Return the non-spam terms in the hierarchy, which become categories if a node references them."""
    return filter_referenced(non_spam_terms(site), site[HIERARCHY], "tid")


def imported_terms(site: Site) -> DataFrame:
    """Return the source rows of the terms that are imported as categories."""
    return filter_referenced(importable_terms(site), site[TERM_NODES], "tid")


def build_categories(site: Site, slug: Column | None = None) -> DataFrame:
    """Build one row per category, with both its term and taxonomy columns.

    Categories keep their source ids. ``slug`` overrides the default expression that derives a slug from ``name``.
    """
    terms = filter_referenced(
        non_spam_terms(site).join(min_parent_per_term(site), "tid"),
        site[TERM_NODES],
        "tid",
    )
    return terms.withColumn(
        "slug", slugify_without_parens("name") if slug is None else slug
    ).selectExpr(
        "tid AS term_id",
        "coalesce(name, '') AS name",
        "coalesce(slug, '') AS slug",
        "0L AS term_group",
        "'category' AS taxonomy",
        "coalesce(description, '') AS description",
        "parent",
    )


def category_links(site: Site, nodes: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``(nid, tid)`` links from nodes to categories.

    If ``nodes`` is given (one row per ``nid``), the links are inner-joined to it and include its columns.
    """
    links = site[TERM_NODES].distinct()
    links = salted_join(
        links,
        importable_terms(site).selectExpr("tid"),
        "tid",
        site.hot_keys(TERM_NODES, "tid"),
    )
    return (
        links
        if nodes is None
        else salted_join(links, nodes, "nid", site.hot_keys(TERM_NODES, "nid"))
    )
