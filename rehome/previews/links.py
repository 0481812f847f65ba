"""Previews of the steps that convert source links and labels to target links and counts."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.text import normalize_name
from rehome.operators.keys import assign_ids, find_duplicate_keys, remap_keys
from rehome.operators.lookups import count_children, join_normalized
from rehome.plans.labels import degree_words
from rehome.plans.taxonomies import (
    build_taxonomies,
    build_vocabulary,
    degree_terms,
    with_link_counts,
)
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import (
    RELATIONSHIPS,
    SEARCH_INDEX,
    TAXONOMY,
    TERM_DATA,
    TERM_NODES,
)


def repeated_links(spark: SparkSession, source: Location) -> DataFrame:
    """Return the duplicated source links with their occurrence counts."""
    return find_duplicate_keys(Site(spark, source)[TERM_NODES], ["nid", "tid"])


def distinct_links(spark: SparkSession, source: Location) -> DataFrame:
    """Return the deduplicated source links."""
    return Site(spark, source)[TERM_NODES].distinct()


def numbered_links(spark: SparkSession, source: Location) -> DataFrame:
    """Return the distinct source links with consecutive ids, for a target link table with an auto-increment key."""
    return assign_ids(distinct_links(spark, source), "link_id", ["nid", "tid"])


def link_rows_per_term(spark: SparkSession, source: Location) -> DataFrame:
    """Count the link rows per source term, including duplicates. Unused terms have a count of 0."""
    site = Site(spark, source)
    return count_children(
        site[TERM_DATA].selectExpr("tid", "name"),
        site[TERM_NODES],
        "tid",
        "nid",
        "link_rows",
    )


def links_rewritten_in_place(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Simulate copying the source links unchanged and then remapping their term ids to taxonomy ids."""
    site = Site(spark, source, config)
    id_mapping = build_vocabulary(site, ["category"]).selectExpr(
        "term_id AS old_id", "term_taxonomy_id AS wanted_id"
    )
    links = site[TERM_NODES].toDF("object_id", "old_id").distinct()
    return remap_keys(links, "object_id", id_mapping, site.hot_keys(TERM_NODES, "tid"))


def matched_degree_words(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each node's distinct degree words with their matching degree terms."""
    site = Site(spark, source, config)
    words = degree_words(site[SEARCH_INDEX], config.degree_index_type)
    hot_words = site.hot_keys_in(
        words, normalize_name("word", config.ignore_accents), SEARCH_INDEX
    )
    names = degree_terms(site).selectExpr("name")
    return join_normalized(
        words.distinct(),
        names,
        ("word", "name"),
        hot_words,
        ignore_accents=config.ignore_accents,
    )


def resolved_labels(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each node's degrees, classes and majors with their resolved ``term_id`` and ``term_taxonomy_id``."""
    _, links = build_taxonomies(Site(spark, source, config))
    return links.filter("taxonomy != 'category'").selectExpr(
        "object_id", "name", "term_id", "term_taxonomy_id"
    )


def term_relationships(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows that will be written to the link table."""
    _, links = build_taxonomies(Site(spark, source, config))
    return links.selectExpr(*RELATIONSHIPS.columns)


def term_counts(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows that will be written to the taxonomy table, with their link counts."""
    return with_link_counts(*build_taxonomies(Site(spark, source, config))).selectExpr(
        *TAXONOMY.columns
    )
