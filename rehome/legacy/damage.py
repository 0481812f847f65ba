"""Audit the names, labels and slugs produced by the legacy migration rules."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.paths import path_basename
from rehome.legacy.rules import legacy_decode, legacy_post_name, legacy_slug
from rehome.operators.lookups import decode_or_keep
from rehome.plans.categories import imported_terms
from rehome.plans.labels import MAJOR_VALUE, latest_major_values
from rehome.plans.posts import get_node_aliases, post_nodes
from rehome.sources.locations import Location
from rehome.sources.site import Site


def legacy_post_names(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the legacy and intended names of each post alias, flagging those the legacy rules leave blank."""
    site = Site(spark, source, config)
    names = get_node_aliases(site, post_nodes(site).selectExpr("nid")).withColumns(
        {"legacy_name": legacy_post_name("dst"), "intended_name": path_basename("dst")}
    )
    return names.selectExpr(
        "nid AS id",
        "dst",
        "legacy_name",
        "intended_name",
        "legacy_name != intended_name AS damaged",
    )


def legacy_major_labels(spark: SparkSession, source: Location) -> DataFrame:
    """Compare the legacy and intended labels of each node's latest majors, flagging mismatches."""
    site = Site(spark, source)
    values = latest_major_values(site).withColumnRenamed(MAJOR_VALUE, "raw_value")
    codebook = site.major_codes()
    labels = legacy_decode(
        decode_or_keep(values, "raw_value", codebook), "raw_value", codebook
    ).selectExpr(
        "nid",
        "raw_value",
        "coalesce(legacy_label, raw_value) AS legacy_label",
        "label AS intended_label",
    )
    return labels.selectExpr("*", "legacy_label != intended_label AS damaged")


def legacy_category_slugs(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each category's legacy slug so that its published URL can be preserved."""
    terms = imported_terms(Site(spark, source, config)).withColumn(
        "slug", legacy_slug("name")
    )
    return terms.selectExpr("tid AS term_id", "coalesce(slug, '') AS legacy_slug")
