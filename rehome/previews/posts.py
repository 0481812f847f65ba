"""Previews of the steps that convert nodes to posts."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.paths import path_basename, strip_date_prefix
from rehome.functions.text import strip_fragments
from rehome.functions.values import epoch_to_datetime
from rehome.operators.versions import max_per_key
from rehome.plans.posts import (
    migrated_nodes,
    post_status,
    with_current_text,
    with_post_name,
)
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import ALIASES, NODES, REVISIONS, source_table


def source_rows(
    spark: SparkSession, source: Location, table: str = NODES.name
) -> DataFrame:
    """Read a source table with its declared schema, as the jobs do."""
    return Site(spark, source)[source_table(table)]


def selected_nodes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the nodes whose type is configured for migration."""
    return migrated_nodes(Site(spark, source, config))


def post_headers(spark: SparkSession, source: Location) -> DataFrame:
    """Return the node columns that map directly to post columns, under their target names."""
    nodes = Site(spark, source)[NODES]
    return nodes.selectExpr(
        "nid AS id", "uid AS post_author", "title AS post_title", "0L AS post_parent"
    )


def node_statuses(spark: SparkSession, source: Location) -> DataFrame:
    """Return each node's status with the post status it maps to."""
    return Site(spark, source)[NODES].select(
        "nid", "status", post_status().alias("post_status")
    )


def node_dates(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each node's creation and modification times in the configured time zone."""
    date_cols = [
        epoch_to_datetime(name, config.time_zone).alias(name)
        for name in ("created", "changed")
    ]
    return Site(spark, source)[NODES].select("nid", *date_cols)


def current_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each node with the body and teaser of its current revision."""
    site = Site(spark, source)
    return with_current_text(site, site[NODES]).selectExpr(
        "nid", "vid", "body", "teaser"
    )


def newest_revisions(spark: SparkSession, source: Location) -> DataFrame:
    """Return the highest revision id for each node."""
    return max_per_key(Site(spark, source)[REVISIONS], ["nid"], "vid")


def cleaned_bodies(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every revision's body with the configured fragments removed."""
    return Site(spark, source)[REVISIONS].select(
        "vid", strip_fragments("body", config.strip_fragments).alias("body")
    )


def undated_aliases(spark: SparkSession, source: Location) -> DataFrame:
    """Return every alias with its date prefix removed."""
    return Site(spark, source)[ALIASES].withColumn("undated", strip_date_prefix("dst"))


def alias_basenames(spark: SparkSession, source: Location) -> DataFrame:
    """Return every alias with its last path segment."""
    return Site(spark, source)[ALIASES].withColumn("basename", path_basename("dst"))


def node_names(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the post name derived from each node's path alias, or '' if it has no alias."""
    site = Site(spark, source, config)
    return with_post_name(site, site[NODES].selectExpr("nid"))
