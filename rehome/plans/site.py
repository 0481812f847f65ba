"""Build all target tables for the migrated site."""

from pyspark.sql import DataFrame

from rehome.plans.attributes import build_attributes
from rehome.plans.posts import build_posts
from rehome.plans.taxonomies import build_taxonomies, build_taxonomy_tables
from rehome.runtime import checkpoint
from rehome.schema import Table
from rehome.sources.site import Site
from rehome.sources.tables import POSTMETA, POSTS, RELATIONSHIPS


def build_site_tables(site: Site) -> dict[Table, DataFrame]:
    """Build a DataFrame for each of the five target tables."""
    vocabulary, links = build_taxonomies(site)
    links = checkpoint(links.selectExpr(*RELATIONSHIPS.columns))
    taxonomy_tables = build_taxonomy_tables(site, vocabulary, links)
    return {
        POSTS: build_posts(site),
        POSTMETA: build_attributes(site),
        RELATIONSHIPS: links,
        **taxonomy_tables,
    }
