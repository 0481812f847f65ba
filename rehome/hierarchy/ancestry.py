"""Jobs on the source hierarchy, where a term can have multiple parents."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.operators.graphs import reachable
from rehome.operators.lookups import filter_referenced
from rehome.operators.loops import find_cycles
from rehome.operators.skew import salted_join
from rehome.operators.subtrees import subtree_counts
from rehome.plans.posts import published_nodes
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import HIERARCHY, TERM_DATA, TERM_NODES


def _parent_edges(site: Site) -> DataFrame:
    return (
        site[HIERARCHY]
        .filter("parent != 0")
        .selectExpr("tid AS node", "parent AS reached")
    )


def category_ancestors(spark: SparkSession, source: Location) -> DataFrame:
    """List every term's ancestors and their distances, so that filters can include descendant terms.

    Depth is unlimited. A term in a cycle has the other members as ancestors, but never itself.
    """
    site = Site(spark, source)
    transitive_closure = reachable(
        _parent_edges(site), site.hot_keys(HIERARCHY, "parent")
    )
    return transitive_closure.filter("node != reached").selectExpr(
        "node AS tid", "reached AS ancestor_tid", "distance"
    )


def category_subtree_counts(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each term's descendants and its published posts, both direct and across its subtree.

    A post is counted once per term, even if multiple paths lead from its categories to that term.
    """
    site = Site(spark, source, config)
    posts = published_nodes(site).selectExpr("nid")
    links = salted_join(
        site[TERM_NODES].distinct(), posts, "nid", site.hot_keys(TERM_NODES, "nid")
    )
    terms = site[TERM_DATA].selectExpr("tid AS node")
    items = links.selectExpr("nid AS item", "tid AS node")
    return subtree_counts(terms, _parent_edges(site), items).toDF(
        "tid", "descendants", "direct_posts", "total_posts"
    )


def find_hierarchy_cycles(spark: SparkSession, source: Location) -> DataFrame:
    """Find terms that are their own ancestors, which would hang tree traversal on the target site.

    Terms are grouped by strongly connected component, each identified by its smallest term id.
    """
    site = Site(spark, source)
    edges = _parent_edges(site)
    # An edge in a cycle must start at a term with children and end at a term with a parent. This prunes most tree edges.
    reversed_edges = edges.toDF("reached", "node")
    non_leaf_edges = filter_referenced(
        edges, reversed_edges, "node", site.hot_keys(HIERARCHY, "tid")
    )
    candidate_edges = filter_referenced(
        non_leaf_edges, reversed_edges, "reached", site.hot_keys(HIERARCHY, "parent")
    )
    return find_cycles(candidate_edges).withColumnRenamed("node", "tid")
