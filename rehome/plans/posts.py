"""Select the nodes to migrate and build their post names and content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from rehome.functions.paths import build_node_path, path_basename, strip_date_prefix
from rehome.functions.text import strip_fragments
from rehome.functions.values import epoch_to_datetime, map_flag, translate
from rehome.operators.membership import bloom_prefilter
from rehome.operators.reshape import conform_schema
from rehome.operators.skew import salted_join
from rehome.sources.site import Site
from rehome.sources.tables import ALIASES, NODES, POSTS, REVISIONS

PUBLISHED = 1


def post_status() -> Column:
    """Map a node's status to a post status. Anything not explicitly published becomes private."""
    return map_flag("status", PUBLISHED, "publish", "private")


def has_migrated_type(site: Site) -> Column:
    """Return a predicate that matches the node types configured for migration."""
    return col("type").isin(list(site.config.post_types))


def migrated_nodes(site: Site) -> DataFrame:
    """Return the nodes of the configured types, whether or not their current revision still exists."""
    return site[NODES].filter(has_migrated_type(site))


def _join_revisions(
    site: Site, nodes: DataFrame, revisions: DataFrame, how: str
) -> DataFrame:
    # Null revision ids only cause skew in a left join, which retains those rows.
    hot_vids = [
        vid for vid in site.hot_keys(NODES, "vid") if vid is not None or how == "left"
    ]
    return salted_join(nodes, revisions, "vid", hot_vids, how)


def post_nodes(site: Site) -> DataFrame:
    """Return the nodes that become posts: those of a configured type whose current revision exists."""
    return _join_revisions(
        site, migrated_nodes(site), site[REVISIONS].selectExpr("vid"), "left_semi"
    )


def published_nodes(site: Site) -> DataFrame:
    """Return the nodes that become published posts."""
    return post_nodes(site).filter(f"status = {PUBLISHED}")


def classify_nodes(site: Site) -> DataFrame:
    """Return each ``nid`` with its migration outcome in ``fate``: 'other_type', 'no_revision' or its post status."""
    nodes = _join_revisions(
        site,
        site[NODES],
        site[REVISIONS].selectExpr("vid", "true AS has_revision"),
        "left",
    )
    selected_outcome = when(isnull("has_revision"), "no_revision").otherwise(
        post_status()
    )
    outcome = when(has_migrated_type(site), selected_outcome).otherwise("other_type")
    return nodes.select("nid", outcome.alias("fate"))


def with_current_text(
    site: Site, nodes: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add ``body`` and ``teaser`` from each node's current revision, dropping nodes whose revision is missing.

    If given, ``among`` must be a simple scan containing every ``vid`` in ``nodes``. A Bloom filter built from it
    drops most other revisions before the shuffle. The filter is skipped if the nodes are small enough to broadcast.
    """
    revisions = site[REVISIONS].selectExpr("vid", "body", "teaser")
    if among is not None and not site.is_small(NODES):
        revisions = bloom_prefilter(revisions, "vid", among, among.count())
    return _join_revisions(site, nodes, revisions, "inner")


def with_node_path(nodes: DataFrame) -> DataFrame:
    """Add each node's path as ``src``, the join key for the alias table."""
    return nodes.withColumn("src", build_node_path("nid"))


def get_node_aliases(site: Site, nodes: DataFrame) -> DataFrame:
    """Return one row per node and distinct alias (``dst``) that points directly to it."""
    aliases = site[ALIASES].filter("dst IS NOT NULL").distinct()
    return salted_join(
        aliases, with_node_path(nodes), "src", site.hot_keys(ALIASES, "src")
    )


def with_post_name(
    site: Site, nodes: DataFrame, name_expr: Column | None = None
) -> DataFrame:
    """Add each node's ``post_name``, defaulting to '' for nodes without an alias.

    The name is derived from the node's minimum alias (``dst``), so multiple aliases still produce one post.
    ``name_expr`` overrides the configured naming rule.
    """
    if name_expr is None:
        name_expr = (
            path_basename("dst")
            if site.config.flatten_names
            else strip_date_prefix("dst")
        )
    first_aliases = site[ALIASES].groupBy("src").agg(expr("min(dst) AS dst"))
    nodes_with_alias = with_node_path(nodes).join(first_aliases, "src", "left")
    return nodes_with_alias.withColumn("post_name", coalesce(name_expr, lit(""))).drop(
        "src", "dst"
    )


def build_posts(site: Site, name_expr: Column | None = None) -> DataFrame:
    """Build the posts table. Bodies are joined last so that they are shuffled only once."""
    config = site.config
    nodes = with_current_text(
        site,
        with_post_name(site, migrated_nodes(site), name_expr),
        among=migrated_nodes(site),
    )
    posts = nodes.withColumnsRenamed(
        {
            "nid": "id",
            "uid": "post_author",
            "title": "post_title",
            "teaser": "post_excerpt",
        }
    ).withColumns(
        {
            "post_date": epoch_to_datetime("created", config.time_zone),
            "post_modified": epoch_to_datetime("changed", config.time_zone),
            "post_content": strip_fragments("body", config.strip_fragments),
            "post_type": translate("type", config.post_types),
            "post_status": post_status(),
        }
    )
    return conform_schema(posts, POSTS)
