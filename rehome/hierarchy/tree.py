"""Jobs on the target hierarchy, where each term keeps only the parent with the smallest id."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.operators.graphs import resolve_chains
from rehome.operators.loops import find_cycles, compute_subtree_weights
from rehome.operators.skew import checkpoint_with_hot_keys, salted_join
from rehome.plans.categories import imported_terms, min_parent_per_term
from rehome.runtime import checkpoint
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import HIERARCHY, TERM_DATA

PATH_SEPARATOR = " > "


def _build_tree(site: Site) -> DataFrame:
    """Return each term's ``tid``, ``name``, smallest ``parent`` and ``up`` (that parent if it exists, else null)."""
    terms = (
        site[TERM_DATA]
        .selectExpr("tid", "coalesce(name, '') AS name")
        .join(min_parent_per_term(site), "tid", "left")
    )
    valid_parents = (
        site[TERM_DATA].filter("tid != 0").selectExpr("tid AS parent", "tid AS up")
    )
    return salted_join(
        terms,
        valid_parents,
        "parent",
        [None, *site.hot_keys(HIERARCHY, "parent")],
        "left",
    )


def _build_tree_with_categories(site: Site) -> tuple[DataFrame, list]:
    """Return the checkpointed tree with an ``is_category`` flag, and the hot keys of ``up``."""
    imported = imported_terms(site).selectExpr("tid", "true AS is_category")
    return checkpoint_with_hot_keys(
        _build_tree(site).join(imported, "tid", "left").fillna({"is_category": False}),
        "up",
    )


def category_paths(spark: SparkSession, source: Location) -> DataFrame:
    """Build each term's breadcrumb path and flag terms that are not connected to a root.

    ``status`` is 'rooted' if the parent chain ends at a top-level term, 'broken' if it ends at a term whose
    parent is missing, and 'loop' if it enters a cycle. For 'loop', ``top_tid``, ``depth`` and ``path`` are null.
    """
    edges = _build_tree(Site(spark, source)).selectExpr(
        "tid AS node",
        "coalesce(up, tid) AS reached",
        "int(up IS NOT NULL) AS hops",
        f"if(up IS NULL, name, '{PATH_SEPARATOR}' || name) AS trail",
        "CASE WHEN parent = 0 THEN 'rooted' WHEN up IS NULL THEN 'broken' END AS outcome",
    )
    resolved_chains = resolve_chains(checkpoint(edges), dead_end="broken")
    path_expr = "struct(reached AS top_tid, hops AS depth, trail AS path)"
    return resolved_chains.selectExpr(
        "node AS tid",
        "coalesce(outcome, 'loop') AS status",
        f"if(outcome IS NULL, NULL, {path_expr}) AS found",
    ).selectExpr("tid", "status", "found.*")


def restore_missing_ancestors(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find terms that are not imported but are ancestors of imported categories, at any depth.

    Only terms with direct links become categories, so purely structural parents are left out.
    ``categories_below`` counts the descendant categories that would be orphaned.
    """
    terms, hot_parents = _build_tree_with_categories(Site(spark, source, config))
    weighted_terms = terms.selectExpr(
        "tid AS node", "up", "bigint(is_category) AS weight"
    )
    descendant_counts = compute_subtree_weights(weighted_terms, hot_parents).toDF(
        "tid", "categories_below"
    )
    missing_ancestors = terms.filter("NOT is_category").join(descendant_counts, "tid")
    return missing_ancestors.selectExpr(
        "tid", "name", "coalesce(parent, 0) AS parent", "categories_below"
    )


def reattach_categories(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reparent categories so that they form a valid tree without the terms that are not imported.

    This is the alternative to restoring missing ancestors. ``change`` is 'none'; 'lifted' if moved under the
    nearest ancestor that is a category; 'orphaned' if moved to the top level because there is no such ancestor;
    or 'loop_cut' for the oldest category in each cycle, which also moves to the top level.
    """
    terms, hot_parents = _build_tree_with_categories(Site(spark, source, config))
    edges = terms.selectExpr(
        "tid AS node",
        "if(is_category OR up IS NULL, tid, up) AS reached",
        "0 AS hops",
        "'' AS trail",
        "CASE WHEN is_category THEN 'category' WHEN up IS NULL THEN 'none' END AS outcome",
    )
    nearest_categories = (
        resolve_chains(edges, dead_end="none")
        .filter("outcome = 'category'")
        .selectExpr("node AS up", "reached")
    )
    categories = terms.filter("is_category").selectExpr("tid AS node", "parent", "up")
    reparented = checkpoint(
        salted_join(categories, nearest_categories, "up", hot_parents, "left")
    )
    cycle_roots = find_cycles(reparented.selectExpr("node", "reached").dropna()).filter(
        "node = loop_id"
    )
    change_expr = """CASE WHEN loop_id IS NOT NULL THEN 'loop_cut' WHEN parent = coalesce(reached, 0) THEN 'none'
                     WHEN reached IS NULL THEN 'orphaned' ELSE 'lifted' END"""
    return reparented.join(cycle_roots, "node", "left").selectExpr(
        "node AS term_id",
        "parent AS old_parent",
        "if(loop_id IS NULL, coalesce(reached, 0), 0) AS new_parent",
        f"{change_expr} AS change",
    )
