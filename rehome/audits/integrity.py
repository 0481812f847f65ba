"""Integrity checks for key violations, orphaned references and ambiguous source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.text import normalize_name
from rehome.operators.keys import find_duplicate_keys
from rehome.operators.lookups import lookup_scalar
from rehome.operators.reshape import union_batches
from rehome.operators.skew import salted_join
from rehome.operators.versions import latest_version_single_scan
from rehome.plans.categories import imported_terms
from rehome.plans.labels import decode_majors, degree_words, with_major_label
from rehome.plans.posts import migrated_nodes, post_nodes, with_node_path
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import (
    ALIASES,
    CLASS_VALUES,
    FIELDS,
    HIERARCHY,
    MAJOR_VALUES,
    NODES,
    POSTS,
    RELATIONSHIPS,
    REVISIONS,
    SEARCH_INDEX,
    TAXONOMY,
    TERM_DATA,
    TERM_NODES,
)

# Maps each parent table to the (child table, column) pairs that reference its key.
FOREIGN_KEYS = {
    REVISIONS: [(NODES, "vid")],
    NODES: [
        (REVISIONS, "nid"),
        (TERM_NODES, "nid"),
        (SEARCH_INDEX, "sid"),
        (CLASS_VALUES, "nid"),
        (MAJOR_VALUES, "nid"),
        (FIELDS, "nid"),
    ],
    TERM_DATA: [(TERM_NODES, "tid"), (HIERARCHY, "tid"), (HIERARCHY, "parent")],
}

VERSIONED_TABLES = (REVISIONS, CLASS_VALUES, MAJOR_VALUES, FIELDS)


def find_key_violations(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the target keys that plain inserts from the source would duplicate, with the number of ``copies``.

    Covers posts with multiple aliases, categories with multiple parents, and nodes that list the same major
    more than once. The migration resolves these conflicts; this audit reports where they occur.
    """
    site = Site(spark, source, config)
    alias_conflicts = find_duplicate_keys(
        site[ALIASES].dropna().distinct(), ["src"]
    ).join(with_node_path(post_nodes(site)), "src")
    parent_conflicts = find_duplicate_keys(site[HIERARCHY].distinct(), ["tid"]).join(
        imported_terms(site), "tid", "left_semi"
    )
    grouped_majors = with_major_label(site, site[MAJOR_VALUES]).groupBy(
        "nid", "vid", "label"
    )
    latest_majors = latest_version_single_scan(
        grouped_majors.agg(expr("count(label) AS copies")), "nid", "vid"
    )
    major_conflicts = latest_majors.filter("copies > 1")
    return union_batches(
        [
            alias_conflicts.selectExpr(
                f"'{POSTS.name}' AS target_table", "nid AS id", "'' AS label", "copies"
            ),
            parent_conflicts.selectExpr(
                f"'{TAXONOMY.name}' AS target_table",
                "tid AS id",
                "'' AS label",
                "copies",
            ),
            major_conflicts.selectExpr(
                f"'{RELATIONSHIPS.name}' AS target_table",
                "nid AS id",
                "label",
                "copies",
            ),
        ]
    )


def find_orphan_references(spark: SparkSession, source: Location) -> DataFrame:
    """List the foreign key values that reference a missing node, revision or term, with a row count for each."""
    site = Site(spark, source)
    orphans = []
    for parent_table, child_columns in FOREIGN_KEYS.items():
        references = union_batches(
            site[table].selectExpr(
                f"'{table.name}.{column}' AS source_column",
                # Parent 0 is a sentinel for top-level terms, not a reference.
                f"{'nullif(parent, 0)' if column == 'parent' else column} AS missing_id",
            )
            for table, column in child_columns
        )
        reference_counts = (
            references.dropna()
            .groupBy("source_column", "missing_id")
            .agg(expr("count(1) AS row_count"))
        )
        parent_keys = site[parent_table].selectExpr(
            f"{parent_table.key[0]} AS missing_id"
        )
        orphans.append(reference_counts.join(parent_keys, "missing_id", "left_anti"))
    return union_batches(orphans).selectExpr("source_column", "missing_id", "row_count")


def find_version_drift(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the scholarships whose text and fields would be migrated from different versions.

    Text comes from the node's current revision, but each field comes from the latest version in its table.
    Returns one row per node and table where the two differ. ``newer_versions`` counts the table's
    versions that are newer than the node's, so it is 0 when the table lags behind.
    """
    site = Site(spark, source, config)
    versions = union_batches(
        site[table].selectExpr("nid", "vid", f"'{table.name}' AS source_table")
        for table in VERSIONED_TABLES
    )
    nodes = migrated_nodes(site).selectExpr("nid", "vid AS node_vid")
    return (
        salted_join(
            versions.distinct(),
            nodes,
            "nid",
            site.hot_keys_in(versions, "nid", *VERSIONED_TABLES),
        )
        .groupBy("nid", "source_table", "node_vid")
        .agg(
            expr("max(vid) AS latest_vid"),
            expr("count_if(vid > node_vid) AS newer_versions"),
        )
        .filter("latest_vid != node_vid")
    )


def find_taxonomy_name_clashes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the categories whose name collides with a degree word or major that is in use.

    Joining labels to terms on name alone would incorrectly assign ``node_count`` nodes to such a
    category.
    """
    site = Site(spark, source, config)
    words = degree_words(site[SEARCH_INDEX], config.degree_index_type)
    node_labels = words.selectExpr(
        "nid", "'degree' AS taxonomy", "word AS label"
    ).unionByName(decode_majors(site).selectExpr("nid", "'major' AS taxonomy", "label"))
    label_counts = (
        node_labels.withColumn("label", normalize_name("label"))
        .filter("label != ''")
        .groupBy("taxonomy", "label")
        .agg(expr("count(DISTINCT nid) AS node_count"))
    )
    categories = imported_terms(site).select(
        "tid", "name", normalize_name("name").alias("label")
    )
    clashes = salted_join(
        categories,
        label_counts,
        "label",
        site.hot_keys(TERM_DATA, normalize_name("name")),
    )
    return clashes.selectExpr("tid", "taxonomy", "name", "node_count")


def lookup_single_parent(spark: SparkSession, source: Location) -> DataFrame:
    """Look up each term's parent and report the outcome as 'found', 'none' or 'ambiguous'.

    The new site allows only one parent per term. Terms with multiple parents are left unresolved for an editor
    to review.
    """
    site = Site(spark, source)
    terms = lookup_scalar(
        site[TERM_DATA].selectExpr("tid"), site[HIERARCHY], "tid", "parent"
    )
    parent_names = (
        site[TERM_DATA]
        .filter("tid != 0")
        .selectExpr("tid AS parent", "name AS parent_name")
    )
    terms_with_parents = salted_join(
        terms,
        parent_names,
        "parent",
        [None, *site.hot_keys(HIERARCHY, "parent")],
        "left",
    )
    outcome_expr = (
        "CASE matches WHEN 0 THEN 'none' WHEN 1 THEN 'found' ELSE 'ambiguous' END"
    )
    return terms_with_parents.selectExpr(
        "tid", "matches", f"{outcome_expr} AS outcome", "parent", "parent_name"
    )
