"""Incrementally sync a migrated site while the source site is still being edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.maintenance.ranges import STALE_NODES
from rehome.operators.changes import Changes
from rehome.operators.keys import assign_ids, get_max_id
from rehome.operators.reshape import union_batches, cast_within_limits
from rehome.operators.skew import hot_keys, salted_join
from rehome.plans.attributes import build_attributes
from rehome.plans.labels import term_key
from rehome.plans.posts import build_posts
from rehome.plans.taxonomies import (
    build_taxonomies,
    with_target_taxonomy_names,
    with_link_counts,
)
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table
from rehome.sources.editing import TableEditor
from rehome.sources.locations import Location, open_editor, open_source
from rehome.sources.site import Site
from rehome.sources.tables import (
    NODES,
    POSTMETA,
    POSTS,
    RELATIONSHIPS,
    REVISIONS,
    TAXONOMY,
    TERMS,
)

ROW_ID = "term_taxonomy_id"


def sync_site_incrementally(
    spark: SparkSession,
    source: Location,
    target: Location,
    config: MigrationConfig = DEFAULT_CONFIG,
    ranges: Location | None = None,
) -> DataFrame:
    """Update a migrated target to match a fresh migration, writing only the rows that differ, and return the changes.

    Retained terms keep their ids, except that a ``term_id`` is reassigned if it collides with a new category's. The
    result has one row per changed post, attribute and link: ``target_table``, the node as ``object_id``, the ``item``
    within the node and the ``action`` ('insert', 'update' or 'delete'). All changes are applied in one batch.

    ``ranges`` is the output location of a ``find_changed_ranges`` run that compared the source with the snapshot the
    target was last built from, using the same config. If given, posts and attributes are read, built and compared only
    for the stale nodes it found.
    """
    site = Site(spark, source, config)
    editor = open_editor(spark, target)
    vocabulary, links = build_taxonomies(site)
    term_names = editor.read(TERMS).groupBy("term_id").agg(expr("min(name) AS name"))
    existing_terms = checkpoint(
        _with_natural_key(
            editor.read(TAXONOMY).join(term_names, "term_id", "left"), editor, config
        )
    )
    terms = _with_stable_ids(
        _with_natural_key(
            with_target_taxonomy_names(vocabulary, config), editor, config
        ),
        existing_terms,
        editor,
    )
    links = checkpoint(links.selectExpr("object_id", f"{ROW_ID} AS fresh_id"))
    links = salted_join(
        links, terms.select("fresh_id", ROW_ID), "fresh_id", hot_keys(links, "fresh_id")
    )

    taxonomies = {
        TERMS: terms,
        TAXONOMY: with_link_counts(terms, links),
        RELATIONSHIPS: links,
    }
    stale_nodes = (
        None if ranges is None else open_source(spark, ranges).read(STALE_NODES)
    )

    def diff_table(table: Table) -> Changes:
        if table in taxonomies:
            return editor.differences(table, taxonomies[table].selectExpr(*table.casts))
        if stale_nodes is None:
            return editor.differences(
                table, build_posts(site) if table is POSTS else build_attributes(site)
            )
        nodes = stale_nodes.filter(col("target_table") == table.name).select("nid")
        key = table.key[0]
        desired = (
            _build_posts_for_nodes(site, nodes)
            if table is POSTS
            else build_attributes(site, nodes)
        )
        return editor.differences(
            table, desired, editor.read_among(table, key, nodes.toDF(key))
        )

    tables = [POSTS, POSTMETA, *taxonomies]
    changes = dict(
        zip(tables, run_concurrently(spark, diff_table, tables), strict=True)
    )
    editor.apply(*changes.values())

    posts, attributes, changed_links = (
        _get_actions_by_key(changes[table])
        for table in (POSTS, POSTMETA, RELATIONSHIPS)
    )
    natural_keys = (
        terms.select(ROW_ID, "item")
        .union(existing_terms.select(ROW_ID, "item"))
        .distinct()
    )
    links_with_keys = salted_join(
        changed_links, natural_keys, ROW_ID, hot_keys(changed_links, ROW_ID), "left"
    )
    reports = {
        POSTS: posts.selectExpr("id AS object_id", "'' AS item", "action"),
        POSTMETA: attributes.selectExpr(
            "post_id AS object_id", "meta_key AS item", "action"
        ),
        RELATIONSHIPS: links_with_keys.selectExpr(
            "object_id", f"coalesce(item, ':' || {ROW_ID}) AS item", "action"
        ),
    }
    return union_batches(
        df.selectExpr(f"'{table.name}' AS target_table", "*")
        for table, df in reports.items()
    )


def _build_posts_for_nodes(site: Site, nodes: DataFrame) -> DataFrame:
    site = site.with_only(NODES, "nid", nodes)
    return build_posts(site.with_only(REVISIONS, "vid", site[NODES]))


def _with_natural_key(
    terms: DataFrame, editor: TableEditor, config: MigrationConfig
) -> DataFrame:
    """Add ``item``, a natural key that is stable across runs: the term's taxonomy plus its source id or stored name."""
    name = cast_within_limits(col("name"), editor.describe(TERMS), "name")
    source_id = when(
        col("taxonomy") == config.target_taxonomy("category"),
        col("term_id").cast("string"),
    )
    return terms.withColumn("item", term_key(source_id.otherwise(name), config))


def _with_stable_ids(
    fresh_terms: DataFrame, existing_terms: DataFrame, editor: TableEditor
) -> DataFrame:
    """Map freshly migrated terms to existing or newly assigned target ids, keeping their own row id as ``fresh_id``."""
    # Names truncated by the target can produce duplicate natural keys, so match duplicates by row number.
    occurrence = expr(f"row_number() OVER (PARTITION BY item ORDER BY {ROW_ID})").alias(
        "copy"
    )
    existing_ids = existing_terms.select(
        "item", occurrence, ROW_ID, col("term_id").alias("old_term_id")
    )
    source_ids = fresh_terms.filter("source_tid = term_id").selectExpr(
        "term_id AS old_term_id", "true AS is_needed"
    )
    terms = checkpoint(
        fresh_terms.select("*", occurrence)
        .withColumnRenamed(ROW_ID, "fresh_id")
        .join(
            existing_ids.join(source_ids, "old_term_id", "left"),
            ["item", "copy"],
            "left",
        )
        .withColumn(
            "term_id",
            expr("if(source_tid = term_id, term_id, if(is_needed, NULL, old_term_id))"),
        )
    )
    for column, tables in (
        ("term_id", (TERMS, TAXONOMY)),
        (ROW_ID, (TAXONOMY, RELATIONSHIPS)),
    ):
        max_id = get_max_id(
            df.select(column) for df in (terms, *map(editor.read, tables))
        )
        with_new_ids = assign_ids(
            terms.filter(f"{column} IS NULL").drop(column), column, ["fresh_id"], max_id
        )
        terms = terms.filter(f"{column} IS NOT NULL").unionByName(with_new_ids)
    return terms


def _get_actions_by_key(changes: Changes) -> DataFrame:
    """Return the net ``action`` (insert, update or delete) for each changed key."""
    action = "CASE WHEN count(new) = 0 THEN 'delete' WHEN count(old) = 0 THEN 'insert' ELSE 'update' END AS action"
    key = [
        expr(f"coalesce(old.{name}, new.{name})").alias(name)
        for name in changes.table.key
    ]
    return changes.rows.groupBy(*key).agg(expr(action))
