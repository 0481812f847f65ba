"""Merge the source site's posts into a target that already has content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.text import normalize_name
from rehome.operators.changes import Changes, inserts
from rehome.operators.keys import assign_ids, get_max_id
from rehome.operators.lookups import filter_referenced
from rehome.operators.reshape import union_batches
from rehome.operators.skew import checkpoint_with_hot_keys, hot_keys, salted_join
from rehome.plans.attributes import build_attributes
from rehome.plans.labels import term_key
from rehome.plans.posts import build_posts, post_nodes
from rehome.plans.taxonomies import (
    build_taxonomies,
    with_target_taxonomy_names,
    with_link_counts,
)
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table, columns
from rehome.sources.editing import TableEditor
from rehome.sources.locations import Location, open_editor
from rehome.sources.site import Site
from rehome.sources.tables import (
    COMMENTS,
    POSTMETA,
    POSTS,
    RELATIONSHIPS,
    TAXONOMY,
    TERMS,
    TERM_NODES,
)

ROW_ID = "term_taxonomy_id"

# Source-to-target id mappings for nodes and terms. They are persisted first so that reruns reuse the same ids.
POST_IDS = Table(
    "merged_post_ids", columns(nid="bigint", id="bigint"), key=("nid",), split_by="nid"
)
TERM_IDS = Table(
    "merged_term_ids",
    columns(
        item="string", term_id="bigint", term_taxonomy_id="bigint", reused="boolean"
    ),
    key=("item",),
    split_by="term_id",
)

POST_ID_COLUMNS = {
    POSTS: "id",
    POSTMETA: "post_id",
    RELATIONSHIPS: "object_id",
    COMMENTS: "comment_post_id",
    POST_IDS: "id",
}


def merge_site_into_target(
    spark: SparkSession,
    source: Location,
    target: Location,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge the migrated posts, attributes and links into an existing target, and return a per-post report.

    A post keeps its node id unless an existing row references that id. Links reuse an existing term with the same
    taxonomy and name where possible, as reported in ``reused_ids``; other linked terms are inserted. Only the counts
    change in existing rows. Missing rows are inserted in one batch, so the merge is idempotent and a rerun completes
    an interrupted run.
    """
    site = Site(spark, source, config)
    editor = open_editor(spark, target)
    post_ids = _assign_post_ids(site, editor)
    vocabulary, links = build_taxonomies(site)
    item_key = term_key(
        expr("if(taxonomy = 'category', string(source_tid), name)"), config
    )
    vocabulary = with_target_taxonomy_names(
        vocabulary.withColumn("item", item_key), config
    ).withColumnRenamed(ROW_ID, "fresh_id")
    links = links.selectExpr("object_id AS nid", f"{ROW_ID} AS fresh_id")
    links, skewed_keys = checkpoint_with_hot_keys(
        salted_join(links, post_ids, "nid", site.hot_keys(TERM_NODES, "nid")),
        "fresh_id",
    )
    term_ids = _assign_term_ids(vocabulary, links, editor, config)

    terms = checkpoint(vocabulary.drop("term_id").join(term_ids, "item"))
    new_terms = (
        _with_target_parents(terms, config)
        .filter("NOT reused")
        .withColumn("count", lit(0))
    )
    attributes = build_attributes(site).withColumnRenamed("post_id", "nid")
    table_dfs = {
        POSTS: build_posts(site).withColumnRenamed("id", "nid").join(post_ids, "nid"),
        POSTMETA: attributes.join(post_ids.toDF("nid", "post_id"), "nid"),
        TERMS: new_terms,
        TAXONOMY: new_terms,
        RELATIONSHIPS: salted_join(links, terms, "fresh_id", skewed_keys)
        .selectExpr("id AS object_id", ROW_ID)
        .distinct(),
    }

    def record_missing_rows(table: Table) -> Changes:
        existing_keys = editor.read_or_empty(table).select(*table.key).distinct()
        missing_df = (
            table_dfs[table]
            .selectExpr(*table.casts)
            .join(existing_keys, list(table.key), "left_anti")
        )
        return editor.record(table, inserts(editor.fit(table, missing_df)))

    editor.apply(*run_concurrently(spark, record_missing_rows, table_dfs))
    editor.replace(
        TAXONOMY, with_link_counts(editor.read(TAXONOMY), _distinct_links(editor))
    )
    return _build_merge_report(editor, post_ids, term_ids)


def _distinct_links(editor: TableEditor) -> DataFrame:
    return editor.read(RELATIONSHIPS).select(*RELATIONSHIPS.key).distinct()


def _assign_post_ids(site: Site, editor: TableEditor) -> DataFrame:
    """Assign a target id to each unmapped post, and return the full persisted mapping."""
    id_dfs = [
        editor.read_or_empty(table).selectExpr(f"{name} AS nid")
        for table, name in POST_ID_COLUMNS.items()
    ]
    used_ids = union_batches(id_dfs).distinct().selectExpr("nid", "true AS is_taken")
    unmapped = (
        post_nodes(site)
        .select("nid")
        .join(editor.read_or_empty(POST_IDS), "nid", "left_anti")
    )
    unmapped = checkpoint(unmapped.join(used_ids, "nid", "left"))
    remapped = assign_ids(
        unmapped.filter("is_taken"),
        "id",
        ["nid"],
        get_max_id([*id_dfs, unmapped.select("nid")]),
    )
    editor.append(
        POST_IDS,
        remapped.unionByName(
            unmapped.filter("is_taken IS NULL").withColumn("id", col("nid"))
        ),
    )
    return editor.read(POST_IDS)


def _assign_term_ids(
    vocabulary: DataFrame,
    links: DataFrame,
    editor: TableEditor,
    config: MigrationConfig,
) -> DataFrame:
    """Match unmapped terms to existing ones, assign ids to unmatched linked terms, and return the full mapping."""
    terms, taxonomy, id_mapping = (
        editor.read_or_empty(table) for table in (TERMS, TAXONOMY, TERM_IDS)
    )
    names = (
        terms.filter("rtrim(name) != ''")
        .select("term_id", normalize_name("name").alias("name"))
        .distinct()
    )
    join_key = term_key("name", config)
    min_ids = expr(f"min(struct({ROW_ID}, term_id)) AS standing")
    taxonomy_ids = taxonomy.groupBy("term_id", "taxonomy").agg(
        expr(f"min({ROW_ID}) AS {ROW_ID}")
    )
    term_lookup = (
        taxonomy_ids.join(names, "term_id")
        .withColumn("likeness", join_key)
        .groupBy("likeness")
        .agg(min_ids)
    )
    unmapped = vocabulary.join(id_mapping, "item", "left_anti").select(
        "item", "fresh_id", join_key.alias("likeness")
    )
    unmapped = checkpoint(
        salted_join(
            unmapped, term_lookup, "likeness", hot_keys(vocabulary, join_key), "left"
        )
    )

    max_term_id = get_max_id(
        [
            *(df.select("term_id") for df in (terms, taxonomy, id_mapping)),
            taxonomy.select("parent"),
        ]
    )
    max_row_id = get_max_id(
        df.select(ROW_ID)
        for df in (taxonomy, id_mapping, editor.read_or_empty(RELATIONSHIPS))
    )
    numbered = assign_ids(
        filter_referenced(unmapped.filter("standing IS NULL"), links, "fresh_id"),
        "place",
        ["fresh_id"],
    )
    new_ids = numbered.selectExpr(
        "item",
        f"place + {max_row_id} AS {ROW_ID}",
        f"place + {max_term_id} AS term_id",
        "false AS reused",
    )
    reused_ids = unmapped.filter("standing IS NOT NULL").selectExpr(
        "item", "standing.*", "true AS reused"
    )
    editor.append(TERM_IDS, new_ids.unionByName(reused_ids))
    return editor.read(TERM_IDS)


def _with_target_parents(terms: DataFrame, config: MigrationConfig) -> DataFrame:
    categories = terms.filter(
        col("taxonomy") == config.target_taxonomy("category")
    ).filter("source_tid != 0")
    parents = categories.selectExpr("source_tid AS parent", "term_id AS parent_there")
    joined = salted_join(terms, parents, "parent", hot_keys(terms, "parent"), "left")
    return joined.withColumn("parent", expr("coalesce(parent_there, 0)"))


def _build_merge_report(
    editor: TableEditor, post_ids: DataFrame, term_ids: DataFrame
) -> DataFrame:
    reused_ids = (
        term_ids.filter("reused")
        .selectExpr(ROW_ID, f"{ROW_ID} AS reused_id")
        .distinct()
    )
    skewed_keys = hot_keys(editor.read(RELATIONSHIPS), ROW_ID)
    dfs = [
        post_ids.join(editor.read(POSTS).select("id").distinct(), "id"),
        editor.read(POSTMETA).selectExpr("post_id AS id", "1 AS attribute"),
        salted_join(
            _distinct_links(editor), reused_ids, ROW_ID, skewed_keys, "left"
        ).withColumnRenamed("object_id", "id"),
    ]
    post_stats = (
        union_batches(dfs)
        .groupBy("id")
        .agg(
            expr("min(nid) AS nid"),
            expr("count(attribute) AS attribute_rows"),
            expr(f"count({ROW_ID}) AS links"),
            expr("sort_array(collect_set(reused_id)) AS reused_ids"),
        )
    )
    return post_stats.filter("nid IS NOT NULL").select(
        "nid", "id", "attribute_rows", "links", "reused_ids"
    )
