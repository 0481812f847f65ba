"""Term maintenance for a live target, and cleanup of source terms before migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, rtrim, when

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.text import normalize_name, slugify
from rehome.functions.values import rename
from rehome.operators.changes import updates
from rehome.operators.keys import assign_ids, largest, remap_keys
from rehome.operators.lookups import lookup_scalar
from rehome.operators.mutations import append_literal_rows
from rehome.operators.reshape import conform_schema
from rehome.operators.skew import hot_keys, salted_join
from rehome.plans.categories import build_categories
from rehome.runtime import checkpoint, run_concurrently, num_partitions_for_rows
from rehome.schema import Table, columns
from rehome.sources.base import Sink
from rehome.sources.locations import Location, open_editor, open_target
from rehome.sources.site import Site
from rehome.sources.tables import (
    RELATIONSHIPS,
    SEARCH_INDEX,
    EXISTING_TERMS,
    TAXONOMY,
    TERMS,
    TERM_DATA,
    TERM_NODES,
)

TERM_SURVIVORS = Table(
    "term_survivors",
    columns(old_tid="bigint", tid="bigint", name="string"),
    key=("old_tid",),
)
MERGED_LINKS = Table(
    "merged_term_links",
    columns(nid="bigint", tid="bigint", name="string", merged_from="bigint"),
    key=("nid", "tid"),
)


def _load_existing_terms(site: Site, store: Sink, table: Table) -> DataFrame:
    return store.read_or_create(
        table, lambda: conform_schema(site[EXISTING_TERMS], table)
    )


def upsert_terms(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert source categories into the existing terms table without truncating it.

    A category overwrites the entire row with the same id. Returns the resulting table with an ``action``
    for each row: 'replaced', 'inserted' or 'kept'.
    """
    site = Site(spark, source, config)
    store = open_editor(spark, target)
    existing = _load_existing_terms(site, store, TERMS)
    batch = checkpoint(
        store.fit(TERMS, build_categories(site))
        .join(
            existing.selectExpr("term_id", "'replaced' AS action").distinct(),
            "term_id",
            "left",
        )
        .fillna({"action": "inserted"})
    )
    store.upsert(TERMS, batch.drop("action"))
    return batch.unionByName(
        store.read(TERMS)
        .join(batch, "term_id", "left_anti")
        .withColumn("action", lit("kept"))
    )


def add_missing_terms(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Append a term for each source name or degree missing from the target, and return the new terms.

    Names are deduplicated ignoring case and trailing spaces, and blank names are skipped. New ids are
    assigned consecutively in name order, starting after the maximum existing id.
    """
    site = Site(spark, source, config)
    store = open_editor(spark, target)
    existing = _load_existing_terms(site, store, TERMS)
    names = append_literal_rows(
        site[TERM_DATA].selectExpr("name"),
        ["name"],
        [(degree,) for degree in config.degrees],
    )
    missing = (
        names.selectExpr("name", "false AS stands")
        .unionByName(existing.selectExpr("name", "true AS stands"))
        .filter("rtrim(name) != ''")
        .withColumn("likeness", normalize_name("name", config.ignore_accents))
        .groupBy("likeness")
        .agg(expr("min(name) AS name"), expr("any(stands) AS stands"))
        .filter("NOT stands")
        .selectExpr("name")
    )
    with_ids = assign_ids(
        missing, "term_id", ["name"], after=largest(existing, "term_id")
    )
    new_terms = with_ids.withColumn("slug", slugify("name")).selectExpr(
        "term_id", "name", "slug", "0L AS term_group"
    )
    store.append(TERMS, new_terms)
    return new_terms


def retag_as_category(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Convert all tags in the target's taxonomy table to categories, and return the table joined to its terms.

    ``config.tag_renames`` maps old taxonomy names to new ones. No rows are added, merged or removed, even if a
    category with the same name exists.
    """
    site = Site(spark, source)
    store = open_editor(spark, target)
    terms, _ = run_concurrently(
        spark, lambda table: _load_existing_terms(site, store, table), (TERMS, TAXONOMY)
    )
    store.update(TAXONOMY, {"taxonomy": rename("taxonomy", config.tag_renames)})
    taxonomy_terms = store.read(TAXONOMY).join(terms, "term_id", "left")
    return taxonomy_terms.selectExpr("term_taxonomy_id", *TERMS.columns, "taxonomy")


def remap_link_ids(spark: SparkSession, source: Location) -> DataFrame:
    """Remap source links from term ids to target taxonomy ids and return the outcome for each link.

    Terms missing from the target map to id 0. A link that would duplicate another link of the same node
    is marked 'blocked' and keeps its old id, so no links are lost.
    """
    site = Site(spark, source)
    return remap_keys(
        site[TERM_NODES].selectExpr("nid AS object_id", "tid AS old_id").distinct(),
        "object_id",
        site[EXISTING_TERMS].selectExpr(
            "term_id AS old_id", "term_taxonomy_id AS wanted_id"
        ),
        site.hot_keys(TERM_NODES, "tid"),
    )


def remap_stored_links(
    spark: SparkSession, target: Location, batch_name: str = "remap"
) -> DataFrame:
    """Remap the target's links from term ids to taxonomy ids, as in ``remap_link_ids``, and return the table.

    A term with multiple taxonomy rows is treated as unmatched. Remapping twice would corrupt the links, so
    ``batch_name`` is recorded in the target as an idempotency key: rerunning with the same name is a no-op.
    """
    editor = open_editor(spark, target)
    if not editor.has_applied(batch_name):
        changes = build_link_id_updates(
            editor.read(RELATIONSHIPS), editor.read(TAXONOMY)
        )
        editor.apply(editor.record(RELATIONSHIPS, changes), name=batch_name)
    return editor.read(RELATIONSHIPS)


def build_link_id_updates(links: DataFrame, taxonomy_rows: DataFrame) -> DataFrame:
    """Build the updates that replace the term ids in stored links with the corresponding taxonomy ids."""
    key = "term_taxonomy_id"
    taxonomy_ids = lookup_scalar(
        taxonomy_rows.select("term_id").distinct(), taxonomy_rows, "term_id", key
    )
    mapping = taxonomy_ids.selectExpr("term_id AS old_id", f"{key} AS wanted_id")
    distinct_links = links.selectExpr("object_id", f"{key} AS old_id").distinct()
    remapped = remap_keys(
        distinct_links, "object_id", mapping, hot_keys(links, key)
    ).filter("outcome = 'moved'")
    to_update = links.join(
        remapped.selectExpr("object_id", f"old_id AS {key}", "new_id AS _new_id"),
        ["object_id", key],
    )
    return updates(to_update, {key: col("_new_id")}, links.columns)


def resolve_index_words(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Link nodes to existing target terms by matching their indexed words against term names.

    Names are normalized according to ``config``. If several terms in a taxonomy match, the lowest term id is used.
    """
    site = Site(spark, source)
    normalized_word = normalize_name("word", config.ignore_accents)
    terms = (
        site[EXISTING_TERMS]
        .filter("rtrim(name) != ''")
        .withColumn("word", normalize_name("name", config.ignore_accents))
        .groupBy("word", "taxonomy")
        .agg(expr("min_by(struct(term_taxonomy_id, taxonomy, name), term_id) AS term"))
    )
    words = (
        site[SEARCH_INDEX]
        .selectExpr("sid AS object_id", "word")
        .withColumn("word", normalized_word)
    )
    # Deduplicate before the join widens and fans out the rows. Distinct words never produce the same link.
    distinct_words = words.repartition(
        num_partitions_for_rows(spark, words.count()), "object_id", "word"
    ).distinct()
    return salted_join(
        distinct_words, terms, "word", site.hot_keys(SEARCH_INDEX, normalized_word)
    ).selectExpr("object_id", "term.*")


def merge_duplicate_terms(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge source terms that differ only in case or trailing spaces, and remap their links.

    The term with the lowest id is kept; terms with blank names are never merged. Writes both the mapping
    from old to surviving ids and the merged links. Returns the links, where ``merged_from`` is the
    number of terms merged into each. ``config.ignore_accents`` controls whether accents are also ignored.
    """
    site = Site(spark, source)
    store = open_target(spark, target)
    dedup_key = when(rtrim("name") != "", normalize_name("name", config.ignore_accents))
    terms = site[TERM_DATA].select("tid", "name", dedup_key.alias("likeness"))
    canonical_terms = terms.groupBy("likeness").agg(
        expr("min(struct(tid, name)) AS oldest")
    )
    term_mapping = salted_join(
        terms, canonical_terms, "likeness", site.hot_keys(TERM_DATA, dedup_key), "left"
    ).selectExpr(
        "tid AS old_tid",
        "coalesce(oldest.tid, tid) AS tid",
        "coalesce(oldest.name, name) AS name",
    )
    term_mapping = store.save(TERM_SURVIVORS, term_mapping)

    links = site[TERM_NODES].selectExpr("nid", "tid AS old_tid").distinct()
    remapped = salted_join(
        links, term_mapping, "old_tid", site.hot_keys(TERM_NODES, "tid")
    )
    return store.save(
        MERGED_LINKS,
        remapped.groupBy("nid", "tid", "name").agg(expr("count(1) AS merged_from")),
    )
