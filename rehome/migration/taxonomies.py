"""Migrate taxonomy terms and their links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, every, when

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.migration.loading import check_keys, load_tables
from rehome.operators.keys import assign_ids, get_max_id
from rehome.operators.reshape import union_batches
from rehome.operators.skew import hot_keys, salted_join
from rehome.plans.taxonomies import (
    MaxIds,
    build_taxonomies,
    build_vocabulary,
    build_taxonomy_tables,
    with_target_taxonomy_names,
    with_link_counts,
)
from rehome.runtime import checkpoint
from rehome.schema import Table
from rehome.sources.base import Sink
from rehome.sources.editing import TableEditor
from rehome.sources.locations import Location, open_editor, open_target
from rehome.sources.site import Site
from rehome.sources.tables import RELATIONSHIPS, TAXONOMY, TERMS

CATEGORY_COLUMNS = (
    "term_id",
    "name",
    "slug",
    "term_group",
    "taxonomy",
    "description",
    "parent",
)

Tables = dict[Table, DataFrame]


def _read_excluding_taxonomy(editor: TableEditor, taxonomy: str) -> Tables:
    """Read the target's term tables, excluding one taxonomy. Terms shared with another taxonomy are retained."""
    retained = {
        table: editor.read(table)
        for table in (TERMS, TAXONOMY, RELATIONSHIPS)
        if editor.exists(table)
    }
    if TAXONOMY not in retained:
        return retained
    is_excluded = col("taxonomy").eqNullSafe(taxonomy)
    excluded_terms = (
        retained[TAXONOMY]
        .groupBy("term_id")
        .agg(every(is_excluded).alias("goes"))
        .filter("goes")
    )
    excluded_rows, retained[TAXONOMY] = retained[TAXONOMY].filter(
        is_excluded
    ), retained[TAXONOMY].filter(~is_excluded)
    if TERMS in retained:
        retained[TERMS] = retained[TERMS].join(excluded_terms, "term_id", "left_anti")
    if RELATIONSHIPS in retained:
        links = retained[RELATIONSHIPS]
        key = "term_taxonomy_id"
        retained[RELATIONSHIPS] = salted_join(
            links, excluded_rows.select(key), key, hot_keys(links, key), "left_anti"
        )
    return retained


def _get_max_ids(retained: Tables) -> MaxIds:
    id_dfs_by_column = (
        [df.select(column) for table, df in retained.items() if column in table.columns]
        for column in MaxIds._fields
    )
    return MaxIds(*[get_max_id(id_dfs) if id_dfs else 0 for id_dfs in id_dfs_by_column])


def _resolve_term_id_conflicts(retained: Tables, categories: DataFrame) -> Tables:
    """Free the categories' term ids: drop a conflicting term if it is the same category, otherwise remap its id."""
    retained, category_ids = dict(retained), categories.select("term_id")
    id_dfs = [
        retained[table].select("term_id")
        for table in (TERMS, TAXONOMY)
        if table in retained
    ]
    if not id_dfs:
        return retained
    conflicts = category_ids.join(union_batches(id_dfs), "term_id", "left_semi")
    if TERMS in retained:
        matched = categories.join(
            retained[TERMS], ["term_id", "name", "slug"], "left_semi"
        ).select("term_id")
        conflicts, retained[TERMS] = (
            df.join(matched, "term_id", "left_anti")
            for df in (conflicts, retained[TERMS])
        )
    id_mapping = assign_ids(
        conflicts, "new_id", ["term_id"], get_max_id([category_ids, *id_dfs])
    )
    for table, column in (
        (TERMS, "term_id"),
        (TAXONOMY, "term_id"),
        (TAXONOMY, "parent"),
    ):
        if table in retained:
            joined = salted_join(
                retained[table], id_mapping.toDF(column, "new_id"), column, [0], "left"
            )
            retained[table] = joined.withColumn(
                column, coalesce("new_id", column)
            ).drop("new_id")
    return retained


def _replace_taxonomy(
    site: Site,
    sink: Sink,
    taxonomy: str,
    shown: Sequence[str] = (),
    with_links: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Replace one taxonomy's terms and links, retain all other rows, and return its vocabulary and links."""
    editor = open_editor(site.spark, sink)
    links = None
    retained = _read_excluding_taxonomy(editor, site.config.target_taxonomy(taxonomy))
    if with_links:
        vocabulary, links = build_taxonomies(site, [taxonomy], _get_max_ids(retained))
        links = checkpoint(links.selectExpr(*RELATIONSHIPS.columns, *shown))
    else:
        vocabulary = build_vocabulary(site, [taxonomy], _get_max_ids(retained))
    table_dfs = build_taxonomy_tables(site, vocabulary, links) | (
        {RELATIONSHIPS: links} if with_links else {}
    )
    if retained:
        check_keys(table_dfs)
        retained = (
            _resolve_term_id_conflicts(retained, vocabulary)
            if taxonomy == "category"
            else retained
        )
        merged = {
            table: df.unionByName(editor.fit(table, table_dfs[table]))
            for table, df in retained.items()
        }
        editor.replace_tables(table_dfs | merged)
    else:
        sink.replace_tables(table_dfs)
    return with_target_taxonomy_names(vocabulary, site.config), links


def _migrate_labels(site: Site, target: Location | None, taxonomy: str) -> DataFrame:
    _, links = _replace_taxonomy(
        site, open_target(site.spark, target), taxonomy, shown=["name", "slug"]
    )
    return links.drop("term_taxonomy_id")


def migrate_categories(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Import the referenced source terms as categories, and return one row per category.

    A category keeps its source id and its smallest parent id. A different target term with the same id is assigned
    a new one; its links reference the taxonomy row id, so they need no update. If the target already has links,
    the category links are replaced as well.
    """
    site = Site(spark, source, config)
    sink = open_target(spark, target)
    vocabulary, _ = _replace_taxonomy(
        site, sink, "category", with_links=sink.exists(RELATIONSHIPS)
    )
    return vocabulary.selectExpr(*CATEGORY_COLUMNS)


def migrate_degrees(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the degree taxonomy, and return each node's links to it.

    The source site stores degrees only as words in its search index. Words are matched to degrees ignoring
    case and trailing spaces. A term is created for every degree, even if unused.
    """
    return _migrate_labels(Site(spark, source, config), target, "degree")


def migrate_classes(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the class standings of each node's latest version as a taxonomy, and return the links.

    A term is created only for standings that at least one node requires. Unknown codes are dropped.
    """
    return _migrate_labels(Site(spark, source, config), target, "class")


def migrate_majors(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the majors of each node's latest version as a taxonomy, and return the links.

    A value that matches no known code becomes its own major, so that free-text entries are preserved.
    Labels are deduplicated ignoring case and trailing spaces.
    """
    return _migrate_labels(Site(spark, source, config), target, "major")


def migrate_vocabulary(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the terms of all four taxonomies with contiguous, deterministic ids, and return them.

    Ids are assigned to categories, degrees, classes and majors, in that order. ``migrate_term_links`` derives
    the same ids, and ``recount_terms`` then populates the counts.
    """
    site = Site(spark, source, config)
    vocabulary = build_vocabulary(site)
    load_tables(open_target(spark, target), build_taxonomy_tables(site, vocabulary))
    return with_target_taxonomy_names(vocabulary, config)


def migrate_term_links(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write every node's links to its categories, degrees, classes and majors, and return them with term names."""
    sink = open_target(spark, target)
    output_columns = ("object_id", "taxonomy", "source_tid", "name", "term_taxonomy_id")
    _, links = build_taxonomies(Site(spark, source, config))
    named_links = checkpoint(
        with_target_taxonomy_names(links, config).selectExpr(*output_columns)
    )
    load_tables(sink, {RELATIONSHIPS: named_links})
    return named_links


def recount_terms(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Update each taxonomy row's count of linked nodes, and return the counts with term names.

    Counts are based on the target's links, including those of private posts, and no other column changes. A target
    with neither terms nor taxonomy rows is first populated with those of the source, along with their links.
    """
    site = Site(spark, source, config)
    editor = open_editor(spark, target)
    if not editor.exists(TAXONOMY):
        if editor.exists(TERMS):
            raise ValueError(
                f"the target has terms but no {TAXONOMY.name} to store counts in"
            )
        vocabulary, links = build_taxonomies(site)
        editor.replace_tables(
            {**build_taxonomy_tables(site, vocabulary), RELATIONSHIPS: links}
        )
    terms, links = (editor.read_or_empty(table) for table in (TERMS, RELATIONSHIPS))
    link_counts = editor.save(TAXONOMY, with_link_counts(editor.read(TAXONOMY), links))
    source_tid = when(
        col("taxonomy") == config.target_taxonomy("category"), col("term_id")
    ).otherwise(0)
    named_counts = link_counts.join(terms.select("term_id", "name"), "term_id")
    return named_counts.select(
        "taxonomy", source_tid.alias("source_tid"), "name", "count"
    )
