"""Run all routine maintenance jobs on an existing target in sequence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.maintenance.posts import CUT_OVER_DAY, expire_posts, purge_attributes
from rehome.maintenance.terms import remap_stored_links, retag_as_category, upsert_terms
from rehome.migration.taxonomies import recount_terms
from rehome.operators.reshape import union_batches
from rehome.sources.locations import Location, open_editor, open_target
from rehome.sources.tables import POSTMETA, POSTS, RELATIONSHIPS, TAXONOMY, TERMS

REPORT_COLUMNS = {
    POSTS: ("id", "post_status AS label"),
    POSTMETA: ("post_id AS id",),
    TERMS: ("term_id AS id", "slug AS label"),
    TAXONOMY: ("term_taxonomy_id AS id", "taxonomy AS label", "count"),
    RELATIONSHIPS: ("term_taxonomy_id AS id",),
}


def maintain_target_in_place(
    spark: SparkSession,
    source: Location,
    target: Location,
    run_date: date | str = CUT_OVER_DAY,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Finalize a target whose links still reference term ids, and return a summary per table and id.

    Upserts the source's categories, purges staged attributes, remaps links, renames tags, recounts terms and
    unpublishes expired posts. Each step is a separate idempotent job, so an interrupted run can safely be restarted.
    The ``label`` column holds a post's status, a term's slug or a taxonomy row's taxonomy.
    """
    store = open_target(spark, target)
    editor = open_editor(spark, store)
    upsert_terms(spark, source, editor, config)
    purge_attributes(spark, editor)
    remap_stored_links(spark, editor)
    retag_as_category(spark, source, editor, config)
    recount_terms(spark, source, editor, config)
    expire_posts(spark, source, editor, run_date, config)
    report_rows = union_batches(
        store.read(table).selectExpr(f"'{table.name}' AS target_table", *exprs)
        for table, exprs in REPORT_COLUMNS.items()
    )
    return report_rows.groupBy("target_table", "id").agg(
        expr("count(1) AS row_count"),
        expr("min(label) AS label"),
        expr("min(count) AS stored_count"),
    )
