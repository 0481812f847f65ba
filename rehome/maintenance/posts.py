"""Maintenance jobs for posts and attributes already loaded into the target."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.markup import strip_empty_elements
from rehome.functions.values import parse_date
from rehome.operators.changes import Changes, deletes, updates
from rehome.operators.membership import filter_by_keys
from rehome.operators.mutations import literal_rows, update_where
from rehome.operators.reshape import union_batches
from rehome.operators.skew import hot_keys, salted_join
from rehome.plans.attributes import EXPIRY_FIELD, latest_fields
from rehome.plans.labels import STAGED_META_KEYS
from rehome.plans.posts import build_posts, post_nodes, post_status, with_current_text
from rehome.plans.site import build_site_tables
from rehome.plans.taxonomies import with_link_counts
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table, columns
from rehome.sources.base import Sink
from rehome.sources.locations import Location, open_editor
from rehome.sources.site import Site
from rehome.sources.tables import POSTMETA, POSTS, RELATIONSHIPS, TAXONOMY

# Go-live date of the new site, and the first run date for post expiry.
CUT_OVER_DAY = date(2017, 11, 1)

# Elements that are safe to remove when empty. Inline elements are excluded as their whitespace may separate words.
BLOCK_TAGS = ("p", "div", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6")

# Post bodies with the revision that each was loaded from.
SYNCED_POSTS = Table(
    "synced_posts",
    columns(id="bigint", vid="bigint", post_content="string"),
    key=("id",),
)
POST_STATUSES = Table(
    "post_statuses", columns(id="bigint", post_status="string"), key=("id",)
)


def sync_posts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Incrementally sync post bodies from the source and return the action taken for each post.

    Changes are detected by revision id only. Bodies are joined only to the changed rows, which are usually few
    enough to avoid shuffling the bodies. ``action`` is 'insert', 'update', 'delete' or 'keep'. The merged table
    replaces the previous one atomically, so an interrupted merge loses no data. The initial load inserts every
    post. Bodies are written to ``synced_posts``; use ``sync_site_incrementally`` to update the migrated site itself.
    """
    site = Site(spark, source, config)
    store = open_editor(spark, target)
    if not store.exists(SYNCED_POSTS):
        store.truncate(SYNCED_POSTS)
    existing = store.read(SYNCED_POSTS)
    source_revisions = post_nodes(site).selectExpr("nid AS id", "vid")
    action = "CASE WHEN old_vid IS NULL THEN 'insert' WHEN vid IS NULL THEN 'delete' ELSE 'update' END"
    compared = existing.selectExpr("id", "vid AS old_vid").join(
        source_revisions, "id", "full"
    )
    changes = checkpoint(
        compared.filter("old_vid IS DISTINCT FROM vid").selectExpr(
            "*", f"{action} AS action"
        )
    )

    upserts = with_current_text(site, changes).selectExpr(
        "id", "vid", "coalesce(body, '') AS post_content"
    )
    merged = store.save(
        SYNCED_POSTS, existing.join(changes, "id", "left_anti").unionByName(upserts)
    )
    report = union_batches(
        [
            merged.join(changes.drop("vid"), "id", "left"),
            changes.filter("action = 'delete'"),
        ]
    )
    return report.selectExpr(
        "id",
        "coalesce(action, 'keep') AS action",
        "if(action IS NULL, vid, old_vid) AS old_vid",
        "vid AS new_vid",
        "post_content",
    )


def expire_posts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_date: date | str = CUT_OVER_DAY,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Set published posts that expired before ``run_date`` to private and return the status of every post.

    The expiry date comes from the latest version of the node's fields; posts without a parseable date never
    expire. Updates the target's posts table if it exists. Otherwise only ids and statuses are stored, in
    ``post_statuses``.
    """
    site = Site(spark, source, config)
    store = open_editor(spark, target)
    table = POSTS if store.exists(POSTS) else POST_STATUSES
    posts = store.read_or_create(
        table,
        lambda: post_nodes(site).withColumns(
            {"id": col("nid"), "post_status": post_status()}
        ),
    )
    expiries = latest_fields(site, EXPIRY_FIELD).select(
        expr("nid AS id"), parse_date(EXPIRY_FIELD).alias("expires")
    )
    is_expired = f"post_status = 'publish' AND expires < DATE '{date.fromisoformat(str(run_date))}'"
    statuses = posts.select("id", "post_status").join(expiries.dropna(), "id", "left")
    statuses = checkpoint(
        statuses.selectExpr(
            "id", "expires", "post_status", f"({is_expired}) IS TRUE AS unpublished"
        )
    )
    expired = filter_by_keys(
        posts.filter("post_status = 'publish'"), "id", statuses.filter("unpublished")
    )
    private = lit("private")
    store.apply(store.record(table, updates(expired, {"post_status": private})))
    return update_where(statuses, {"post_status": private}, statuses["unpublished"])


def strip_empty_markup(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tags: Sequence[str] = BLOCK_TAGS,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Remove empty block elements from stored posts, regardless of formatting or nesting, and return the changed posts.

    Handles cases that literal ``strip_fragments`` matching misses. Elements with an id or name are preserved. Results
    include the new ``post_content`` and ``removed_chars``. A missing posts table is first loaded from the source.
    """
    store = open_editor(spark, target)
    posts = store.read_or_create(
        POSTS, lambda: build_posts(Site(spark, source, config))
    )
    changes = store.record(
        POSTS,
        updates(posts, {"post_content": strip_empty_elements("post_content", tags)}),
    )
    store.apply(changes)
    removed_chars_expr = (
        "bigint(length(old.post_content) - length(new.post_content)) AS removed_chars"
    )
    return changes.rows.selectExpr("new.id", "new.post_content", removed_chars_expr)


def drop_stranded_rows(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Delete orphaned links and attributes (those with no matching post) and return deleted row counts per node.

    Links and attributes are migrated for every node, so a term's count can exceed the number of posts on its page.
    Term counts are corrected in the same batch. Without a ``target``, the source is first migrated to a temp directory.
    """
    store = open_editor(spark, target)
    if target is None:
        site_tables = build_site_tables(Site(spark, source, config))
        run_concurrently(
            spark, lambda table: store.replace(table, site_tables[table]), site_tables
        )
    posts = store.read(POSTS).selectExpr("id AS nid", "true AS has_post")
    links = store.read(RELATIONSHIPS).selectExpr("*", "object_id AS nid")
    links = salted_join(links, posts, "nid", hot_keys(links, "nid"), "left")
    attributes = (
        store.read(POSTMETA)
        .selectExpr("*", "post_id AS nid")
        .join(posts, "nid", "left")
    )

    child_rows = {POSTMETA: attributes, RELATIONSHIPS: links}

    def build_changes(table: Table) -> Changes:
        if table is TAXONOMY:
            return store.differences(
                table, with_link_counts(store.read(table), links.filter("has_post"))
            )
        orphans = (
            child_rows[table]
            .filter("has_post IS NULL")
            .select(*store.read(table).columns)
        )
        return store.record(table, deletes(orphans))

    attribute_deletes, link_deletes, count_updates = run_concurrently(
        spark, build_changes, (*child_rows, TAXONOMY)
    )
    store.apply(attribute_deletes, link_deletes, count_updates)
    return (
        union_batches(
            [
                link_deletes.rows.select("old.object_id"),
                attribute_deletes.rows.select("old.post_id"),
            ]
        )
        .groupBy(coalesce("object_id", "post_id").alias("nid"))
        .agg(
            expr("count(object_id) AS dropped_links"),
            expr("count(post_id) AS dropped_attributes"),
        )
    )


def append_attributes(store: Sink, batches: Sequence[DataFrame]) -> None:
    """Atomically append batches to the attribute table, matching columns by name and keeping duplicates."""
    store.append(POSTMETA, union_batches(batches))


def purge_attributes(
    spark: SparkSession,
    target: Location,
    keys: Sequence[str] = tuple(STAGED_META_KEYS.values()),
    also_report: Sequence[str] = (),
) -> DataFrame:
    """Delete the target's attribute rows by key and return ``rows_before`` and ``rows_after`` for each key.

    Defaults to the degree, class and major rows, which are redundant once converted to taxonomies.
    Keys in ``keys`` and ``also_report`` are reported even if they have no rows.
    """
    store = open_editor(spark, target)
    counts_before = checkpoint(store.read(POSTMETA).groupBy("meta_key").count())
    store.delete(POSTMETA, col("meta_key").isin(list(keys)))
    remaining_rows = store.read(POSTMETA).selectExpr("meta_key", "1 AS is_stored")
    report_keys = literal_rows(
        store.spark, ["meta_key"], [(key,) for key in (*keys, *also_report)]
    )
    return (
        union_batches([counts_before, remaining_rows, report_keys])
        .groupBy("meta_key")
        .agg(
            expr("coalesce(sum(count), 0) AS rows_before"),
            expr("count(is_stored) AS rows_after"),
        )
    )
