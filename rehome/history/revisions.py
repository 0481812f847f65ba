"""Migrate or archive the revisions that the main migration skips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import epoch_to_datetime
from rehome.operators.sequences import with_sequence_columns
from rehome.operators.versions import max_per_key
from rehome.plans.posts import migrated_nodes
from rehome.schema import Table, columns
from rehome.sources.locations import Location, open_target
from rehome.sources.site import Site
from rehome.sources.tables import NODES, REVISIONS

POST_HISTORY = Table(
    "post_history",
    columns(
        vid="bigint",
        post_id="bigint",
        revision_no="bigint",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
        post_content="string",
        content_changed="boolean",
    ),
    key=("vid",),
)
PRUNED_REVISIONS = Table(
    "pruned_revisions",
    {**REVISIONS.columns, "tier": "string"},
    key=("vid",),
    partition_by=("tier",),
)


def migrate_revision_history(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write and return every scholarship revision with its revision number and validity period.

    Revisions are ordered by version id because timestamps can tie or be out of order. ``content_changed``
    distinguishes content edits from saves that left the body unchanged.
    """
    site = Site(spark, source, config)
    revisions = with_sequence_columns(
        site[REVISIONS].selectExpr(
            "nid", "vid", "saved", "coalesce(body, '') AS post_content"
        ),
        "nid",
        "vid",
        site.hot_keys(REVISIONS, "nid"),
        previous=["post_content"],
        following=["saved"],
        owners=migrated_nodes(site).selectExpr("nid", "vid AS current_vid"),
    )
    history = revisions.withColumnsRenamed(
        {"nid": "post_id", "position": "revision_no"}
    ).withColumns(
        {
            "valid_from": epoch_to_datetime("saved", config.time_zone),
            "valid_to": epoch_to_datetime("following.saved", config.time_zone),
            "is_current": expr("vid <=> current_vid"),
            "content_changed": expr(
                "post_content IS DISTINCT FROM previous.post_content"
            ),
        }
    )
    return open_target(spark, target).save(POST_HISTORY, history)


def prune_old_revisions(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Split revisions into retained and archived tiers, and report the storage savings per node.

    A revision is retained if a node references it or if it is the latest revision of an existing node. Both tiers
    are written together as the ``kept`` and ``archive`` partitions of ``pruned_revisions``, so each revision is
    in exactly one tier even if the job is interrupted or rerun. The source is not modified.
    """
    site = Site(spark, source)
    latest_revisions = max_per_key(site[REVISIONS], ["nid"], "vid").join(
        site[NODES].selectExpr("nid"), "nid"
    )
    retained_vids = (
        latest_revisions.selectExpr("vid")
        .union(site[NODES].selectExpr("vid"))
        .distinct()
    )
    tiered = site[REVISIONS].join(
        retained_vids.selectExpr("vid", "'kept' AS tier"), "vid", "left"
    )
    written = open_target(spark, target).save(
        PRUNED_REVISIONS, tiered.fillna({"tier": "archive"})
    )
    size_expr = (
        "bigint(coalesce(octet_length(body), 0)) + coalesce(octet_length(teaser), 0)"
    )
    return written.groupBy("nid").agg(
        expr("count_if(tier = 'kept') AS kept_rows"),
        expr("count_if(tier = 'archive') AS archived_rows"),
        expr(f"sum(if(tier = 'archive', {size_expr}, 0)) AS archived_bytes"),
    )
