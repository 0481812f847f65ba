"""Streaming jobs for versioned records. The highest version ID takes precedence, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.text import strip_fragments
from rehome.functions.values import truncate_date_text
from rehome.operators.reshape import conform_schema
from rehome.operators.versions import (
    latest_choices,
    latest_version_single_scan,
    latest_record,
)
from rehome.plans.attributes import (
    AMOUNT_FIELD,
    DEADLINE_FIELD,
    FIELD_NAMES,
    GPA_FIELD,
    as_attributes,
)
from rehome.plans.labels import with_major_label
from rehome.plans.posts import migrated_nodes, post_status
from rehome.schema import Table, columns
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import FIELDS, MAJOR_VALUES, POSTMETA, REVISIONS
from rehome.streaming.feeds import REPLAY, Feed
from rehome.streaming.following import StreamRunner
from rehome.streaming.live import LiveTable
from rehome.streaming.lookups import StaticLookup

POST_TEXTS = ("post_title", "post_content", "post_excerpt", "post_status")


def _latest_links(links: DataFrame) -> DataFrame:
    return latest_choices(links, "object_id", "vid", "label")


LIVE_POSTS = LiveTable(
    Table(
        "live_posts",
        {"id": "bigint", "vid": "bigint", **dict.fromkeys(POST_TEXTS, "string")},
        key=("id",),
        defaults=dict.fromkeys(POST_TEXTS, ""),
    ),
    merge=lambda posts: latest_record(posts, "id", "vid", POST_TEXTS),
)

# Flag fields always produce a row, so a version is recorded even if it clears every other field.
LIVE_ATTRIBUTES = LiveTable(
    Table("live_postmeta", {**POSTMETA.columns, "vid": "bigint"}, key=POSTMETA.key),
    merge=lambda attributes: latest_version_single_scan(attributes, "post_id", "vid"),
)

# A row with a null label is a tombstone. It records a version with no links, so that an older version
# arriving late is still recognized as stale.
LIVE_MAJORS = LiveTable(
    Table(
        "live_major_links", columns(object_id="bigint", label="string", vid="bigint")
    ),
    merge=_latest_links,
    shown="label IS NOT NULL",
)

COMPLETE_REVISIONS = LiveTable(
    Table(
        "complete_revisions",
        columns(
            vid="bigint",
            nid="bigint",
            saved="bigint",
            teaser="string",
            gpa="decimal(3,2)",
            award="string",
            deadline="string",
        ),
        key=("vid",),
    )
)


def stream_posts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert the cleaned text of each scholarship's latest revision as edits arrive.

    Nodes are read once, at the start of the run.
    """
    site = Site(spark, source, config)
    nodes = migrated_nodes(site).withColumn("post_status", post_status())
    nodes = StaticLookup(
        nodes.selectExpr("nid", "nid AS id", "title AS post_title", "post_status"),
        "nid",
    )

    def build_latest_posts(revisions: DataFrame) -> DataFrame:
        posts = nodes.join(
            latest_record(revisions, "nid", "vid", ["body", "teaser AS post_excerpt"])
        )
        cleaned = posts.withColumn(
            "post_content", strip_fragments("body", config.strip_fragments)
        )
        return conform_schema(cleaned, LIVE_POSTS.table)

    runner = StreamRunner(site, feed, target, LIVE_POSTS)
    return runner.run(
        runner.stream(REVISIONS.narrowed("vid", "nid", "body", "teaser")),
        build_latest_posts,
    )


def stream_post_attributes(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Maintain the key/value attributes of each node's latest version.

    A new version replaces all of the node's rows, so clearing a field deletes its row.
    """
    runner = StreamRunner(Site(spark, source), feed, target, LIVE_ATTRIBUTES)
    return runner.run(
        runner.stream(FIELDS),
        lambda versions: as_attributes(
            latest_record(versions, "nid", "vid", FIELD_NAMES)
        ),
    )


def stream_major_links(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Maintain the majors of each node's latest version, whose rows may span several micro-batches.

    Rows of the same version accumulate. A higher version replaces the whole set, even if it has no known major.
    """
    site = Site(spark, source)

    def build_major_links(values: DataFrame) -> DataFrame:
        return _latest_links(
            with_major_label(site, values).withColumnRenamed("nid", "object_id")
        )

    runner = StreamRunner(site, feed, target, LIVE_MAJORS)
    return runner.run(runner.stream(MAJOR_VALUES), build_major_links)


def stream_complete_revisions(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Join the text and field streams, emitting each version once both sides have arrived.

    Either side may arrive first and the delay is unbounded, so the join has no watermark. Revision bodies
    are excluded from the join state. Each feed must deliver a version only once.
    """
    runner = StreamRunner(Site(spark, source), feed, target, COMPLETE_REVISIONS)
    texts = runner.stream(REVISIONS.narrowed("vid", "nid", "saved", "teaser"))
    fields = runner.stream(
        FIELDS.narrowed("vid", GPA_FIELD, AMOUNT_FIELD, DEADLINE_FIELD)
    )
    fields = fields.withColumn(DEADLINE_FIELD, truncate_date_text(DEADLINE_FIELD)).toDF(
        "vid", "gpa", "award", "deadline"
    )
    return runner.run(texts.join(fields, "vid"), mode="append")
