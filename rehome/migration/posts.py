"""Migrate posts and their attributes."""

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.migration.loading import load_tables
from rehome.operators.keys import assign_ids
from rehome.operators.reshape import conform_schema, with_coercion_counts
from rehome.plans.attributes import build_attributes
from rehome.plans.posts import build_posts, with_current_text
from rehome.schema import Table, columns
from rehome.sources.locations import Location, open_target
from rehome.sources.site import Site
from rehome.sources.tables import NODES, POSTMETA, POSTS

# A posts schema with non-nullable columns and string length limits.
STRICT_POSTS = Table(
    POSTS.name,
    columns(
        id="bigint",
        post_author="bigint",
        post_title="string",
        post_excerpt="string",
        post_content="string",
        post_parent="bigint",
    ),
    key=("id",),
    defaults={
        "post_author": 0,
        "post_title": "",
        "post_excerpt": "",
        "post_content": "",
        "post_parent": 0,
    },
    max_lengths={"post_title": 255, "post_excerpt": 65_535, "post_content": 65_535},
)


def migrate_posts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Convert scholarship nodes to cleaned posts, and return the posts table as written.

    A post's text comes from the revision its node references, even if newer ones exist; nodes whose
    referenced revision is missing are skipped. Empty paragraphs are removed, the post name is the last
    segment of the node's smallest alias, and missing text defaults to ''.
    """
    sink = open_target(spark, target)
    load_tables(sink, {POSTS: build_posts(Site(spark, source, config))})
    return sink.read(POSTS)


def migrate_posts_with_options(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    extra_types: tuple[str, ...] = ("page", "story"),
    time_zone: str = "America/New_York",
    clean_up: bool = False,
) -> DataFrame:
    """Migrate posts with additional node types, local timestamps and optional cleanup.

    Nodes of ``extra_types`` are also migrated and keep their type. Without ``clean_up``, bodies are unchanged
    and post names keep their path segments, except for a leading date.
    """
    config = MigrationConfig(
        post_types={
            **{name: name for name in extra_types},
            **DEFAULT_CONFIG.post_types,
        },
        time_zone=time_zone,
        strip_fragments=DEFAULT_CONFIG.strip_fragments if clean_up else (),
        flatten_names=clean_up,
    )
    return migrate_posts(spark, source, target, config)


def migrate_post_attributes(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Unpivot the fields of each node's latest version into key/value rows, and return them as written.

    By default the two flags always produce a row. Other fields are skipped when null, with no fallback to an
    older version. The deadline is truncated to a date.
    """
    sink = open_target(spark, target)
    sink.replace(*sink.prepare(POSTMETA, build_attributes(Site(spark, source, config))))
    return sink.read(POSTMETA)


def number_attribute_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Assign attribute row ids as the target's auto-increment would, starting at 1 and ordered by post and key."""
    keys = build_attributes(Site(spark, source)).selectExpr(*POSTMETA.key)
    return assign_ids(keys, "meta_id", POSTMETA.key)


def conform_posts(spark: SparkSession, source: Location) -> DataFrame:
    """Conform nodes of every type to the strict posts schema, and count the coerced values in each row.

    No node is rejected for its values: ``defaulted`` counts missing values replaced with defaults, and
    ``truncated`` counts values shortened to the length limit.
    """
    site = Site(spark, source)
    posts = with_current_text(site, site[NODES]).selectExpr(
        "nid AS id",
        "uid AS post_author",
        "title AS post_title",
        "teaser AS post_excerpt",
        "body AS post_content",
    )
    return conform_schema(
        with_coercion_counts(posts, STRICT_POSTS),
        STRICT_POSTS,
        keep=["defaulted", "truncated"],
    )
