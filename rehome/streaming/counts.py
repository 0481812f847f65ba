"""Deduplicated streaming jobs that count each row once, no matter how often or how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import epoch_to_datetime
from rehome.plans.categories import importable_terms
from rehome.plans.labels import match_degree_words
from rehome.schema import Table, columns
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import REVISIONS, SEARCH_INDEX, TERM_NODES
from rehome.streaming.feeds import REPLAY, Feed
from rehome.streaming.following import StreamRunner
from rehome.streaming.live import LiveTable
from rehome.streaming.lookups import StaticLookup

# Maps each daily activity metric to the column whose distinct values it counts.
ACTIVITY_COUNTS = {"revisions": "vid", "nodes": "nid", "editors": "uid"}


def _merge_link_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term_id").agg(
        expr("min(name) AS name"), expr("sum(count) AS count")
    )


def _count_activity(newcomers: DataFrame) -> DataFrame:
    counts = [
        expr(f"count_if(counted_as = '{name}') AS {name}") for name in ACTIVITY_COUNTS
    ]
    return newcomers.groupBy("edit_day").agg(*counts)


def _merge_activity_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("edit_day").agg(
        *[expr(f"sum({name}) AS {name}") for name in ACTIVITY_COUNTS]
    )


LIVE_DEGREES = LiveTable(
    Table(
        "live_degree_links",
        columns(object_id="bigint", name="string"),
        key=("object_id", "name"),
    )
)
LIVE_CATEGORY_COUNTS = LiveTable(
    Table(
        "live_category_counts",
        columns(term_id="bigint", name="string", count="bigint"),
        key=("term_id",),
    ),
    merge=_merge_link_counts,
)
EDIT_ACTIVITY = LiveTable(
    Table(
        "edit_activity",
        {"edit_day": "date", **dict.fromkeys(ACTIVITY_COUNTS, "bigint")},
        key=("edit_day",),
    ),
    merge=_merge_activity_counts,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task. This aggregation combines them before
    the shuffle: a row is new as long as its first and last batch are the same. Batches are identified by
    their start time, which Spark records and reuses when it retries a batch.
    """
    seen = (
        stream.selectExpr("*", "current_timestamp() AS _batch_time")
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
    )
    return seen.filter("_is_new").drop("_is_new")


def stream_degree_links(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Append each node-to-degree link exactly once as search index rows arrive."""
    site = Site(spark, source, config)
    runner = StreamRunner(site, feed, target, LIVE_DEGREES)
    links = match_degree_words(site, runner.stream(SEARCH_INDEX)).toDF(
        *LIVE_DEGREES.table.columns
    )
    return runner.run(deduplicate_stream(links))


def stream_category_counts(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Maintain an exact node count for each category that has at least one link.

    State is keyed by link rather than by category, so a popular category does not cause skew.
    Terms are read once, at the start of the run.
    """
    site = Site(spark, source, config)
    runner = StreamRunner(site, feed, target, LIVE_CATEGORY_COUNTS)
    terms = importable_terms(site).selectExpr(
        "tid", "tid AS term_id", "coalesce(name, '') AS name"
    )
    terms = StaticLookup(terms, "tid")
    return runner.run(
        deduplicate_stream(runner.stream(TERM_NODES)),
        lambda links: terms.join(links.groupBy("tid").count()),
    )


def stream_edit_activity(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Maintain exact daily counts of revisions, edited nodes and editors, to plan and monitor a content freeze.

    A revision is counted on the UTC day it was saved, no matter how late it arrives.
    """
    runner = StreamRunner(Site(spark, source), feed, target, EDIT_ACTIVITY)
    revisions = runner.stream(REVISIONS.narrowed("vid", "nid", "uid", "saved"))
    dated = revisions.withColumn("edit_day", epoch_to_datetime("saved").cast("date"))
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in ACTIVITY_COUNTS.items()
    )
    ids = dated.selectExpr(
        "edit_day", f"stack({len(ACTIVITY_COUNTS)}, {stack_args}) AS (counted_as, id)"
    ).dropna()
    return runner.run(deduplicate_stream(ids), _count_activity)
