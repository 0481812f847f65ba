"""Audit the empty HTML elements that editing tools leave in revision bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.markup import find_empty_elements
from rehome.functions.text import strip_fragments
from rehome.operators.membership import bloom_prefilter
from rehome.operators.reshape import union_batches
from rehome.plans.posts import migrated_nodes
from rehome.runtime import checkpoint_measured
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import REVISIONS


def find_empty_markup(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find empty HTML elements in revision bodies and count them before and after the migration.

    Each variant is a separate ``fragment`` that can be added to the ``strip_fragments`` setting. ``occurrences`` is its
    count across all revisions, ``revisions`` is the number of revisions containing it, and ``left_in_posts`` is its
    count after cleanup, including elements emptied by the cleanup itself. Only fragments are shuffled, never bodies.
    """
    site = Site(spark, source, config)
    source_fragments = site[REVISIONS].select(
        find_empty_elements("body").alias("found")
    )
    source_counts = source_fragments.selectExpr(
        "stack(2, found, 1L, 0L, array_distinct(found), 0L, 1L) AS (fragments, occurrences, revisions)"
    )

    current_versions = (
        migrated_nodes(site).groupBy("vid").agg(expr("count(1) AS left_in_posts"))
    )
    current_versions, metrics = checkpoint_measured(current_versions, rows="count(1)")
    remaining_fragments = bloom_prefilter(
        site[REVISIONS], "vid", current_versions, metrics["rows"]
    ).select(
        "vid",
        find_empty_elements(strip_fragments("body", config.strip_fragments)).alias(
            "fragments"
        ),
    )
    exploded = union_batches(
        [source_counts, remaining_fragments.join(current_versions, "vid")]
    ).withColumn("fragment", explode_outer("fragments"))
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("occurrences", "revisions", "left_in_posts")
    ]
    return exploded.filter("fragment IS NOT NULL").groupBy("fragment").agg(*sum_exprs)
