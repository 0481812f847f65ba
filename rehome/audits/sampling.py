"""Stratified sampling of posts for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.operators.sequences import with_sequence_columns
from rehome.plans.posts import post_nodes, post_status, with_node_path
from rehome.runtime import checkpoint_measured
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import ALIASES

STRATA = range(4)


def sample_posts_for_review(
    spark: SparkSession,
    source: Location,
    one_in: int = 50,
    seed: int = 0,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sample ``ceil(stratum_size / one_in)`` posts from each of four strata for manual review.

    The strata are published and private posts, with and without an alias, so rare combinations are covered
    too. Posts are ranked by a hash of their id and the seed, and the lowest hashes are selected. Sampling is
    uniform within each stratum and deterministic regardless of input order or partitioning.
    """
    site = Site(spark, source, config)
    aliased_paths = (
        site[ALIASES].dropna().selectExpr("src", "true AS has_alias").distinct()
    )
    posts = (
        with_node_path(post_nodes(site))
        .join(aliased_paths, "src", "left")
        .fillna({"has_alias": False})
    )
    hashed_posts, stratum_counts = checkpoint_measured(
        posts.withColumn("post_status", post_status()).selectExpr(
            "nid AS id",
            "post_status",
            "has_alias",
            "2 * int(post_status = 'publish') + int(has_alias) AS stratum",
            f"xxhash64({int(seed)}, nid) AS lot",
        ),
        **{f"size_{stratum}": f"count_if(stratum = {stratum})" for stratum in STRATA},
    )
    stratum_size = array(
        *[lit(stratum_counts[f"size_{stratum}"]) for stratum in STRATA]
    )[col("stratum")]
    ranked = with_sequence_columns(hashed_posts, "stratum", "lot", STRATA).withColumn(
        "stratum_size", stratum_size.cast("bigint")
    )
    sampled = ranked.filter(f"(position - 1) * {int(one_in)} < stratum_size")
    return sampled.selectExpr("id", "post_status", "has_alias", "stratum_size")
