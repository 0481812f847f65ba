"""Post-load data quality checks for a target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.operators.digests import row_digest
from rehome.operators.keys import find_duplicate_keys
from rehome.operators.mutations import literal_rows
from rehome.operators.reshape import union_batches
from rehome.plans.labels import STAGED_META_KEYS
from rehome.plans.site import build_site_tables
from rehome.plans.taxonomies import with_link_counts
from rehome.schema import Table
from rehome.sources.base import Source
from rehome.sources.locations import Location, open_target
from rehome.sources.site import Site
from rehome.sources.tables import POSTMETA, POSTS, RELATIONSHIPS, TAXONOMY, TERMS

MIGRATED_TABLES = (POSTS, POSTMETA, TERMS, TAXONOMY, RELATIONSHIPS)


def _find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    key_counts = child_df.groupBy(expr(f"{foreign_key} AS held")).agg(
        expr("count(1) AS copies")
    )
    return key_counts.join(
        parent_df.selectExpr(f"{parent_key} AS held"), "held", "left_anti"
    )


def _to_unit_counts(df: DataFrame) -> DataFrame:
    return df.selectExpr("1L AS copies")


def _find_violations(target: Source) -> dict[tuple[str, str], DataFrame]:
    """Return violations keyed by (check name, severity), with the number of affected rows in ``copies``."""
    table_dfs = {table: target.read(table) for table in MIGRATED_TABLES}
    posts, attributes, terms, taxonomy, links = table_dfs.values()
    recounted = with_link_counts(taxonomy.withColumnRenamed("count", "stored"), links)
    slugs = terms.join(taxonomy, "term_id")
    errors = {
        **{
            f"repeated_key_in_{table.name}": find_duplicate_keys(df, table.key)
            for table, df in table_dfs.items()
        },
        "link_without_taxonomy_row": _find_orphans(
            links, "term_taxonomy_id", taxonomy, "term_taxonomy_id"
        ),
        "taxonomy_row_without_term": _find_orphans(
            taxonomy, "term_id", terms, "term_id"
        ),
        "wrong_link_count": _to_unit_counts(
            recounted.filter("stored IS DISTINCT FROM count")
        ),
        "staged_attribute": _to_unit_counts(
            attributes.filter(col("meta_key").isin(*STAGED_META_KEYS.values()))
        ),
    }
    warnings = {
        "link_without_post": _find_orphans(links, "object_id", posts, "id"),
        "attribute_without_post": _find_orphans(attributes, "post_id", posts, "id"),
        "parent_without_term": _find_orphans(
            taxonomy.filter("parent != 0"), "parent", terms, "term_id"
        ),
        "post_without_name": _to_unit_counts(posts.filter("post_name = ''")),
        "shared_post_name": find_duplicate_keys(
            posts.filter("post_name != ''"), ["post_name"]
        ),
        "shared_slug": find_duplicate_keys(slugs, ["taxonomy", "slug"]),
    }
    by_severity = {"error": errors, "warning": warnings}
    return {
        (name, severity): df
        for severity, checks in by_severity.items()
        for name, df in checks.items()
    }


def verify_target(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Validate a loaded target before it goes live, and count the rows that fail each check.

    An 'error' violates the target's integrity constraints; a migration never produces one. A 'warning' is a data
    quality issue inherited from the source, such as duplicate post names; other jobs detect and repair those.

    The target is not modified. If none is given, the source is first migrated into a temporary directory.
    """
    store = open_target(spark, target, to_write=False)
    if target is None:
        store.replace_tables(build_site_tables(Site(spark, source, config)))
    violations = _find_violations(store)
    failures = union_batches(
        df.selectExpr(f"'{name}' AS check_name", "copies")
        for (name, _), df in violations.items()
    )
    totals = failures.groupBy("check_name").agg(expr("sum(copies) AS failing_rows"))
    return (
        literal_rows(spark, ["check_name", "severity"], list(violations))
        .join(totals, "check_name", "left")
        .fillna(0)
    )


def _diff_table(table: Table, left: DataFrame, right: DataFrame) -> DataFrame:
    digest = row_digest(*table.columns)
    sides = {"in_left": left, "in_right": right}
    digests_df = union_batches(
        df.select(*table.key, digest.alias(side)) for side, df in sides.items()
    )
    outcome = """CASE WHEN count(in_right) = 0 THEN 'only_left' WHEN count(in_left) = 0 THEN 'only_right'
                      WHEN count(1) = 2 AND max(in_left) = max(in_right) THEN 'same' ELSE 'different' END"""
    diff_df = digests_df.groupBy(*table.key).agg(expr(f"{outcome} AS outcome"))
    return diff_df.selectExpr(
        f"'{table.name}' AS target_table",
        f"concat_ws('/', {', '.join(table.key)}) AS row_key",
        "outcome",
    )


def compare_targets(
    spark: SparkSession, source: Location, target: Location
) -> DataFrame:
    """Return the keys whose rows differ between two loaded targets, such as a trial migration and the live site.

    ``source`` is the left side. The ``outcome`` is 'only_left', 'only_right' or 'different'. Rows are compared
    by SHA-256 digest to avoid shuffling post bodies.
    """
    left, right = (
        open_target(spark, location, to_write=False) for location in (source, target)
    )
    diff_df = union_batches(
        _diff_table(table, left.read(table), right.read(table))
        for table in MIGRATED_TABLES
    )
    return diff_df.filter("outcome != 'same'")
