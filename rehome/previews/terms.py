"""Previews of the steps that convert source terms and labels to target terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rehome.config import DEFAULT_CONFIG, SPAM_NAME_BYTES, MigrationConfig
from rehome.functions.text import normalize_name, slugify, slugify_without_parens
from rehome.operators.lookups import filter_referenced, lookup_scalar, match_vocabulary
from rehome.operators.mutations import append_literal_rows, upsert_replace
from rehome.operators.reshape import conform_schema
from rehome.plans.categories import build_categories, passes_spam_filter
from rehome.plans.labels import major_labels
from rehome.plans.taxonomies import TAXONOMIES, build_vocabulary
from rehome.schema import Table
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import (
    HIERARCHY,
    EXISTING_TERMS,
    TERMS,
    TERM_DATA,
    TERM_NODES,
)


def used_terms(spark: SparkSession, source: Location) -> DataFrame:
    """Return the source terms linked to at least one node."""
    site = Site(spark, source)
    return filter_referenced(site[TERM_DATA], site[TERM_NODES], "tid")


def short_named_terms(
    spark: SparkSession, source: Location, name_bytes: int = SPAM_NAME_BYTES
) -> DataFrame:
    """Return the source terms that pass the spam filter."""
    return Site(spark, source)[TERM_DATA].filter(passes_spam_filter(name_bytes))


def category_slugs(spark: SparkSession, source: Location) -> DataFrame:
    """Return each source term's category slug, which excludes the parenthesized part of its name."""
    return Site(spark, source)[TERM_DATA].select(
        "tid", "name", slugify_without_parens("name").alias("slug")
    )


def standing_slugs(spark: SparkSession, source: Location) -> DataFrame:
    """Return each existing term's slug and the slug the migration would generate for a label with that name."""
    return Site(spark, source)[EXISTING_TERMS].select(
        "term_id", "slug", slugify("name").alias("new_slug")
    )


def categories_with_degree_slugs(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the categories whose slug matches a degree slug."""
    degree_slugs = [slugify(lit(degree)) for degree in config.degrees]
    categories = build_categories(Site(spark, source, config))
    return categories.filter(col("slug").isin(degree_slugs)).selectExpr(
        "term_id", "name", "slug"
    )


def terms_named_like_majors(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the source terms whose name matches any node's major, ignoring case and trailing spaces."""
    site = Site(spark, source, config)
    hot_names = site.hot_keys(TERM_DATA, normalize_name("name", config.ignore_accents))
    return match_vocabulary(
        site[TERM_DATA],
        major_labels(site),
        ("name", "label"),
        hot_names,
        config.ignore_accents,
    )


def fitted_terms(spark: SparkSession, source: Location, width: int = 200) -> DataFrame:
    """Conform the source terms to the term table schema, with names and slugs truncated to ``width``."""
    table = Table(
        TERMS.name,
        TERMS.columns,
        defaults=TERMS.defaults,
        max_lengths={"name": width, "slug": width},
    )
    return conform_schema(
        category_slugs(spark, source).withColumnRenamed("tid", "term_id"), table
    )


def standing_terms_with_degrees(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the existing terms plus the degree terms, which have no ids yet."""
    existing_terms = Site(spark, source)[EXISTING_TERMS].selectExpr(
        "term_id", "name", "taxonomy"
    )
    return append_literal_rows(
        existing_terms,
        ["name", "taxonomy"],
        [(degree, "degree") for degree in config.degrees],
    )


def standing_taxonomy_ids(spark: SparkSession, source: Location) -> DataFrame:
    """Look up the existing target taxonomy id for each source term id. Multiple matches fail the job."""
    site = Site(spark, source)
    terms = site[TERM_DATA].selectExpr("tid AS term_id")
    return lookup_scalar(
        terms, site[EXISTING_TERMS], "term_id", "term_taxonomy_id", strict=True
    ).drop("matches")


def overwritten_terms(spark: SparkSession, source: Location) -> DataFrame:
    """Return the existing terms after upserting the source terms, keeping the highest parent id per term."""
    site = Site(spark, source)
    existing_terms = site[EXISTING_TERMS].selectExpr("term_id", "name", "0L AS parent")
    updates = (
        site[TERM_DATA].join(site[HIERARCHY], "tid").withColumnRenamed("tid", "term_id")
    )
    return upsert_replace(existing_terms, updates, ["term_id"], order_by=["parent"])


def category_terms(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the category rows for the term table."""
    return build_categories(Site(spark, source, config)).selectExpr(*TERMS.columns)


def _build_taxonomy_vocabulary(site: Site, taxonomy: str) -> DataFrame:
    """Build one taxonomy's terms with their final ids, which depend only on the preceding taxonomies."""
    vocabulary = build_vocabulary(site, TAXONOMIES[: TAXONOMIES.index(taxonomy) + 1])
    return vocabulary.filter(col("taxonomy") == taxonomy).drop("source_tid")


def category_taxonomy(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the category rows for the taxonomy table, without link counts."""
    categories = _build_taxonomy_vocabulary(Site(spark, source, config), "category")
    return categories.selectExpr(
        "term_taxonomy_id", "term_id", "taxonomy", "description", "parent"
    )


def degree_vocabulary(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the degree terms, with ids assigned after the categories."""
    return _build_taxonomy_vocabulary(Site(spark, source, config), "degree")


def class_vocabulary(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the terms for the class standings in use, with ids assigned after the degrees."""
    return _build_taxonomy_vocabulary(Site(spark, source, config), "class")


def major_vocabulary(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the terms for the majors in use, with ids assigned after the class standings."""
    return _build_taxonomy_vocabulary(Site(spark, source, config), "major")
