"""Serving tables for the new site's search."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, bool_or, col, expr, when

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import parse_code, parse_date, truncate_date_text
from rehome.operators.lookups import count_children
from rehome.operators.mutations import append_literal_rows
from rehome.operators.reshape import union_batches
from rehome.operators.sequences import top_per_group
from rehome.operators.skew import checkpoint_with_hot_keys, salted_join
from rehome.operators.versions import latest_labels
from rehome.plans.attributes import (
    AMOUNT_FIELD,
    DEADLINE_FIELD,
    GPA_FIELD,
    NEED_FIELD,
    latest_fields,
)
from rehome.plans.categories import category_links
from rehome.plans.labels import (
    CLASS_VALUE,
    class_labels,
    decode_labels,
    decode_majors,
    degree_labels,
    label_terms,
    match_degree_words,
)
from rehome.plans.posts import published_nodes
from rehome.runtime import scratch_path
from rehome.schema import Table, columns
from rehome.sources.exports import export_json
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import CLASS_VALUES, MAJOR_CODES, SEARCH_INDEX

SEARCH_CATALOG = Table(
    "search_catalog",
    columns(
        id="bigint",
        title="string",
        category_ids="array<bigint>",
        degrees="array<string>",
        classes="array<string>",
        majors="array<string>",
        need="string",
        gpa="decimal(3,2)",
        award="string",
        deadline="string",
    ),
    key=("id",),
)


def search_documents(site: Site) -> DataFrame:
    """Build the search catalog rows. Each post's term arrays are deduplicated, as its search document requires."""
    labels, hot_keys = checkpoint_with_hot_keys(
        decode_labels(site, ["major"]), "term_key"
    )
    array_sources = {
        "category_ids": category_links(site).selectExpr("nid", "tid AS entry"),
        "degrees": degree_labels(site).selectExpr("nid", "label AS entry"),
        "classes": class_labels(site).selectExpr("nid", "label AS entry"),
        "majors": salted_join(
            labels, label_terms(labels), "term_key", hot_keys
        ).selectExpr("nid", "name AS entry"),
    }
    terms = (
        union_batches(
            entries.withColumnRenamed("entry", name)
            for name, entries in array_sources.items()
        )
        .groupBy("nid")
        .agg(
            *[
                expr(f"sort_array(collect_set({name})) AS {name}")
                for name in array_sources
            ]
        )
    )
    fields = latest_fields(
        site, NEED_FIELD, GPA_FIELD, AMOUNT_FIELD, DEADLINE_FIELD
    ).withColumn("deadline", truncate_date_text(DEADLINE_FIELD))
    posts = published_nodes(site).join(terms, "nid", "left").join(fields, "nid", "left")
    return posts.selectExpr(
        "nid AS id",
        "coalesce(title, '') AS title",
        *[f"coalesce({name}, array()) AS {name}" for name in array_sources],
        f"{NEED_FIELD} AS need",
        f"{GPA_FIELD} AS gpa",
        f"{AMOUNT_FIELD} AS award",
        "deadline",
    )


def export_search_catalog(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export a JSON document for each published post, with its terms and fields, and read the export back.

    Documents are written as JSON Lines directly under ``<target>/search_catalog``, where the front end reads them.
    The previous export is replaced only after the new one is complete.
    """
    output_dir = f"{str(target or scratch_path(spark, 'export')).rstrip('/')}/{SEARCH_CATALOG.name}"
    return export_json(
        SEARCH_CATALOG, search_documents(Site(spark, source, config)), output_dir
    )


def search_listings(
    spark: SparkSession,
    source: Location,
    open_on: date | str = date(2017, 1, 1),
    gpa: Decimal | float = Decimal("3.00"),
    places: int = 5,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the open posts with the earliest deadlines for each combination of degree and major.

    A published post is open if its deadline is on or after ``open_on`` and any GPA requirement is at most ``gpa``.
    """
    site = Site(spark, source, config)
    open_nodes = (
        latest_fields(site, GPA_FIELD, DEADLINE_FIELD)
        .withColumn("deadline", parse_date(DEADLINE_FIELD))
        .filter(f"deadline >= DATE '{date.fromisoformat(str(open_on))}'")
        .filter(f"{GPA_FIELD} IS NULL OR {GPA_FIELD} <= {Decimal(str(gpa))}")
    )
    listings = (
        open_nodes.join(published_nodes(site).selectExpr("nid"), "nid")
        .join(degree_labels(site).selectExpr("nid", "lower(label) AS degree"), "nid")
        .join(decode_majors(site).selectExpr("nid", "label AS major"), "nid")
    )
    top_listings = top_per_group(listings, ["degree", "major"], "deadline, nid", places)
    return top_listings.selectExpr("degree", "major", "place", "nid AS id", "deadline")


def _distinct_facet_values(facet: str, options: Iterable[str]) -> Column:
    """Return the options present in a group, lowercased. One flag per option is cheaper than ``collect_set``."""
    value = col(facet)
    return array_compact(
        array(*[when(bool_or(value == option), option.lower()) for option in options])
    )


def facet_counts(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the published posts for every combination of the degree, class and need filters.

    'all' means the filter is unset, and 'none' matches posts with no value for it. Posts are pre-aggregated
    by their full set of facet values, which has low cardinality, and only those groups are exploded.
    """
    site = Site(spark, source, config)
    code_labels = {code: str(code) for code in config.class_standings}
    classes = latest_labels(
        site[CLASS_VALUES], "nid", "vid", parse_code(CLASS_VALUE), code_labels
    )
    values = union_batches(
        [
            published_nodes(site).selectExpr("nid", "true AS published"),
            match_degree_words(site, site[SEARCH_INDEX]).selectExpr(
                "nid", "label AS degree"
            ),
            classes.selectExpr("nid", "label AS class_code"),
            latest_fields(site, NEED_FIELD).selectExpr("nid", f"{NEED_FIELD} AS need"),
        ]
    )
    facets = {
        "degree": config.degrees,
        "class_code": code_labels.values(),
        "need": ("0", "1"),
    }
    facet_aggs = [
        _distinct_facet_values(facet, options).alias(facet)
        for facet, options in facets.items()
    ]
    posts = (
        values.groupBy("nid")
        .agg(expr("any(published) AS published"), *facet_aggs)
        .filter("published")
    )
    combinations = posts.groupBy(*facets).count()
    for facet in facets:
        options_expr = (
            f"array_append(if(size({facet}) = 0, array('none'), {facet}), 'all')"
        )
        combinations = combinations.withColumn(facet, expr(f"explode({options_expr})"))
    return combinations.groupBy(*facets).agg(expr("sum(count) AS post_count"))


def majors_with_others(
    spark: SparkSession, source: Location, fallback_label: str = "Others"
) -> DataFrame:
    """Count nodes per major for the search's list of majors, including unused majors in the codebook.

    Values missing from the codebook are grouped under ``fallback_label`` instead of becoming separate majors.
    """
    site = Site(spark, source)
    majors = append_literal_rows(
        site[MAJOR_CODES].selectExpr("label"), ["label"], [(fallback_label,)]
    ).distinct()
    return count_children(
        majors, decode_majors(site, others=fallback_label), "label", "nid", "node_count"
    )
