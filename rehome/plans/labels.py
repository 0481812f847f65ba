"""Extract each node's degree, class standing and major labels from the source's index words and codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, lit, when

from rehome.config import MigrationConfig
from rehome.functions.text import normalize_name
from rehome.functions.values import parse_code, translate
from rehome.operators.lookups import decode_or_keep, decode_or_null
from rehome.operators.reshape import union_batches
from rehome.operators.skew import hot_keys
from rehome.operators.versions import (
    latest_choices,
    latest_labels,
    latest_values,
    latest_version,
)
from rehome.schema import Table
from rehome.sources.site import Site
from rehome.sources.tables import CLASS_VALUES, MAJOR_VALUES, SEARCH_INDEX

CLASS_VALUE = "field_class_value"
MAJOR_VALUE = "field_fields_value"

# Meta keys for labels that are staged in the target's attribute table and not yet converted to terms.
STAGED_META_KEYS = {
    "degree": "field_degrees_value",
    "class": "field_class_value",
    "major": "field_majors_value",
}


def degree_words(index_df: DataFrame, index_type: str) -> DataFrame:
    """Return the ``(nid, word)`` search index rows for the degrees field, including duplicates."""
    return index_df.filter(col("type") == index_type).selectExpr("sid AS nid", "word")


def match_degree_words(site: Site, index_df: DataFrame) -> DataFrame:
    """Return ``(nid, label)`` for each index row that matches a degree, using the configured spelling."""
    words = degree_words(index_df, site.config.degree_index_type)
    label = translate(
        normalize_name("word", site.config.ignore_accents),
        site.config.degrees_by_folded_name,
    )
    return words.withColumn("label", label).filter("label IS NOT NULL").drop("word")


def degree_labels(site: Site) -> DataFrame:
    """Return the distinct ``(nid, label)`` degree rows. The search index is not versioned."""
    return match_degree_words(site, site[SEARCH_INDEX]).distinct()


def class_labels(site: Site) -> DataFrame:
    """Return distinct ``(nid, label)`` class standings from each node's latest version, dropping unknown codes."""
    return latest_labels(
        site[CLASS_VALUES],
        "nid",
        "vid",
        parse_code(CLASS_VALUE),
        site.config.class_standings,
    )


def latest_major_values(site: Site) -> DataFrame:
    """Return the distinct raw major values from each node's latest version."""
    return latest_values(site[MAJOR_VALUES], "nid", "vid", MAJOR_VALUE)


def latest_value_counts(site: Site, table: Table, value_col: str) -> DataFrame:
    """Return the distinct non-null values of each node's latest version, with their row counts in ``copies``."""
    value_counts = (
        site[table].groupBy("nid", "vid", value_col).agg(expr("count(1) AS copies"))
    )
    return latest_version(
        value_counts.filter(f"{value_col} IS NOT NULL"),
        "nid",
        "vid",
        history=site[table],
    )


def with_major_label(
    site: Site, df: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the ``code`` and ``label`` of each row's major, salting hot keys when the lookup table is large.

    Unknown codes get a null label. With ``keep_unknown``, they get the raw value or the configured fallback.
    """
    hot_codes = [] if site.has_few_majors else hot_keys(df, parse_code(MAJOR_VALUE))
    if keep_unknown:
        return decode_or_keep(
            df, MAJOR_VALUE, site.major_codes(), site.config.unknown_major, hot_codes
        )
    return decode_or_null(df, MAJOR_VALUE, site.major_codes(), hot_codes)


def decode_majors(
    site: Site, column: str = "label", others: str | None = None
) -> DataFrame:
    """Return each ``nid`` with the distinct major labels or codes looked up for its latest version.

    Unknown codes are dropped unless ``others`` provides a fallback label.
    """
    decoded = with_major_label(site, site[MAJOR_VALUES])
    value_expr = when(isnotnull("label"), col(column)).when(
        isnotnull(MAJOR_VALUE), others
    )
    return (
        latest_choices(decoded.withColumn(column, value_expr), "nid", "vid", column)
        .dropna()
        .drop("vid")
    )


def major_labels(site: Site) -> DataFrame:
    """Return ``(nid, label)`` for all latest majors. Unknown codes use the raw value or the configured fallback."""
    return with_major_label(
        site, latest_major_values(site), keep_unknown=True
    ).selectExpr("nid", "label")


def term_key(label: Column | str, config: MigrationConfig) -> Column:
    """Build a term's natural key from the row's ``taxonomy`` and the normalized label."""
    return concat_ws(":", "taxonomy", normalize_name(label, config.ignore_accents))


def with_term_key(
    labels: DataFrame, taxonomy: str, config: MigrationConfig
) -> DataFrame:
    """Add ``taxonomy`` and ``term_key`` to ``(nid, label)`` rows."""
    return labels.withColumn("taxonomy", lit(taxonomy)).withColumn(
        "term_key", term_key("label", config)
    )


def decode_labels(site: Site, taxonomies: Sequence[str]) -> DataFrame:
    """Return labels with term keys for the given data-derived taxonomies ('class' and/or 'major')."""
    decoders = {"class": class_labels, "major": major_labels}
    return union_batches(
        with_term_key(decoders[name](site), name, site.config) for name in taxonomies
    )


def label_terms(labels: DataFrame) -> DataFrame:
    """Return ``(taxonomy, term_key, name)`` for each term in ``labels``, using the spelling that sorts first."""
    # A string minimum requires a sort aggregate, so first reduce the labels to their few distinct spellings with
    # a hash aggregate. With a plain ``min``, Spark would optimize the deduplication away as redundant.
    distinct_labels = labels.selectExpr("taxonomy", "term_key", "label").distinct()
    return distinct_labels.groupBy("taxonomy", "term_key").agg(
        expr("min_by(label, label) AS name")
    )
