"""Previews of the steps that convert versioned fields and index words to key/value rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import truncate_date_text
from rehome.operators.lookups import decode_or_null
from rehome.operators.mutations import delete_where, update_where
from rehome.operators.reshape import union_batches, unpivot_attributes
from rehome.operators.versions import latest_version
from rehome.plans.attributes import (
    DEADLINE_FIELD,
    EXPIRY_FIELD,
    FIELD_NAMES,
    FLAG_FIELDS,
    build_attributes,
)
from rehome.plans.labels import (
    CLASS_VALUE,
    MAJOR_VALUE,
    STAGED_META_KEYS,
    degree_words,
    with_major_label,
)
from rehome.sources.locations import Location, open_folder
from rehome.sources.site import Site
from rehome.sources.tables import (
    CLASS_VALUES,
    FIELDS,
    MAJOR_VALUES,
    POSTMETA,
    SEARCH_INDEX,
)


def _to_staged_attributes(df: DataFrame, taxonomy: str, value_col: str) -> DataFrame:
    return df.selectExpr(
        "nid AS post_id",
        f"'{STAGED_META_KEYS[taxonomy]}' AS meta_key",
        f"{value_col} AS meta_value",
    )


def unpivoted_versions(spark: SparkSession, source: Location) -> DataFrame:
    """Unpivot the fields of every version, not just the latest, into untruncated key/value rows."""
    return unpivot_attributes(
        Site(spark, source)[FIELDS], ["nid", "vid"], FIELD_NAMES, keep_null=FLAG_FIELDS
    )


def cut_deadlines(spark: SparkSession, source: Location) -> DataFrame:
    """Return each version's deadline, both raw and truncated to a date."""
    return Site(spark, source)[FIELDS].select(
        "vid", DEADLINE_FIELD, truncate_date_text(DEADLINE_FIELD).alias("deadline")
    )


def post_attributes(spark: SparkSession, source: Location) -> DataFrame:
    """Return the rows that will be written to the attribute table."""
    return build_attributes(Site(spark, source))


def attributes_with_cut_expiry(spark: SparkSession, source: Location) -> DataFrame:
    """Return the attribute table with expiry values truncated to dates, like deadlines."""
    assignments = {"meta_value": truncate_date_text("meta_value")}
    return update_where(
        post_attributes(spark, source), assignments, col("meta_key") == EXPIRY_FIELD
    )


def attributes_without_blanks(spark: SparkSession, source: Location) -> DataFrame:
    """Return the attribute table without empty-string values. Null flags are retained."""
    return delete_where(post_attributes(spark, source), col("meta_value") == "")


def decoded_classes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every class value with its label, which is null for unknown codes."""
    site = Site(spark, source, config)
    return decode_or_null(site[CLASS_VALUES], CLASS_VALUE, site.class_codes()).drop(
        "code"
    )


def decoded_majors(spark: SparkSession, source: Location) -> DataFrame:
    """Return every major value with its label, falling back to the raw value for unknown codes."""
    site = Site(spark, source)
    return with_major_label(site, site[MAJOR_VALUES], keep_unknown=True).drop("code")


def latest_major_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Return all rows of each node's latest version in the majors table, including nulls and duplicates."""
    site = Site(spark, source)
    return latest_version(
        site[MAJOR_VALUES], "nid", "vid", hot=site.hot_keys(MAJOR_VALUES, "nid")
    )


def degree_attributes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the words of the degrees field as key/value rows, before they are matched to degrees."""
    return _to_staged_attributes(
        degree_words(Site(spark, source)[SEARCH_INDEX], config.degree_index_type),
        "degree",
        "word",
    )


def class_attributes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest class standings as decoded key/value rows, before conversion to links."""
    site = Site(spark, source, config)
    latest_df = latest_version(
        site[CLASS_VALUES], "nid", "vid", hot=site.hot_keys(CLASS_VALUES, "nid")
    ).dropna()
    return _to_staged_attributes(
        decode_or_null(latest_df, CLASS_VALUE, site.class_codes()), "class", "label"
    )


def stated_majors(spark: SparkSession, source: Location) -> DataFrame:
    """Return the latest major rows with non-null values. Nodes whose latest version has only nulls are omitted."""
    return latest_major_rows(spark, source).filter(f"{MAJOR_VALUE} IS NOT NULL")


def major_attributes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest majors as decoded key/value rows, before conversion to links."""
    decoded = with_major_label(
        Site(spark, source, config), stated_majors(spark, source), keep_unknown=True
    )
    return _to_staged_attributes(decoded, "major", "label")


def label_attributes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the union of the degree, class and major rows from which label links are built."""
    degrees = degree_attributes(spark, source, config)
    classes = class_attributes(spark, source, config)
    return union_batches([degrees, classes, major_attributes(spark, source, config)])


def attributes_with_labels(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a scratch copy of the attribute table with labels appended, for sites that also store them as fields."""
    store = open_folder(spark, None)
    store.replace(POSTMETA, post_attributes(spark, source))
    store.append(POSTMETA, label_attributes(spark, source, config))
    return store.read(POSTMETA)
