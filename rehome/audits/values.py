"""Audit invalid field values and unknown codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import parse_amount, parse_code, parse_date, parse_flag
from rehome.operators.lookups import decode_or_null
from rehome.operators.versions import max_per_key
from rehome.plans.attributes import (
    AMOUNT_FIELD,
    DEADLINE_FIELD,
    EXPIRY_FIELD,
    GPA_FIELD,
    NEED_FIELD,
    OWN_AWARD_FIELD,
    latest_fields,
)
from rehome.plans.labels import CLASS_VALUE, MAJOR_VALUE
from rehome.runtime import checkpoint
from rehome.schema import Table, columns
from rehome.sources.locations import Location, open_target
from rehome.sources.site import Site
from rehome.sources.tables import CLASS_VALUES, MAJOR_VALUES

MAX_GPA = 4

ATTRIBUTE_QUARANTINE = Table(
    "attribute_quarantine",
    columns(nid="bigint", field="string", raw_value="string"),
    key=("nid", "field"),
)


def _valid_gpa_or_null(gpa: str) -> Column:
    return expr(f"if({gpa} BETWEEN 0 AND {MAX_GPA}, {gpa}, NULL)")


# Maps each typed output column to its (source field, parser) pair.
TYPED_FIELDS = {
    "need": (NEED_FIELD, parse_flag),
    "own_award": (OWN_AWARD_FIELD, parse_flag),
    "gpa": (GPA_FIELD, _valid_gpa_or_null),
    "deadline": (DEADLINE_FIELD, parse_date),
    "expires": (EXPIRY_FIELD, parse_date),
    "amount": (AMOUNT_FIELD, parse_amount),
}


def validate_attributes(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Parse each node's latest fields into typed columns and quarantine invalid values.

    Nulls and empty strings count as missing, not invalid. Any other value that fails validation becomes null, has its
    field listed in ``bad_fields`` and is written to ``attribute_quarantine`` for an editor to correct.
    """
    latest = latest_fields(Site(spark, source))
    parsed = latest.withColumns(
        {name: parse(field) for name, (field, parse) in TYPED_FIELDS.items()}
    )
    unparsed_entries = ", ".join(
        f"'{field}', if({name} IS NULL, string({field}), NULL)"
        for name, (field, _) in TYPED_FIELDS.items()
    )
    validated = checkpoint(
        parsed.selectExpr(
            "nid",
            *TYPED_FIELDS,
            f"map_filter(map({unparsed_entries}), (field, raw) -> raw != '') AS bad",
        )
    )
    open_target(spark, target).replace(
        ATTRIBUTE_QUARANTINE,
        validated.selectExpr("nid", "explode(bad) AS (field, raw_value)"),
    )
    return validated.selectExpr(
        "nid", *TYPED_FIELDS, "array_join(sort_array(map_keys(bad)), ',') AS bad_fields"
    )


def _find_unknown_values(
    df: DataFrame, codebook: DataFrame, field: str, hot: Sequence = ()
) -> DataFrame:
    unknown_values = (
        decode_or_null(df, "raw_value", codebook, hot)
        .filter("raw_value IS NOT NULL AND label IS NULL")
        .groupBy("nid", "raw_value")
        .agg(expr("count(1) AS copies"), expr("max(vid) AS vid"))
    )
    latest_versions = max_per_key(df, ["nid"], "vid").selectExpr(
        "*", "true AS is_latest"
    )
    value_counts = (
        unknown_values.join(latest_versions, ["nid", "vid"], "left")
        .groupBy("raw_value")
        .agg(expr("sum(copies) AS row_count"), expr("count(is_latest) AS latest_nodes"))
    )
    return value_counts.selectExpr(f"'{field}' AS field", "*")


def audit_unknown_codes(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the class and major values that have no codebook entry.

    ``row_count`` counts a value's rows across all versions. ``latest_nodes`` counts the nodes whose latest version
    still has the value; these would lose a class or gain an unrecognized major in the migration.
    """
    site = Site(spark, source, config)
    classes = site[CLASS_VALUES].withColumnRenamed(CLASS_VALUE, "raw_value")
    majors = site[MAJOR_VALUES].withColumnRenamed(MAJOR_VALUE, "raw_value")
    hot_keys = (
        []
        if site.has_few_majors
        else site.hot_keys_in(majors, parse_code("raw_value"), MAJOR_VALUES)
    )
    return _find_unknown_values(classes, site.class_codes(), "class").unionByName(
        _find_unknown_values(majors, site.major_codes(), "major", hot_keys)
    )
