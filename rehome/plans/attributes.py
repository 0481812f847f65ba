"""Transforms single-valued scholarship fields into key/value attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, stack, substring

from rehome.config import SCHOLARSHIP_FIELDS, Field
from rehome.operators.versions import latest_record
from rehome.sources.site import Site
from rehome.sources.tables import FIELDS

NEED_FIELD = "field_need_value"
OWN_AWARD_FIELD = "field_uf_value"
GPA_FIELD = "field_gpa_value"
DEADLINE_FIELD = "field_deadline_value"
AMOUNT_FIELD = "field_value_value"
EXPIRY_FIELD = "field_expire_value"
FIELD_NAMES = (
    NEED_FIELD,
    OWN_AWARD_FIELD,
    GPA_FIELD,
    DEADLINE_FIELD,
    AMOUNT_FIELD,
    EXPIRY_FIELD,
)

# Unlike the other fields, these two flags produce an attribute row even when null.
FLAG_FIELDS = (NEED_FIELD, OWN_AWARD_FIELD)


def latest_fields(site: Site, *fields: str) -> DataFrame:
    """Return ``nid``, ``vid`` and ``fields`` (all by default) for each node's latest version in the fields table.

    This may differ from the version that the node references, and the node may not be migrated as a post.
    """
    return latest_record(site[FIELDS], "nid", "vid", fields or FIELD_NAMES)


def as_attributes(
    df: DataFrame, fields: Sequence[Field] = SCHOLARSHIP_FIELDS
) -> DataFrame:
    """Unpivot rows of the fields table into ``(post_id, vid, meta_key, meta_value)`` rows."""
    pairs = []
    for field in fields:
        value = col(field.column).cast("string")
        pairs += [
            lit(field.meta_key),
            value if field.cut is None else substring(value, 1, field.cut),
        ]
    stacked = stack(lit(len(fields)), *pairs).alias("meta_key", "meta_value")
    keep_null = col("meta_key").isin(
        [field.meta_key for field in fields if field.keep_null]
    )
    return df.select(expr("nid AS post_id"), "vid", stacked).filter(
        isnotnull("meta_value") | keep_null
    )


def build_attributes(site: Site, nodes: DataFrame | None = None) -> DataFrame:
    """Build attribute rows for ``nodes`` (all by default) in one scan. Every configured field must exist."""
    fields, table = site.config.fields, FIELDS
    columns = list(dict.fromkeys(field.column for field in fields))
    if tuple(fields) != SCHOLARSHIP_FIELDS:
        table = site.source.describe(FIELDS)
        if missing := [name for name in columns if name not in table.columns]:
            raise ValueError(f"{FIELDS.name} has no field {', '.join(missing)}")
    versions = (
        site[table] if nodes is None else site.source.read_among(table, "nid", nodes)
    )
    return as_attributes(latest_record(versions, "nid", "vid", columns), fields).drop(
        "vid"
    )
