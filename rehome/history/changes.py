"""Change logs of the edits between consecutive versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rehome.operators.sequences import with_sequence_columns
from rehome.plans.attributes import FIELD_NAMES
from rehome.plans.labels import with_major_label
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import FIELDS, MAJOR_VALUES


def attribute_change_log(spark: SparkSession, source: Location) -> DataFrame:
    """List scholarship field changes between consecutive versions, with old and new values as strings.

    Changes to and from null are included, so the log preserves the values that the migration drops.
    """
    site = Site(spark, source)
    versions = with_sequence_columns(
        site[FIELDS],
        "nid",
        "vid",
        site.hot_keys(FIELDS, "nid"),
        previous=["vid", *FIELD_NAMES],
    )
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in FIELD_NAMES
    )
    unpivoted = versions.filter("previous IS NOT NULL").selectExpr(
        "vid",
        "nid",
        "previous.vid AS previous_vid",
        f"stack({len(FIELD_NAMES)}, {stack_args}) AS (meta_key, old_value, new_value)",
    )
    changes = unpivoted.filter("old_value IS DISTINCT FROM new_value")
    return changes.selectExpr(
        "vid", "meta_key", "nid", "previous_vid", "old_value", "new_value"
    )


def major_change_log(spark: SparkSession, source: Location) -> DataFrame:
    """List the majors that each version of a node 'added' or 'removed'.

    Majors are compared by label, and values with no matching code are ignored. Replaying a node's rows in
    version order reconstructs the majors of its latest version.
    """
    site = Site(spark, source)
    decoded = with_major_label(site, site[MAJOR_VALUES])
    # Each set is bounded by the size of the code lookup table, regardless of the version's row count.
    major_sets = decoded.groupBy("nid", "vid").agg(expr("collect_set(label) AS majors"))
    versions = with_sequence_columns(
        major_sets,
        "nid",
        "vid",
        site.hot_keys(MAJOR_VALUES, "nid"),
        previous=["majors"],
    )
    previous_expr = "coalesce(previous.majors, array())"
    diff_expr = f"stack(2, 'added', array_except(majors, {previous_expr}), 'removed', array_except({previous_expr}, majors))"
    changes = versions.selectExpr("nid", "vid", f"{diff_expr} AS (action, labels)")
    return changes.selectExpr("nid", "vid", "explode(labels) AS label", "action")
