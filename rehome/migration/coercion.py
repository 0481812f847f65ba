"""Load the site with values truncated or clamped to the target's column limits, and log each coerced value."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, octet_length, struct

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.migration.loading import load_tables
from rehome.operators.membership import bloom_prefilter
from rehome.operators.reshape import union_batches, cast_within_limits
from rehome.plans.site import build_site_tables
from rehome.plans.taxonomies import with_target_taxonomy_names
from rehome.runtime import checkpoint, checkpoint_measured, run_concurrently
from rehome.schema import Table, columns
from rehome.sources.base import Sink, empty_dataframe
from rehome.sources.locations import Location, open_target
from rehome.sources.site import Site
from rehome.sources.tables import (
    POSTMETA,
    POSTS,
    RELATIONSHIPS,
    TARGET_TABLES,
    TAXONOMY,
    TERMS,
)

COERCED_VALUES = Table(
    "coerced_values",
    columns(
        target_table="string",
        column_name="string",
        source_id="bigint",
        taxonomy="string",
        name="string",
        stored_value="string",
        excess="bigint",
    ),
    split_by="source_id",
)

# SQL expressions for the log's ``source_id``, ``taxonomy`` and ``name`` columns, which trace a row to its source.
LINEAGE_COLUMNS = {
    POSTS: ("id", "''", "''"),
    POSTMETA: ("post_id", "''", "meta_key"),
    TERMS: ("source_tid", "taxonomy", "name"),
    TAXONOMY: ("source_tid", "taxonomy", "name"),
    RELATIONSHIPS: ("object_id", "''", "string(term_taxonomy_id)"),
}


def coerce_site_into_target(
    spark: SparkSession,
    source: Location,
    target: Location,
    max_bytes: Mapping[str, int] | None = None,
    ranges: Mapping[str, Sequence[int]] | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Migrate the full site, coercing values to column limits instead of rejecting rows, and log each coerced value.

    Strings are truncated at a code point boundary and numbers are clamped to the nearest bound. Limits come from the
    target's table definitions. Use ``max_bytes`` and ``ranges``, keyed by 'table.column', for limits that the target
    cannot declare. If clamped ids collide, the job fails before writing anything.

    The log is written to ``coerced_values``, with each value as read back from the target. ``excess`` is the number of
    UTF-8 bytes removed, or the original number minus the stored one.
    """
    store = open_target(spark, target)
    schemas = _with_configured_limits(
        store, {"max_bytes": max_bytes or {}, "ranges": ranges or {}}
    )
    site_tables = build_site_tables(Site(spark, source, config))
    site_tables[TERMS] = with_target_taxonomy_names(site_tables[TERMS], config)
    input_dfs = dict(
        zip(
            site_tables,
            run_concurrently(spark, checkpoint, site_tables.values()),
            strict=True,
        )
    )
    coerced_dfs = {
        table: df.select(*_coerce_columns(schemas[table], table.columns))
        for table, df in input_dfs.items()
    }
    load_tables(store, coerced_dfs, emptied=TARGET_TABLES)
    logs = run_concurrently(
        spark,
        lambda table: _build_coercion_log(
            store, table, schemas[table], input_dfs[table]
        ),
        input_dfs,
    )
    return store.save(COERCED_VALUES, union_batches(logs))


def _with_configured_limits(
    store: Sink, configured_limits: Mapping[str, Mapping[str, object]]
) -> dict[Table, Table]:
    """Return the stored schema of each table to load, merged with the configured limits. The stricter limit applies."""
    tables = dict(
        zip(
            LINEAGE_COLUMNS,
            run_concurrently(store.spark, store.describe, LINEAGE_COLUMNS),
            strict=True,
        )
    )
    known_columns = {
        f"{table.name}.{name}": (table, name)
        for table in tables
        for name in table.columns
    }
    for limit_type, limits in configured_limits.items():
        for column, limit in limits.items():
            table, name = known_columns.get(column, (None, None))
            if table is None or (name in table.text_columns) != (
                limit_type == "max_bytes"
            ):
                raise ValueError(
                    f"{limit_type} names {column}, which is no column of that kind in the migrated tables"
                )
            existing_limits = getattr(tables[table], limit_type)
            if name in existing_limits and limit_type == "ranges":
                limit = max(limit[0], existing_limits[name][0]), min(
                    limit[1], existing_limits[name][1]
                )
            elif name in existing_limits:
                limit = min(limit, existing_limits[name])
            tables[table] = replace(
                tables[table], **{limit_type: {**existing_limits, name: limit}}
            )
    return tables


def _coerce_columns(schema: Table, column_names: Sequence[str]) -> list[Column]:
    coerced = {
        name: cast_within_limits(col(name), schema, name)
        for name in schema.limited_columns
    }
    return [coerced.get(name, col(name)).alias(name) for name in column_names]


def _build_coercion_log(
    store: Sink, table: Table, schema: Table, input_df: DataFrame
) -> DataFrame:
    """Build a table's coercion log, joining only coerced rows to the stored table to minimize shuffling post bodies."""
    column_names = [name for name in schema.limited_columns if name in table.columns]
    key = list(table.key)
    if not column_names:
        return empty_dataframe(store.spark, COERCED_VALUES)

    def size_expr(name: str) -> Column:
        return (octet_length(name) if name in table.text_columns else col(name)).cast(
            "bigint"
        )

    lineage = [
        F.expr(expr).alias(alias)
        for alias, expr in zip(
            ("source_id", "taxonomy", "name"), LINEAGE_COLUMNS[table]
        )
    ]
    coerced, metrics = checkpoint_measured(
        input_df.filter(
            struct(*column_names) != struct(*_coerce_columns(schema, column_names))
        ).select(
            *_coerce_columns(schema, key),
            struct(*lineage).alias("origin"),
            array(*map(size_expr, column_names)).alias("sizes"),
        ),
        rows="count(1)",
    )
    entries = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("stored_value"),
            (col("sizes")[index] - size_expr(name)).alias("excess"),
        )
        for index, name in enumerate(column_names)
    ]
    stored = bloom_prefilter(
        store.read(table.narrowed(*key, *column_names)),
        key[0],
        coerced,
        metrics["rows"],
    ).join(coerced, key)
    log_rows = stored.select(
        lit(table.name).alias("target_table"), "origin.*", inline(array(*entries))
    )
    return log_rows.filter("excess != 0")
