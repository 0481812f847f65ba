"""DataFrame reshaping and schema coercion."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substring

from rehome.functions.limits import clamp, cut_to_bytes, cut_to_utf16_units
from rehome.schema import Table

COPIES_AT_ONCE = 10_000


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, exploding in batches to bound array size."""
    batches = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence({count_col}, 1L, -{COPIES_AT_ONCE}L)) AS _left"
    )
    return batches.selectExpr(
        "*", f"explode(sequence(1L, least(_left, {COPIES_AT_ONCE}))) AS _copy"
    ).select(*df.columns)


def unpivot_attributes(
    df: DataFrame,
    ids: Sequence[str],
    fields: Sequence[str],
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``fields`` into ``(ids..., meta_key, meta_value)`` rows, casting the values to string.

    Null values are dropped, except for the fields in ``keep_null``.
    """
    # Unlike ``unpivot``, ``stack`` preserves the partitioning for downstream operations on the ids.
    pairs = ", ".join(f"'{name}', CAST({name} AS string)" for name in fields)
    attributes = df.selectExpr(
        *ids, f"stack({len(fields)}, {pairs}) AS (meta_key, meta_value)"
    )
    return attributes.filter(
        expr("meta_value IS NOT NULL") | col("meta_key").isin(list(keep_null))
    )


def cast_within_limits(value: Column, table: Table, name: str) -> Column:
    """Cast a value to a table column's type, truncating or clamping it to the limits. A failed cast yields null."""
    dtype = table.columns[name]
    if name in table.ranges and dtype != "string":
        return clamp(value, dtype, *table.ranges[name])
    value = value.try_cast(dtype)
    if name in table.max_lengths:
        value = substring(value, 1, table.max_lengths[name])
    if name in table.max_bytes:
        value = cut_to_bytes(value, table.max_bytes[name])
    if name in table.max_utf16_units:
        value = cut_to_utf16_units(value, table.max_utf16_units[name])
    return value


def conform_schema(df: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a DataFrame to a table's schema without rejecting any rows.

    Oversized strings are truncated and out-of-range numbers are clamped. Values are cast to the declared types, and
    failed casts are treated as null. Nulls and missing columns take the table's defaults. Extra columns are dropped
    unless listed in ``keep``.
    """
    input_cols = set(df.columns)
    values = {
        name: col(name) if name in input_cols else lit(None) for name in table.columns
    }
    typed_df = df.select(
        *[
            cast_within_limits(value, table, name).alias(name)
            for name, value in values.items()
        ],
        *keep,
    )
    return typed_df.fillna(dict(table.defaults)) if table.defaults else typed_df


def coerce_value(value: Column | None, table: Table, name: str) -> Column:
    """Coerce a value for a stored column, using the default if it is omitted or is null in a required column."""
    default = lit(table.defaults.get(name)).try_cast(table.columns[name])
    coerced = default if value is None else cast_within_limits(value, table, name)
    return coalesce(coerced, default) if name in table.required else coerced


def coerce_to_stored_schema(df: DataFrame, table: Table) -> DataFrame:
    """Coerce a DataFrame to the schema reported by a store, changing values only where the schema requires it."""
    values = {name: col(name) for name in df.columns}
    return df.select(
        *[
            coerce_value(values.get(name), table, name).alias(name)
            for name in table.columns
        ]
    )


def with_coercion_counts(df: DataFrame, table: Table) -> DataFrame:
    """Add per-row counts of the values that will be ``defaulted`` and ``truncated`` when conforming to ``table``."""
    input_cols = set(df.columns)
    missing = [
        f"int(`{name}` IS NULL)" for name in table.defaults if name in input_cols
    ]
    too_long = [
        f"if(length(`{name}`) > {limit}, 1, 0)"
        for name, limit in table.max_lengths.items()
        if name in input_cols
    ]
    return df.selectExpr(
        "*",
        f"{' + '.join(missing) or 0} AS defaulted",
        f"{' + '.join(too_long) or 0} AS truncated",
    )
