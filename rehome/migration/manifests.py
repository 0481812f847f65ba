"""Manifests of the seven target tables, used to verify the integrity of a copy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rehome.operators.mutations import literal_rows
from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint, run_concurrently
from rehome.sources.base import Source
from rehome.sources.tables import TARGET_TABLES

SIZE_METRICS = ("row_count", "text_chars", "null_values")

MANIFEST_COLUMNS = {
    "target_table": "string",
    "row_count": "bigint",
    "checksum": "string",
}


def measure_tables(site: Source) -> DataFrame:
    """Compute ``SIZE_METRICS`` and an order-independent ``checksum`` per ``target_table``, over all stored columns."""
    dfs = [
        literal_rows(
            site.spark, ["target_table"], [(table.name,) for table in TARGET_TABLES]
        )
    ]
    for table in run_concurrently(site.spark, site.describe, TARGET_TABLES):
        quoted_columns = [f"`{name}`" for name in sorted(table.columns)]
        chars_expr = " + ".join(
            ["0L", *[f"coalesce(length(`{name}`), 0)" for name in table.text_columns]]
        )
        null_flags = [f"int({name} IS NULL)" for name in quoted_columns]
        dfs.append(
            site.read(table).selectExpr(
                f"'{table.name}' AS target_table",
                f"{chars_expr} AS chars",
                f"{' + '.join(null_flags)} AS nulls",
                f"CAST(xxhash64({', '.join(quoted_columns + null_flags)}) AS decimal(28, 0)) AS hash",
            )
        )
    return (
        union_batches(dfs)
        .groupBy("target_table")
        .agg(
            expr("count(chars) AS row_count"),
            expr("coalesce(sum(chars), 0) AS text_chars"),
            expr("coalesce(sum(nulls), 0) AS null_values"),
            expr("string(coalesce(sum(hash), 0)) AS checksum"),
        )
    )


def measure_phase(site: Source, phase: str) -> DataFrame:
    """Snapshot the tables' current ``SIZE_METRICS``, checkpointed so that later writes do not affect them."""
    return checkpoint(
        measure_tables(site).select(
            "target_table", lit(phase).alias("phase"), *SIZE_METRICS
        )
    )


def find_mismatched_tables(site: Source, manifest: DataFrame) -> list[str]:
    """Return the names of tables that do not match the manifest or are missing from it."""
    expected, actual = (
        set(df.select(*MANIFEST_COLUMNS).collect())
        for df in (manifest, measure_tables(site))
    )
    return sorted({row.target_table for row in expected ^ actual})
