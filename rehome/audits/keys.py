"""Discover candidate keys and foreign keys in the source data, which the migration otherwise assumes are valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from rehome.operators.inclusions import find_inclusion_dependencies
from rehome.operators.mutations import literal_rows
from rehome.operators.uniqueness import find_minimal_keys
from rehome.runtime import run_concurrently
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import SOURCE_TABLES, source_table


def discover_source_keys(
    spark: SparkSession, source: Location, tables: Sequence[str] = ()
) -> DataFrame:
    """Find every minimal set of columns that uniquely identifies the distinct rows of a source table.

    Checks all ten tables unless ``tables`` is given. Values are compared with exact, null-safe equality.
    ``null_rows`` counts the distinct rows with a null in ``key_columns``, which a primary key would reject.
    ``repeated_rows`` counts the table's exact duplicate rows. If a table has fewer than two distinct rows, each
    individual column is a key.
    """
    site = Site(spark, source)
    selected_tables = [*map(source_table, tables)] or SOURCE_TABLES
    results = zip(
        selected_tables,
        run_concurrently(
            spark, lambda table: find_minimal_keys(site[table]), selected_tables
        ),
        strict=True,
    )
    rows = [
        (table.name, ",".join(sorted(key.columns)), key.null_rows, result.repeated_rows)
        for table, result in results
        for key in result.keys
    ]
    return literal_rows(
        spark, ["source_table", "key_columns", "null_rows", "repeated_rows"], rows
    )


def discover_source_references(
    spark: SparkSession, source: Location, min_percent: int = 90
) -> DataFrame:
    """Infer foreign keys between integer columns, since the source does not enforce referential integrity.

    A ``parent`` must contain at least ``min_percent`` percent of its ``child``'s distinct values, and its own distinct
    count must be at least that percentage of its non-null rows. ``missing_values`` and ``missing_rows`` count what an
    inner join would drop from the child, and ``unused_values`` what it would drop from the parent. Dense id ranges can
    overlap by chance, so ``rank`` orders each child's parents by smallest symmetric difference, then by name.
    """
    site = Site(spark, source)
    integer_projections = {
        table.name: site[table].select(
            *[
                name
                for name, data_type in table.columns.items()
                if data_type in ("int", "bigint")
            ]
        )
        for table in SOURCE_TABLES
    }
    covers_child = 100 * col("shared_values") >= min_percent * expr(
        "shared_values + missing_values"
    )
    is_key = 100 * col("parent_values") >= min_percent * col("parent_rows")
    candidates = find_inclusion_dependencies(integer_projections).filter(
        covers_child & is_key
    )
    candidates = candidates.withColumn(
        "unused_values", expr("parent_values - shared_values")
    )
    rank_window = Window.partitionBy("child").orderBy(
        expr("missing_values + unused_values"), "parent"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).drop(
        "parent_values", "parent_rows"
    )
