"""Profile the source tables to plan the target schema and size the migration run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.operators.reshape import union_batches
from rehome.operators.skew import coalesce_for_sketch, salted_join
from rehome.schema import Table
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import (
    MAJOR_VALUES,
    NODES,
    REVISIONS,
    SEARCH_INDEX,
    SOURCE_TABLES,
    TERM_NODES,
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
CARDINALITY_PRECISION = 14

# With this many counters, the frequent-items sketch has a count error below 0.04% of the total rows.
FREQUENCY_COUNTERS = 10_000

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The join and grouping keys that the migration uses on large tables.
JOIN_COLUMNS = (
    (SEARCH_INDEX, "word"),
    (TERM_NODES, "tid"),
    (REVISIONS, "nid"),
    (MAJOR_VALUES, "nid"),
)


def _aggregate_per_column(
    df: DataFrame, table: Table, build_metrics: Callable[[str, bool], list[str]]
) -> DataFrame:
    """Compute one row of SQL aggregates per table column in a single scan."""
    summaries = ", ".join(
        f"struct('{name}' AS column_name, {', '.join(build_metrics(name, name in table.text_columns))})"
        for name in table.columns
    )
    aggregated = df.selectExpr(f"array({summaries}) AS summaries")
    return aggregated.selectExpr(f"'{table.name}' AS source_table", "inline(summaries)")


def _null_and_length_metrics(name: str, is_text: bool) -> list[str]:
    text_metrics = {
        "blank_count": f"count_if(rtrim({name}) = '')",
        "non_ascii_count": f"count_if(octet_length({name}) > length({name}))",
        "max_chars": f"max(length({name}))",
        "max_bytes": f"max(octet_length({name}))",
    }
    return [
        "count(1) AS row_count",
        f"count(1) - count({name}) AS null_count",
        *[
            f"bigint({expr if is_text else 'NULL'}) AS {alias}"
            for alias, expr in text_metrics.items()
        ],
    ]


def profile_sources(spark: SparkSession, source: Location) -> DataFrame:
    """Compute null counts for all source columns, plus blank counts, non-ASCII counts and max lengths for text columns.

    The metrics are exact and help choose the types, lengths and defaults of the target columns.
    """
    site = Site(spark, source)
    return union_batches(
        _aggregate_per_column(site[table], table, _null_and_length_metrics)
        for table in SOURCE_TABLES
    )


def _cardinality_metrics(name: str, _is_text: bool) -> list[str]:
    # Hash each value first because the sketch supports neither decimals nor empty strings.
    sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {CARDINALITY_PRECISION})"
    return [
        f"count({name}) AS value_count",
        f"least(hll_sketch_estimate({sketch}), count({name})) AS distinct_estimate",
    ]


def approx_source_cardinalities(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the distinct count of every source column to within a few percent, without shuffling source rows."""
    site = Site(spark, source)
    return union_batches(
        _aggregate_per_column(
            coalesce_for_sketch(site[table]), table, _cardinality_metrics
        )
        for table in SOURCE_TABLES
    )


def approx_heavy_keys(
    spark: SparkSession, source: Location, share: float = 0.01
) -> DataFrame:
    """Find the hot keys (words, terms and nodes) that account for at least ``share`` of a large table's rows.

    These keys would cause data skew during the migration. Every key at or above the threshold is reported,
    and no key below ``0.8 * share`` is.
    """
    if not 40 / FREQUENCY_COUNTERS <= share <= 1:
        raise ValueError(f"share must lie between {40 / FREQUENCY_COUNTERS} and 1")
    site = Site(spark, source)
    top_keys = union_batches(
        coalesce_for_sketch(site[table].filter(f"{column} IS NOT NULL"))
        .selectExpr(
            "count(1) AS total_rows",
            f"approx_top_k({column}, {int(2 / share)}, {FREQUENCY_COUNTERS}) AS leaders",
        )
        .selectExpr(
            f"'{table.name}.{column}' AS source_column",
            "total_rows",
            "inline(CAST(leaders AS array<struct<key_value: string, estimated_rows: bigint>>))",
        )
        for table, column in JOIN_COLUMNS
    )
    hot_keys = top_keys.filter(f"estimated_rows >= {0.9 * share}D * total_rows")
    return hot_keys.selectExpr(
        "source_column", "key_value", "total_rows", "estimated_rows"
    )


def approx_body_size_quantiles(
    spark: SparkSession, source: Location, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of revision body size in bytes per node type, to plan column widths and batch sizes.

    Each estimate is an observed size, with a rank error of at most 0.05 percentage points.
    """
    site = Site(spark, source)
    sizes = (
        site[REVISIONS]
        .filter("body IS NOT NULL")
        .selectExpr("nid", "vid", "bigint(octet_length(body)) AS size")
    )
    sizes_with_type = salted_join(
        sizes,
        site[NODES].selectExpr("nid", "type"),
        "nid",
        site.hot_keys(REVISIONS, "nid"),
        "left",
    )
    percentiles_sql = ", ".join(str(int(percentile)) for percentile in percentiles)
    fractions_sql = ", ".join(f"{int(percentile)}D / 100" for percentile in percentiles)
    quantiles_by_type = (
        coalesce_for_sketch(sizes_with_type)
        .groupBy(F.expr("coalesce(type, 'unknown') AS node_type"))
        .agg(
            F.expr("count(1) AS revisions"),
            F.expr(
                f"percentile_approx(size, array({fractions_sql}), {QUANTILE_ACCURACY}) AS sizes"
            ),
        )
    )
    return quantiles_by_type.selectExpr(
        "node_type",
        "revisions",
        f"inline(arrays_zip(array({percentiles_sql}), sizes)) AS (pct, size_bytes)",
    ).selectExpr("node_type", "pct", "revisions", "size_bytes")
