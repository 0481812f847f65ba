"""Discovery of exact and approximate inclusion dependencies between columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint

# The set of columns containing a value is encoded as a 64-bit mask.
MAX_COLUMNS = 64


def find_inclusion_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare every pair of columns that share a value, scanning each table once. All columns must hold integers.

    Each row identifies a ``child`` and a ``parent`` as 'table.column'. It counts their distinct ``shared_values``, the
    child-only ``missing_values`` and their ``missing_rows``, and the total ``parent_values`` and ``parent_rows``.
    Nulls are ignored.

    Each value is reduced to a bitmask of the columns containing it, and counts are aggregated by bitmask. Columns are
    therefore paired once per bitmask rather than per value, and a hot value produces only one row per task.
    """
    qualified_names = [
        f"{table}.{column}" for table, df in tables.items() for column in df.columns
    ]
    if not 0 < len(qualified_names) <= MAX_COLUMNS:
        raise ValueError(
            f"the tables must have between 1 and {MAX_COLUMNS} columns together"
        )

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{qualified_names.index(f'{table}.{name}')}, bigint(`{name}`)"
            for name in df.columns
        )
        return df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (child, value)"
        ).dropna()

    unpivoted = union_batches(
        unpivot_table(table, df) for table, df in tables.items() if df.columns
    )
    value_counts = unpivoted.groupBy("value", "child").count()
    value_masks = value_counts.groupBy("value").agg(
        expr("bit_or(shiftleft(1L, child)) AS holders"),
        expr("collect_list(struct(child, count)) AS uses"),
    )
    mask_counts = checkpoint(
        value_masks.selectExpr("holders", "inline(uses)")
        .groupBy("holders", "child")
        .agg(expr("count(1) AS n_values"), expr("sum(count) AS n_rows"))
    )

    def sum_counts(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[
                F.sum(f"n_{unit}").alias(f"{prefix}_{unit}")
                for unit in ("values", "rows")
            ]
        )

    parent_indices = f"filter(sequence(0, {len(qualified_names) - 1}), place -> place != child AND getbit(holders, place) = 1)"
    pairs = (
        sum_counts(
            mask_counts.selectExpr("*", f"explode({parent_indices}) AS parent"),
            "shared",
            "child",
            "parent",
        )
        .join(sum_counts(mask_counts, "child", "child"), "child")
        .join(
            sum_counts(
                mask_counts.withColumnRenamed("child", "parent"), "parent", "parent"
            ),
            "parent",
        )
    )
    return pairs.select(
        *[get(lit(qualified_names), side).alias(side) for side in ("child", "parent")],
        "shared_values",
        expr("child_values - shared_values AS missing_values"),
        expr("child_rows - shared_rows AS missing_rows"),
        "parent_values",
        "parent_rows",
    )
