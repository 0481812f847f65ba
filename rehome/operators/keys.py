"""Surrogate key generation, uniqueness checks and key remapping."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json

from rehome.operators.reshape import union_batches
from rehome.operators.skew import salted_join
from rehome.runtime import checkpoint


class DuplicateKeyError(ValueError):
    """Raised when rows to be loaded contain duplicate keys."""


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, sorted by ``order_by``, which must uniquely identify a row.

    Rows are range-partitioned, sorted and checkpointed to fix their positions within each partition. Only one
    summary row per partition is collected. The ids are independent of input order and partitioning.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(expr("min(_serial)"), expr("count(1)"))
        .collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    next_id = after + 1
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_id - first_serial
        next_id += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(
        "* EXCEPT (_range, _serial)", f"_serial + {offset_expr} AS {id_column}"
    )


def largest(df: DataFrame, column: str) -> int:
    """Return the maximum id in a column, or 0 if there is none."""
    return df.selectExpr(f"coalesce(max({column}), 0)").collect()[0][0]


def get_max_id(id_dfs: Iterable[DataFrame]) -> int:
    """Return the maximum id across single-column DataFrames, or 0 if there is none."""
    return largest(union_batches(df.toDF("id") for df in id_dfs), "id")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count as ``copies``."""
    return df.groupBy(*keys).agg(expr("count(1) AS copies")).filter("copies > 1")


def require_unique(keys_by_table: Mapping[str, DataFrame]) -> None:
    """Raise ``DuplicateKeyError`` if any table's DataFrame of key columns contains duplicates."""
    duplicates = union_batches(
        find_duplicate_keys(df, df.columns).select(
            lit(name).alias("name"), to_json(struct(*df.columns)).alias("key")
        )
        for name, df in keys_by_table.items()
    )
    violations = (
        duplicates.groupBy("name").agg(expr("count(1)"), expr("min(key)")).collect()
    )
    if violations:
        raise DuplicateKeyError(
            "; ".join(
                f"{name} repeats {count} keys, such as {key}"
                for name, count, key in sorted(violations)
            )
        )


def remap_keys(
    links: DataFrame, owner_column: str, mapping: DataFrame, hot: Sequence = ()
) -> DataFrame:
    """Remap distinct ``(owner_column, old_id)`` links to their target ids, unless that would create a duplicate.

    ``mapping`` has one ``wanted_id`` per ``old_id``; unmapped links target 0. A link is remapped if its owner
    has no existing link to the target id and it has the lowest old id among the owner's links with that target.
    The result adds ``new_id`` and an ``outcome`` of 'same', 'moved' or 'blocked'. No links are dropped.
    """
    mapped_links = salted_join(links, mapping, "old_id", hot, "left")
    # Emit two rows per link: one reserves its old id and the other claims its target id.
    claims = mapped_links.selectExpr(
        owner_column,
        "stack(2, old_id, CAST(NULL AS bigint), coalesce(wanted_id, 0L), old_id) AS (new_id, claimant)",
    )
    winner_expr = "CASE WHEN any(claimant = new_id) THEN new_id WHEN every(claimant IS NOT NULL) THEN min(claimant) END"
    assignments = claims.groupBy(owner_column, "new_id").agg(
        expr(f"{winner_expr} AS old_id")
    )
    return links.join(assignments, [owner_column, "old_id"], "left").selectExpr(
        owner_column,
        "old_id",
        "coalesce(new_id, old_id) AS new_id",
        "CASE WHEN new_id IS NULL THEN 'blocked' WHEN new_id = old_id THEN 'same' ELSE 'moved' END AS outcome",
    )
