"""Skew-tolerant row numbering, lag and lead over ordered groups of any size.

A window sends all rows of a group to one task. To avoid this, hot groups are range-partitioned into chunks,
the window runs per chunk, and a one-row summary of each chunk propagates offsets and boundary rows between
chunks. The rows themselves are still shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from rehome.operators.skew import null_safe_isin, num_salt_buckets


def with_sequence_columns(
    df: DataFrame,
    key: str,
    order_by: str,
    hot: Sequence,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    weight: str = "1",
    owners: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and optionally lag and lead values.

    Args:
        key: The non-null grouping column.
        order_by: A non-null integer column that is unique within a group.
        hot: The keys whose groups are too large for one task.
        previous: Columns to lag, added as the struct ``previous``; null for the first row.
        following: Columns to lead, added as the struct ``following``; null for the last row.
        weight: An SQL expression for the number of positions that a row occupies.
        owners: A DataFrame with one row per key, to inner-join within the same shuffle.
    """
    bounds = (
        compute_range_bounds(df.filter(null_safe_isin(key, hot)), order_by)[:-1]
        if hot
        else []
    )
    if not bounds:
        rows = df if owners is None else df.join(owners, key)
        return rows.withColumns(
            _build_window_columns(key, order_by, weight, previous, following)
        )

    is_hot = null_safe_isin(key, hot)
    rows = df.withColumn(
        "_chunk", when(is_hot, range_bucket_index(order_by, bounds)).otherwise(0)
    )
    summaries = _compute_chunk_boundaries(
        rows.filter(col(key).isin(list(hot))),
        key,
        order_by,
        weight,
        previous,
        following,
    )
    if owners is not None:
        all_chunks = explode(sequence(lit(0), when(is_hot, len(bounds)).otherwise(0)))
        rows = rows.join(owners.withColumn("_chunk", all_chunks), [key, "_chunk"])

    chunk_cols = _build_window_columns(
        f"{key}, _chunk", order_by, weight, previous, following
    )
    adjusted_cols = {
        name: expr(f"coalesce({name}, _border.{name})") for name in chunk_cols
    }
    adjusted_cols["position"] = expr("position + coalesce(_border.position, 0)")
    return (
        rows.withColumns(chunk_cols)
        .join(summaries, [key, "_chunk"], "left")
        .withColumns(adjusted_cols)
        .drop("_chunk", "_border")
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"


def _build_window_columns(
    partition_by: str,
    order_by: str,
    weight: str,
    previous: Sequence[str],
    following: Sequence[str],
) -> dict[str, Column]:
    window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    expressions = {
        "position": f"sum({weight}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    }
    if previous:
        expressions["previous"] = f"lag({_struct_expr(previous)}) OVER ({window})"
    if following:
        expressions["following"] = f"lead({_struct_expr(following)}) OVER ({window})"
    return {name: expr(expression) for name, expression in expressions.items()}


def _compute_chunk_boundaries(
    df: DataFrame,
    key: str,
    order_by: str,
    weight: str,
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """Compute each chunk's position offset and the rows immediately before and after it."""
    window = f"PARTITION BY {key} ORDER BY _chunk"
    fields = [f"sum(sum({weight})) OVER ({window}) - sum({weight}) AS position"]
    if previous:
        fields.append(
            f"lag(max_by({_struct_expr(previous)}, {order_by})) OVER ({window}) AS previous"
        )
    if following:
        fields.append(
            f"lead(min_by({_struct_expr(following)}, {order_by})) OVER ({window}) AS following"
        )
    return df.groupBy(key, "_chunk").agg(expr(f"{_struct_expr(fields)} AS _border"))


def compute_range_bounds(df: DataFrame, order_by: str) -> list[int]:
    """Collect the upper bounds of balanced ``order_by`` ranges, a few per task, so all stages split identically."""
    ranges = df.selectExpr(order_by).repartitionByRange(
        num_salt_buckets(df.sparkSession), order_by
    )
    return sorted(
        bound
        for _, bound in ranges.groupBy(spark_partition_id()).max(order_by).collect()
    )


def range_bucket_index(order_by: str, bounds: Sequence[int]) -> Column:
    """Return the number of ``bounds`` below the row's ``order_by`` value, using binary search."""
    literals = ", ".join(f"{bound}L" for bound in bounds)
    strides = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    step_expr = f"if(get(array({literals}), passed + stride - 1) < {order_by}, passed + stride, passed)"
    return expr(f"aggregate(array({strides}), 0, (passed, stride) -> {step_expr})")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, places: int
) -> DataFrame:
    """Return the top ``places`` rows per group by the SQL sort expression ``order_by``, ranked in ``place``.

    Spark applies the group limit in each task before the shuffle, so large groups are cheap.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("place", row_number).filter(f"place <= {int(places)}")
