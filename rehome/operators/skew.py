"""Hot key detection and salted joins for skewed data."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from rehome.runtime import checkpoint_measured, shuffle_partitions

# Sketch sizes: a top-k sketch detects keys with at least 1/k of the rows. The fine size is for large clusters, where
# 1% of a table spans many tasks. The coarse size is small enough for every task to report its own sketch.
COARSE_CENSUS, FINE_CENSUS = 100, 1000

# This many counters per tracked key keeps the sketch's count error below half the threshold.
COUNTERS_PER_KEY = 7

# Keys with fewer rows than this are not worth salting, regardless of their share.
MIN_HOT_ROWS = 2000

# Buckets are assigned to tasks by hash, so several per task are needed to balance the load.
SALT_BUCKETS_PER_TASK = 4


def num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets that a hot key's rows are split into."""
    return SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Reduce the partition count, without a shuffle, so that one task can merge the per-partition sketches."""
    return df.coalesce(num_salt_buckets(df.sparkSession))


def key_frequency_sketch(key: Column | str, top_k: int = COARSE_CENSUS) -> Column:
    """Build a fixed-size aggregate that estimates the counts of the most frequent values of ``key``."""
    top_keys = call_function(
        "approx_top_k", key, lit(top_k), lit(COUNTERS_PER_KEY * top_k)
    )
    return to_json(
        struct(
            top_keys.alias("leaders"),
            expr("count(1) AS total"),
            expr(f"{top_k} AS one_in"),
        )
    )


def hot_keys_from_sketch(spark: SparkSession, census: str) -> list:
    """Return the keys in a ``key_frequency_sketch`` result that have at least half an average task's rows."""
    sketch = json.loads(census)
    threshold = max(
        MIN_HOT_ROWS,
        sketch["total"] / min(sketch["one_in"], 2 * shuffle_partitions(spark)),
    )
    return [
        entry.get("item") for entry in sketch["leaders"] if entry["count"] >= threshold
    ]


def hot_keys(df: DataFrame, key: Column | str) -> list:
    """Return the values of an integer or string expression, including null, that have a large share of the rows.

    Takes one pass and shuffles no rows. Hot keys only affect partitioning, so approximation errors
    never change a query's result.
    """
    top_k = (
        FINE_CENSUS
        if 2 * shuffle_partitions(df.sparkSession) > COARSE_CENSUS
        else COARSE_CENSUS
    )
    return hot_keys_from_sketch(
        df.sparkSession,
        coalesce_for_sketch(df)
        .select(key_frequency_sketch(key, top_k))
        .collect()[0][0],
    )


def checkpoint_with_hot_keys(
    df: DataFrame, *keys: Column | str
) -> tuple[DataFrame, *tuple[list, ...]]:
    """Checkpoint ``df`` and, in the same pass, find the hot values of each of the ``keys``."""
    sketches = {f"census_{i}": key_frequency_sketch(key) for i, key in enumerate(keys)}
    checkpointed, metrics = checkpoint_measured(df, **sketches)
    return checkpointed, *[
        hot_keys_from_sketch(df.sparkSession, metrics[name]) for name in sketches
    ]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Test whether the column is in ``values``, which may include null. The result is never null."""
    column = col(key)
    non_null_values = [value for value in values if value is not None]
    return when(column.isNull(), len(non_null_values) < len(values)).otherwise(
        column.isin(non_null_values)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: Sequence, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``, salting the ``hot`` keys of ``rows`` to distribute them across all tasks.

    The salt is a hash of the row's content and partition id, so exact duplicates are distributed too and
    task retries produce the same salts. The few ``lookup`` rows with hot keys are replicated once per salt.
    Spark still broadcasts a ``lookup`` that it measures as small, and AQE splits oversized partitions
    caused by milder skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    if not hot:
        return rows.join(lookup, key, how)
    num_salts = num_salt_buckets(rows.sparkSession)
    is_hot = null_safe_isin(key, hot)
    salt = when(
        is_hot, expr(f"pmod(hash(*, spark_partition_id()), {num_salts})")
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined = rows.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", all_salts), [key, "_salt"], how
    )
    return joined.drop("_salt")


def grid_salted_join(
    left: DataFrame, right: DataFrame, key: str, hot: Sequence
) -> DataFrame:
    """Inner equi-join with two-dimensional salting, for ``hot`` keys that may be skewed on both sides.

    Each hot key is salted over a square grid. A left row is replicated across one grid row and a right row across
    one grid column, so every pair matches in exactly one cell and no task receives an entire side.
    """
    if not hot:
        return left.join(right, key)
    grid_size = math.isqrt(num_salt_buckets(left.sparkSession)) + 1
    is_hot = null_safe_isin(key, hot)
    salt = when(
        is_hot, expr(f"pmod(hash(*, spark_partition_id()), {grid_size})")
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, grid_size - 1).otherwise(0)))
    salted_left = left.withColumn("_line", salt).withColumn("_column", all_salts)
    salted_right = right.withColumn("_column", salt).withColumn("_line", all_salts)
    return salted_left.join(salted_right, [key, "_line", "_column"]).drop(
        "_line", "_column"
    )
