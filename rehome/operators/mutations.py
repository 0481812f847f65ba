"""Inserts, updates and deletes expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct, when


def literal_rows(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from configured rows, with a size known to the Spark optimizer."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), names=list(columns))
    )


def append_literal_rows(
    df: DataFrame, columns: Sequence[str], rows: Sequence[Sequence]
) -> DataFrame:
    """Append literal rows, filling missing columns with null."""
    return df.unionByName(
        literal_rows(df.sparkSession, columns, rows), allowMissingColumns=True
    )


def upsert_replace(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert the batch, replacing the entire existing row when a key matches.

    If the batch may contain duplicate keys, pass ``order_by`` to keep only the last row per key in that order.
    """
    if order_by:
        latest_row = max_by(struct(*df.columns), struct(*order_by))
        batch = batch.groupBy(*keys).agg(latest_row.alias("_last")).select("_last.*")
    unchanged = df.join(batch, list(keys), "left_anti")
    return batch.select(*df.columns).unionByName(unchanged)


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Update rows matching ``condition``, or all rows if it is omitted. Assignments use the pre-update values."""
    if condition is not None:
        assignments = {
            name: when(condition, new_value).otherwise(df[name])
            for name, new_value in assignments.items()
        }
    return df.withColumns(dict(assignments))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return df.filter(~condition.eqNullSafe(True))
