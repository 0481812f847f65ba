"""Write the diff between two sites as a batch of change files to review, ship and apply later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from rehome.files import FileSystem
from rehome.operators.digests import (
    SHA256_BYTES,
    can_compare_directly,
    row_digest,
    compact_value,
)
from rehome.operators.membership import selective_join
from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table
from rehome.sources.locations import Location, open_target
from rehome.sources.tables import TARGET_TABLES


def write_change_files(
    spark: SparkSession, source: Location, target: Location, feed: str, batch: str
) -> DataFrame:
    """Write the batch that would sync a live target to a prepared one, and return its row counts by id and action.

    ``source`` is the prepared site, such as a trial migration, and ``target`` is the live one. Neither is modified, and
    tables missing from the prepared site are skipped. The batch is written to ``<feed>/<batch>`` in the format that
    ``apply_change_files`` reads, with only the declared columns. The batch name must be unused. An incomplete batch
    left by an interrupted run is never applied.
    """
    prepared, live = (
        open_target(spark, location, to_write=False) for location in (source, target)
    )
    folder = f"{feed}/{batch}"
    fs = FileSystem(spark, str(feed))
    tables = list(filter(prepared.exists, TARGET_TABLES))
    if not tables:
        raise ValueError("the prepared site has no tables")
    if fs.exists(folder):
        raise ValueError(f"the feed already has a batch named {batch}")

    def write_table_changes(table: Table) -> DataFrame:
        path = f"{folder}/{table.name}.parquet"
        build_change_requests(
            live.read_or_empty(table), prepared.read(table), table.key
        ).write.parquet(path)
        return spark.read.parquet(path).selectExpr(
            f"'{table.name}' AS target_table", f"{table.key[0]} AS id", "action"
        )

    written = union_batches(run_concurrently(spark, write_table_changes, tables))
    fs.write_text(f"{folder}/_SUCCESS")
    return written.groupBy("target_table", "id", "action").agg(
        count("*").alias("row_count")
    )


def build_change_requests(
    existing: DataFrame, desired: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the rows, each with an ``action``, that turn ``existing`` into ``desired``, preserving duplicates.

    Unchanged keys produce no requests, and rows with a new key are appended. A changed key is replaced if it has
    exactly one desired row. Otherwise it is deleted and any desired rows are appended. Comparisons are null-safe,
    including on keys.

    Wide rows and long strings are compared by digest, so only those being written are shuffled in full. A short row
    with a unique key is taken directly from the comparison result, without joining back to ``desired``.
    """
    sides = {"_held": existing, "_wanted": desired}
    value_types = {name: dtype for name, dtype in desired.dtypes if name not in key}
    inline_types = value_types if can_compare_directly(value_types) else {}
    compact_cols = {
        name: compact_value(col(name), dtype) for name, dtype in inline_types.items()
    }
    compare_cols = (
        compact_cols
        if inline_types == value_types
        else {"_row": row_digest(*value_types)}
    )
    combined = union_batches(
        df.withColumns(compare_cols).select(*key, *compare_cols, lit(1).alias(side))
        for side, df in sides.items()
    )
    row_counts = combined.groupBy(*key, *compare_cols).agg(
        *[count(side).alias(side) for side in sides]
    )
    key_totals = row_counts.groupBy(*key).agg(
        expr("any(_held != _wanted) AS _differs"),
        expr("sum(_held) AS _before"),
        expr("sum(_wanted) AS _after"),
        *[
            F.max(when(col("_wanted") > 0, col(name))).alias(name)
            for name in inline_types
        ],
    )
    changed_keys = checkpoint(key_totals.filter("_differs"))

    text_cols = [
        name for name, dtype in inline_types.items() if dtype in ("string", "binary")
    ]
    unhashed_checks = [
        f"coalesce(octet_length(`{name}`), 0) < {SHA256_BYTES}" for name in text_cols
    ]
    can_skip_join = expr(
        " AND ".join([str(inline_types == value_types), "_after = 1", *unhashed_checks])
    )
    action = expr("if(_before > 0 AND _after = 1, 'replace', 'append') AS action")
    values = [col(name).cast(dtype) for name, dtype in inline_types.items()]
    requests = [
        selective_join(
            desired,
            changed_keys.filter("_after > 0")
            .filter(~can_skip_join)
            .select(*key, action),
            *key,
        ),
        changed_keys.filter(can_skip_join).select(*key, *values, action),
        changed_keys.filter("_before > 0 AND _after != 1").select(
            *key, lit("delete").alias("action")
        ),
    ]
    return union_batches(requests)
