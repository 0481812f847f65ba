"""Undo logging and revert planning for batches of changes.

A batch's undo log uses the table's own columns. Each entry is a before-image, an after-image, or an affected key with
its row count after the batch. The log therefore grows with the batch, not the table.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, isnotnull, lit, struct, xxhash64

from rehome.operators.changes import Changes
from rehome.operators.digests import row_fingerprint
from rehome.operators.membership import selective_join, bloom_prefilter
from rehome.operators.reshape import union_batches
from rehome.operators.skew import hot_keys, salted_join
from rehome.runtime import checkpoint, checkpoint_measured
from rehome.schema import Table

UNDO_COUNT_COLUMNS = ("undo_displaced", "undo_written", "undo_left")


class RevertPlan(NamedTuple):
    """A plan for reverting a batch in one table.

    Attributes:
        outcomes: One row per affected ``id``, with its ``is_intact`` flag and the counts of rows ``displaced`` and
            ``written`` by the batch.
        held: The current rows for the affected keys of the intact ids.
        wanted: The rows to replace them with.
    """

    outcomes: DataFrame
    held: DataFrame
    wanted: DataFrame


def undo_log_table(table: Table) -> Table:
    """Return the definition of the undo log table for a target table."""
    data_cols = {name: table.columns[name] for name in _undo_log_columns(table)}
    metadata_cols = {
        "undo_batch": "string",
        **dict.fromkeys(UNDO_COUNT_COLUMNS, "bigint"),
    }
    return Table(
        f"rehome_undo_{table.name}", data_cols | metadata_cols, split_by=table.split_by
    )


def build_undo_log(target_df: DataFrame, changes: Changes) -> DataFrame:
    """Build the undo log for changes about to be applied to ``target_df``, reading only its key columns."""
    key = list(changes.table.key)
    columns = _undo_log_columns(changes.table)
    row_images = union_batches(
        changes.rows.filter(isnotnull(side))
        .select(f"{side}.*")
        .select(*columns, lit(1).alias(count_col))
        for side, count_col in (("old", "undo_displaced"), ("new", "undo_written"))
    )
    changed, existing = (
        df.withColumn("_key", xxhash64(*key))
        for df in (row_images, target_df.select(*key))
    )
    candidates = bloom_prefilter(
        existing,
        "_key",
        changed,
        changes.inserted + changes.updated + changes.displaced,
    )
    key_counts = (
        union_batches([changed, candidates])
        .groupBy(*key)
        .agg(
            expr("count(1) - 2 * count(undo_displaced) AS undo_left"),
            expr("count(undo_displaced) + count(undo_written) > 0 AS _is_touched"),
        )
    )
    return union_batches(
        [row_images, key_counts.filter("_is_touched").drop("_is_touched")]
    )


def plan_revert(table: Table, target_df: DataFrame, undo_log: DataFrame) -> RevertPlan:
    """Plan the revert of one batch in ``target_df`` from its undo log. Very few unaffected rows are shuffled.

    An id (the first key column) is intact if each of its affected keys still has every row that the batch wrote and
    the same row count as after the batch. Reverts are all-or-nothing per id, so a link that the batch moved and an
    editor later deleted is not restored to its old location. Null is treated like any other id.
    """
    columns = _undo_log_columns(table)
    key = table.key
    id_col = table.key[0]
    current = checkpoint(
        selective_join(
            target_df, undo_log.filter("undo_left IS NOT NULL").select(*key), *key
        )
    )
    combined, count_cols = union_batches(
        [undo_log, current.withColumn("_held", lit(1))]
    ), (*UNDO_COUNT_COLUMNS, "_held")

    # If the table has only key columns, the next two aggregations share one shuffle.
    value_types = {
        name: dtype
        for name, dtype in combined.dtypes
        if name in columns and name not in key
    }
    by_row = combined.groupBy(
        *key,
        *([row_fingerprint(struct(*value_types), value_types)] if value_types else []),
    ).agg(
        *[
            expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
            for count_col in count_cols
        ]
    )
    by_key = by_row.groupBy(*key).agg(
        expr(
            "every(_held >= undo_written) AND sum(_held) = sum(undo_left) AS is_intact"
        ),
        expr("sum(undo_displaced) AS displaced"),
        expr("sum(undo_written) AS written"),
    )
    sums = [F.sum(count_col).alias(count_col) for count_col in ("displaced", "written")]
    outcomes, conflict_counts = checkpoint_measured(
        by_key.groupBy(col(id_col).alias("id")).agg(
            every("is_intact").alias("is_intact"), *sums
        ),
        with_id="count_if(NOT is_intact AND id IS NOT NULL)",
        without_id="count_if(NOT is_intact AND id IS NULL)",
    )

    if conflict_counts["without_id"]:
        combined = combined.filter(isnotnull(id_col))
    if conflict_counts["with_id"]:
        conflict_ids = outcomes.filter("NOT is_intact").select(col("id").alias(id_col))
        combined = checkpoint(
            salted_join(
                combined, conflict_ids, id_col, hot_keys(combined, id_col), "left_anti"
            )
        )
    current, after, before = (
        combined.filter(isnotnull(flag))
        for flag in ("_held", "undo_written", "undo_displaced")
    )
    restored = (
        current.select(*columns)
        .exceptAll(after.select(*columns))
        .union(before.select(*columns))
    )
    return RevertPlan(outcomes, current.select(*target_df.columns), restored)


def _undo_log_columns(table: Table) -> list[str]:
    """Return all columns except generated non-key ones, whose values the database only assigns on write."""
    return [
        name
        for name in table.columns
        if name in table.key or name not in table.generated
    ]
