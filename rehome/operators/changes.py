"""Row-level change sets, used to modify a table without rewriting unchanged rows.

A change record has a before image, ``old``, and an after image, ``new``. ``old`` is null for inserts and ``new`` for
deletes. Duplicate rows are indistinguishable, so a change set applies the same change to all copies of a row or none.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from rehome.operators.digests import row_fingerprint, compact_value
from rehome.operators.membership import bloom_prefilter
from rehome.operators.reshape import replicate_rows, union_batches
from rehome.operators.skew import num_salt_buckets
from rehome.runtime import checkpoint_measured
from rehome.schema import Table

# Broadcast threshold: this many row fingerprints take tens of megabytes as a hash table.
BROADCAST_DIGESTS = 250_000

ACTION_COUNTS = {
    "inserted": "count_if(old IS NULL)",
    "updated": "count_if(old IS NOT NULL AND new IS NOT NULL)",
    "deleted": "count_if(new IS NULL)",
}


class Changes(NamedTuple):
    """A change set for one table, checkpointed to the shared directory, with row counts per operation.

    Attributes:
        assigned: The columns modified by at least one update.
    """

    table: Table
    rows: DataFrame
    inserted: int
    updated: int
    deleted: int
    assigned: tuple[str, ...]

    @property
    def displaced(self) -> int:
        """The number of existing rows that are updated or deleted."""
        return self.updated + self.deleted

    @property
    def arriving(self) -> DataFrame:
        """The after images of inserted and updated rows."""
        return self.rows.filter("new IS NOT NULL").select("new.*")


def record(table: Table, changes: DataFrame) -> Changes:
    """Materialize the changes so that they no longer depend on the table, dropping no-ops."""
    diff_exprs = {
        f"differs_{index}": f"any(old IS NOT NULL AND new IS NOT NULL AND old.`{name}` IS DISTINCT FROM new.`{name}`)"
        for index, name in enumerate(table.columns)
    }
    rows, metrics = checkpoint_measured(
        changes.filter("old IS DISTINCT FROM new"), **ACTION_COUNTS, **diff_exprs
    )
    updated_columns = tuple(
        name
        for name, metric in zip(table.columns, diff_exprs, strict=True)
        if metrics[metric]
    )
    return Changes(
        table, rows, *[metrics[action] for action in ACTION_COUNTS], updated_columns
    )


def inserts(rows: DataFrame) -> DataFrame:
    """Build insert records for all the rows, even those that duplicate existing ones."""
    return rows.selectExpr("if(false, struct(*), NULL) AS old", "struct(*) AS new")


def deletes(rows: DataFrame) -> DataFrame:
    """Build delete records for the given rows."""
    return rows.selectExpr("struct(*) AS old", "if(false, struct(*), NULL) AS new")


def updates(
    rows: DataFrame, assignments: Mapping[str, Column], columns: Sequence[str] = ()
) -> DataFrame:
    """Build update records for the given rows. Pass the table's ``columns`` if a join has added others."""
    old = new = struct(*[rows[name] for name in columns or rows.columns])
    for name, value in assignments.items():
        new = new.withField(name, value.cast(rows.schema[name].dataType))
    return rows.select(old.alias("old"), new.alias("new"))


def upserts(existing: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the changes that upsert a batch with unique keys. Each row replaces all existing rows with its key."""
    incoming = batch.select(
        struct(*key).alias("key"), struct(*existing.columns).alias("new")
    )
    matched = existing.select(struct(*key).alias("key"), struct("*").alias("old")).join(
        incoming, "key", "left_semi"
    )
    old_by_key = matched.groupBy("key").agg(
        expr("if(count(1) = 1, any_value(old), NULL) AS old")
    )
    duplicates = matched.join(
        old_by_key.filter("old IS NULL").select("key"), "key"
    ).select("old.*")
    return (
        incoming.join(old_by_key, "key", "left")
        .select("old", "new")
        .union(deletes(duplicates))
    )


def differences(
    existing: DataFrame,
    desired: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the changes that turn ``existing`` into ``desired``, including duplicates. Both inputs are read twice.

    Long strings are compared by digest, so only differing rows are shuffled in full. A key with exactly one removed
    row and one added row becomes an update. If ``compare_columns`` is given, updated rows keep their existing values
    in all other columns.
    """
    compare_columns, dtypes = list(compare_columns or existing.columns), dict(
        existing.dtypes
    )
    key, sides = list(key or compare_columns), {"old": existing, "new": desired}
    if has_only_integer_keys(existing, key):
        row_counts = _find_count_mismatches(
            {side: df.select(*existing.columns) for side, df in sides.items()}
        )
        images = [
            when(col("_is_old") == (side == "old"), struct(*existing.columns)).alias(
                side
            )
            for side in sides
        ]
        side_counts = row_counts.selectExpr(
            "*", "stack(2, true, olds, false, news) AS (_is_old, _copies)"
        )
        return replicate_rows(side_counts, "_copies").select(*images)

    value_dtypes = {name: dtypes[name] for name in compare_columns if name not in key}
    compact_keys = [compact_value(col(name), dtypes[name]).alias(name) for name in key]
    fingerprint = struct(*compact_keys, *_compact_columns(value_dtypes)).alias(
        "likeness"
    )
    # Hashes do not compress, so add this column only after the shuffle.
    key_hash = xxhash64(*[col("likeness")[name] for name in key])
    row_counts = _find_count_mismatches(
        {side: df.select(fingerprint) for side, df in sides.items()}
    )
    mismatches, metrics = checkpoint_measured(row_counts, rows="count(1)")
    mismatches = mismatches.withColumn("key", key_hash)
    if not metrics["rows"]:
        return inserts(existing.limit(0))
    update_flags = mismatches.groupBy("key").agg(
        expr("sum(olds) = 1 AND sum(news) = 1 AS is_update")
    )
    num_buckets = num_salt_buckets(existing.sparkSession)

    def get_changed_rows(side: str) -> DataFrame:
        rows = (
            sides[side]
            .select(fingerprint, struct(*existing.columns).alias(side))
            .withColumn("key", key_hash)
        )
        side_mismatches = mismatches.filter(f"{side}s > 0").join(update_flags, "key")
        changed_df = bloom_prefilter(rows, "key", mismatches, metrics["rows"]).join(
            side_mismatches, ["key", "likeness"]
        )
        # Salt inserts and deletes so that they never match the other side and their duplicates spread across tasks.
        salt = expr(
            f"{1 if side == 'old' else -1} * (1 + pmod(hash({side}, spark_partition_id()), {num_buckets}))"
        )
        return changed_df.select(
            side, when(col("is_update"), 0).otherwise(salt).alias(f"{side}_lane")
        )

    updated_row = col("new")
    for name in set(existing.columns) - set(compare_columns):
        updated_row = updated_row.withField(name, col("old")[name])
    key_conditions = [col("old")[name].eqNullSafe(col("new")[name]) for name in key]
    pairs = get_changed_rows("old").join(
        get_changed_rows("new"), [*key_conditions, expr("old_lane = new_lane")], "full"
    )
    return pairs.select(
        "old", when(isnull("old"), col("new")).otherwise(updated_row).alias("new")
    )


def has_only_integer_keys(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether all columns are integer keys, as in a link table. ``differences`` reads such rows only once."""
    return all(
        name in key and dtype in ("bigint", "int") for name, dtype in rows.dtypes
    )


def _compact_columns(dtypes: Mapping[str, str]) -> list[Column]:
    """Return compact expressions for comparing columns. Multiple string columns share one digest to save space."""
    compacted = {
        name: compact_value(col(name), dtype).alias(name)
        for name, dtype in dtypes.items()
    }
    text_columns = [name for name, dtype in dtypes.items() if dtype == "string"]
    if len(text_columns) < 2:
        return list(compacted.values())
    length_prefixed = [
        coalesce(concat(octet_length(name).cast("string"), lit(":"), name), lit("-"))
        for name in text_columns
    ]
    text_digest = compact_value(concat(*length_prefixed), "string").alias("_texts")
    return [
        text_digest,
        *[value for name, value in compacted.items() if name not in text_columns],
    ]


def _find_count_mismatches(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows whose 'old' and 'new' counts differ, with those counts as ``olds`` and ``news``."""
    tagged_df = union_batches(
        df.withColumn("_is_old", lit(side == "old")) for side, df in sides.items()
    )
    counts = [expr("count_if(_is_old) AS olds"), expr("count_if(NOT _is_old) AS news")]
    return tagged_df.groupBy(*sides["old"].columns).agg(*counts).filter("olds != news")


def apply_row_changes(existing: DataFrame, changes: Changes) -> DataFrame:
    """Return the table's rows with the changes applied. Almost no unchanged rows are shuffled."""
    fingerprint = row_fingerprint(col("old"), dict(existing.dtypes))
    removed = changes.rows.filter("old IS NOT NULL").select(
        xxhash64("old").alias("hash"), fingerprint.alias("id")
    )
    rows = existing.selectExpr("struct(*) AS old").withColumn("hash", xxhash64("old"))

    def exclude_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
        is_removed = (col("hash") == col("gone_hash")) & (fingerprint == col("id"))
        return rows.join(
            removed.withColumnRenamed("hash", "gone_hash"), is_removed, "left_anti"
        )

    if changes.displaced <= BROADCAST_DIGESTS:
        unchanged = exclude_removed(rows, broadcast(removed))
    else:
        unmatched, candidates = (
            bloom_prefilter(rows, "hash", removed, changes.displaced, passing)
            for passing in (False, True)
        )
        unchanged = unmatched.union(exclude_removed(candidates, removed.distinct()))
    return unchanged.select("old.*").unionByName(changes.arriving)
