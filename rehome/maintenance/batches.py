"""Apply named batches of inserts, updates and deletes to a target exactly once.

Each batch is atomic. Its name and change log rows are committed to the target together with its changes, so replaying
it from any session is a no-op.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.files import FileSystem
from rehome.functions.values import truncate_date_text
from rehome.maintenance.terms import build_link_id_updates
from rehome.operators.changes import (
    ACTION_COUNTS,
    Changes,
    deletes,
    inserts,
    updates,
    upserts,
)
from rehome.operators.keys import require_unique
from rehome.operators.reshape import union_batches
from rehome.operators.undo import undo_log_table, build_undo_log
from rehome.plans.attributes import DEADLINE_FIELD, latest_fields
from rehome.plans.categories import build_categories
from rehome.plans.labels import STAGED_META_KEYS
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table, columns
from rehome.sources.editing import TableEditor
from rehome.sources.locations import Location, open_editor
from rehome.sources.site import Site
from rehome.sources.tables import (
    POSTMETA,
    RELATIONSHIPS,
    EXISTING_TERMS,
    TARGET_TABLES,
    TERMS,
)

# Changed row counts per batch and id, where the id is the first column of the table's key.
CHANGE_LOG = Table(
    "change_log",
    columns(
        batch="string",
        target_table="string",
        id="bigint",
        **dict.fromkeys(ACTION_COUNTS, "bigint"),
    ),
    split_by="id",
)

FILE_ACTIONS = ("append", "replace", "delete")


class Batch(NamedTuple):
    """A batch name and a function that computes each table's changes from the target's current state."""

    name: str
    changes: Callable[[TableEditor], Mapping[Table, DataFrame]]


def apply_batch(editor: TableEditor, batch: Batch, reversible: bool = False) -> None:
    """Apply and log a batch. An already applied batch is skipped without computing its changes.

    If ``reversible`` is set, the undo log that ``revert_batch`` needs is written in the same commit.
    """

    def record_undo_log(changes: Changes) -> Changes:
        table = undo_log_table(changes.table)
        undo_rows = build_undo_log(editor.read_or_empty(changes.table), changes)
        return editor.record(
            table,
            inserts(
                editor.fit(table, undo_rows.withColumn("undo_batch", lit(batch.name)))
            ),
        )

    if not editor.has_applied(batch.name):
        planned = batch.changes(editor)
        parts = run_concurrently(
            editor.spark, lambda table: editor.record(table, planned[table]), planned
        )
        log_tasks = [partial(logged, editor, batch.name, parts)] if parts else []
        log_tasks += [
            partial(record_undo_log, part)
            for part in parts
            if reversible and (part.inserted or part.displaced)
        ]
        editor.apply(
            *parts, *run_concurrently(editor.spark, call, log_tasks), name=batch.name
        )


def logged(editor: TableEditor, name: str, parts: Sequence[Changes]) -> Changes:
    """Build the change log inserts for a batch."""
    log_rows = union_batches(map(_build_change_log_rows, parts)).withColumn(
        "batch", lit(name)
    )
    return editor.record(CHANGE_LOG, inserts(editor.fit(CHANGE_LOG, log_rows)))


def apply_batches(
    spark: SparkSession,
    target: Location,
    batches: Sequence[Batch],
    reversible: bool = False,
) -> DataFrame:
    """Apply batches in order and return their change log rows, including those written by earlier runs."""
    editor = open_editor(spark, target)
    for batch in batches:
        apply_batch(editor, batch, reversible)
    return editor.read_or_empty(CHANGE_LOG).filter(
        col("batch").isin([batch.name for batch in batches])
    )


def apply_changes_once(
    spark: SparkSession,
    source: Location,
    target: Location,
    config: MigrationConfig = DEFAULT_CONFIG,
    reversible: bool = False,
) -> DataFrame:
    """Finalize a live target in five batches, writing only changed rows, and return change counts per id.

    'replace' upserts the source's categories. 'append' inserts each node's latest deadline as an attribute, even if
    that creates a duplicate. 'cut' truncates all deadlines to dates. 'purge' deletes the attributes that were converted
    to taxonomies. 'remap' replaces the term ids in links with taxonomy ids. No-op updates do not count as changes.
    ``final_rows`` is the id's row count in the batch's table after all batches have run.
    """
    site = Site(spark, source, config)
    editor = open_editor(spark, target)

    def upsert_categories(editor: TableEditor) -> dict[Table, DataFrame]:
        return {
            TERMS: upserts(
                editor.read(TERMS),
                checkpoint(editor.fit(TERMS, build_categories(site))),
                TERMS.key,
            )
        }

    def append_deadlines(editor: TableEditor) -> dict[Table, DataFrame]:
        deadlines = (
            latest_fields(site, DEADLINE_FIELD)
            .filter(isnotnull(DEADLINE_FIELD))
            .select("nid", lit(DEADLINE_FIELD), DEADLINE_FIELD)
        )
        return {
            POSTMETA: inserts(editor.fit(POSTMETA, deadlines.toDF(*POSTMETA.columns)))
        }

    def truncate_deadlines(editor: TableEditor) -> dict[Table, DataFrame]:
        deadlines = editor.read(POSTMETA).filter(col("meta_key") == DEADLINE_FIELD)
        return {
            POSTMETA: updates(
                deadlines, {"meta_value": truncate_date_text("meta_value")}
            )
        }

    def purge_labels(editor: TableEditor) -> dict[Table, DataFrame]:
        return {
            POSTMETA: deletes(
                editor.read(POSTMETA).filter(
                    col("meta_key").isin(*STAGED_META_KEYS.values())
                )
            )
        }

    def remap_links(editor: TableEditor) -> dict[Table, DataFrame]:
        return {
            RELATIONSHIPS: build_link_id_updates(
                editor.read(RELATIONSHIPS), site[EXISTING_TERMS]
            )
        }

    steps = (
        upsert_categories,
        append_deadlines,
        truncate_deadlines,
        purge_labels,
        remap_links,
    )
    batches = list(map(Batch, ("replace", "append", "cut", "purge", "remap"), steps))
    change_log = apply_batches(spark, editor, batches, reversible)
    final_ids = union_batches(
        editor.read(table).selectExpr(
            f"'{table.name}' AS target_table", f"{table.key[0]} AS id"
        )
        for table in (TERMS, POSTMETA, RELATIONSHIPS)
    )
    log_with_counts = change_log.join(
        final_ids.groupBy("target_table", "id").count(), ["target_table", "id"], "left"
    )
    return log_with_counts.selectExpr(
        "batch", "id", *ACTION_COUNTS, "coalesce(count, 0) AS final_rows"
    )


def apply_change_files(
    spark: SparkSession, feed: str, target: Location, reversible: bool = False
) -> DataFrame:
    """Apply the completed batches in a feed folder in name order and return their change log.

    A batch is a folder ``<feed>/<name>`` and is complete once it has a ``_SUCCESS`` marker. It contains one
    ``<table>.parquet`` per changed target table, with that table's columns and an ``action`` column, as expected by
    ``build_requested_changes``.
    """

    def read_changes(folder: str, editor: TableEditor) -> dict[Table, DataFrame]:
        paths = {table: f"{folder}/{table.name}.parquet" for table in TARGET_TABLES}
        requests = {
            table: spark.read.parquet(path)
            for table, path in paths.items()
            if fs.exists(path)
        }
        return {
            table: build_requested_changes(editor, table, df)
            for table, df in requests.items()
        }

    fs = FileSystem(spark, str(feed))
    names = sorted(
        name for name in fs.children(str(feed)) if fs.exists(f"{feed}/{name}/_SUCCESS")
    )
    batches = [Batch(name, partial(read_changes, f"{feed}/{name}")) for name in names]
    return apply_batches(spark, target, batches, reversible)


def build_requested_changes(
    editor: TableEditor, table: Table, requests: DataFrame
) -> DataFrame:
    """Convert change requests into table changes according to their ``action``.

    'append' inserts the row as is, 'replace' upserts it by key, and 'delete' removes all rows with its key. Rows in a
    batch are unordered, so each key may be replaced or deleted only once.
    """
    key = list(table.key)
    existing = editor.read_or_empty(table)
    action = col("action")
    counts_by_action = dict(
        requests.groupBy(when(action.isin(*FILE_ACTIONS), action)).count().collect()
    )
    if None in counts_by_action:
        raise ValueError(
            f"the actions on {table.name} must be among {', '.join(FILE_ACTIONS)}"
        )
    require_unique({table.name: requests.filter(action != "append").select(*key)})
    to_append, to_replace, to_delete = (
        requests.filter(action == name) for name in FILE_ACTIONS
    )
    changes = [inserts(editor.fit(table, to_append))]
    if "replace" in counts_by_action:
        changes.append(upserts(existing, editor.fit(table, to_replace), key))
    if "delete" in counts_by_action:
        delete_keys = to_delete.selectExpr(*table.narrowed(*key).casts).toDF(
            *[f"_gone_{name}" for name in key]
        )
        join_condition = [col(name).eqNullSafe(col(f"_gone_{name}")) for name in key]
        changes.append(deletes(existing.join(delete_keys, join_condition, "left_semi")))
    return union_batches(changes)


def _build_change_log_rows(changes: Changes) -> DataFrame:
    table = changes.table
    by_id = changes.rows.groupBy(
        expr(f"coalesce(old, new).`{table.key[0]}`").alias("id")
    )
    counts = by_id.agg(
        *[
            expr(count_expr).alias(action)
            for action, count_expr in ACTION_COUNTS.items()
        ]
    )
    return counts.withColumn("target_table", lit(table.name))
