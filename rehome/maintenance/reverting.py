"""Revert a single batch of changes. Unlike restoring a backup, this preserves later changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rehome.maintenance.batches import CHANGE_LOG, logged
from rehome.operators.changes import inserts
from rehome.operators.reshape import union_batches
from rehome.operators.undo import RevertPlan, undo_log_table, plan_revert
from rehome.runtime import run_concurrently
from rehome.schema import Table, columns
from rehome.sources.editing import TableEditor
from rehome.sources.locations import Location, open_editor
from rehome.sources.tables import TARGET_TABLES

REVERT_LOG = Table(
    "revert_log",
    columns(
        batch="string",
        target_table="string",
        id="bigint",
        outcome="string",
        restored="bigint",
        removed="bigint",
    ),
    split_by="id",
)


class RevertConflictError(RuntimeError):
    """Rows written by a batch have since been modified, so a full revert would overwrite those changes."""


def revert_batch(
    spark: SparkSession, target: Location, batch: str, skip_edited: bool = False
) -> DataFrame:
    """Atomically revert a reversible batch, writing only the rows it changed, and return the outcome per id.

    ``outcome`` is 'reverted', with ``restored`` and ``removed`` row counts, or 'edited_since' if the id's rows
    were modified after the batch. Any such conflict raises ``RevertConflictError`` before anything is written,
    unless ``skip_edited`` is set, in which case the conflicting ids are skipped.

    Batches can be reverted in any order. Reverting is idempotent: repeated calls return the original report. A deleted
    row that is reinserted into a database gets a new value in any auto-increment column outside its key.
    """
    editor = open_editor(spark, target)
    batch = str(batch)
    if not editor.has_applied(batch):
        raise ValueError(f"the target has had no batch named {batch}")
    if not editor.has_applied(_revert_batch_name(batch)):
        _apply_revert(editor, batch, skip_edited)
    return editor.read_or_empty(REVERT_LOG).filter(col("batch") == batch)


def _revert_batch_name(batch: str) -> str:
    return f"revert {batch}"


def _apply_revert(editor: TableEditor, batch: str, skip_edited: bool) -> None:
    log_entries = editor.read_or_empty(CHANGE_LOG).filter(col("batch") == batch)
    changed_table_names = {
        row[0] for row in log_entries.select("target_table").distinct().collect()
    }
    tables = [table for table in TARGET_TABLES if table.name in changed_table_names]
    if len(tables) < len(changed_table_names):
        raise ValueError(f"the batch {batch} changed tables that are not the site's")
    if not tables:
        return
    plans = dict(
        run_concurrently(
            editor.spark,
            lambda table: (table, _plan_table_revert(editor, table, batch)),
            tables,
        )
    )
    outcomes = union_batches(
        plan.outcomes.withColumns(
            {"batch": lit(batch), "target_table": lit(table.name)}
        )
        for table, plan in plans.items()
    )
    if not skip_edited and (conflict := outcomes.filter("NOT is_intact").first()):
        raise RevertConflictError(
            f"id {conflict.id} of {conflict.target_table} has been edited since the batch {batch}"
        )

    report = outcomes.selectExpr(
        "*",
        "if(is_intact, 'reverted', 'edited_since') AS outcome",
        "if(is_intact, displaced, 0) AS restored",
        "if(is_intact, written, 0) AS removed",
    )
    changes = run_concurrently(
        editor.spark,
        lambda table: editor.differences(table, plans[table].wanted, plans[table].held),
        tables,
    )
    log_inserts = editor.record(REVERT_LOG, inserts(editor.fit(REVERT_LOG, report)))
    editor.apply(
        *changes,
        logged(editor, _revert_batch_name(batch), changes),
        log_inserts,
        name=_revert_batch_name(batch),
    )


def _plan_table_revert(editor: TableEditor, table: Table, batch: str) -> RevertPlan:
    stored_table = editor.describe(table)
    undo_entries = editor.read_or_empty(undo_log_table(stored_table)).filter(
        col("undo_batch") == batch
    )
    if undo_entries.isEmpty():
        raise ValueError(f"the batch {batch} was not applied as a reversible one")
    return plan_revert(stored_table, editor.read(table), undo_entries)
