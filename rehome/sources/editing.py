"""Read-modify-write operations on target tables in a directory, catalog or database."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from rehome.operators.changes import (
    Changes,
    has_only_integer_keys,
    deletes,
    differences,
    inserts,
    record,
    updates,
    upserts,
)
from rehome.operators.mutations import delete_where, update_where, upsert_replace
from rehome.operators.reshape import coerce_to_stored_schema, coerce_value
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table
from rehome.sources.base import Sink, Store


class TableEditor(Sink):
    """A store wrapper that writes only changed data.

    Tables are read with their full stored schema so that edits preserve undeclared columns, and new values are
    coerced to the stored column types. A DataFrame read before a change must not be reused after it.

    A database receives only the changed rows, and a catalog rewrites only the affected partitions. A folder store
    writes a new table version, which for a single-table edit requires neither a change set nor the journal.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark)
        self._store = store
        self._snapshots: dict[str, DataFrame] = {}

    def exists(self, table: Table) -> bool:
        return self._store.exists(table)

    def describe(self, table: Table) -> Table:
        return self._store.describe(table)

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._snapshots:
            self._snapshots[table.name] = self._store.read_repeatedly(
                self.describe(table)
            )
        return self._snapshots[table.name]

    def read_among(self, table: Table, key: str, ids: DataFrame) -> DataFrame:
        return checkpoint(self._store.read_among(self.describe(table), key, ids))

    def fit(self, table: Table, rows: DataFrame) -> DataFrame:
        """Coerce new rows from the declared schema to the stored schema that ``read`` returns."""
        return coerce_to_stored_schema(
            rows.selectExpr(*table.casts), self.describe(table)
        )

    def has_applied(self, name: str) -> bool:
        """Return whether the named batch has been applied, in this session or any other."""
        return self._store.has_applied(name)

    def record(self, table: Table, changes_df: DataFrame) -> Changes:
        """Coerce and materialize change rows from ``rehome.operators.changes`` without applying them."""
        target = self.describe(table)
        values = {
            name: coerce_value(col("new")[name], target, name)
            for name in target.columns
        }
        values |= {
            name: coalesce(values[name], col("old")[name]) for name in target.generated
        }
        coerced_row = struct(*[value.alias(name) for name, value in values.items()])
        return record(
            target, changes_df.withColumn("new", when(isnotnull("new"), coerced_row))
        )

    def apply(self, *batch: Changes, name: str | None = None) -> None:
        """Apply the changes atomically. A batch with a ``name`` is applied only once, even if redelivered."""
        pending = [
            changes
            for changes in batch
            if changes.inserted or changes.displaced or not self.exists(changes.table)
        ]
        should_apply = bool(pending) if name is None else not self.has_applied(name)
        if should_apply:
            self._store.apply(pending, name)
        for changes in pending:
            self._snapshots.pop(changes.table.name, None)

    def differences(
        self, table: Table, rows: DataFrame, existing_df: DataFrame | None = None
    ) -> Changes:
        """Compute the changes that replace the whole table, or only the subset ``existing_df``, with ``rows``."""
        target = self.describe(table)
        new_df = coerce_to_stored_schema(rows, target)
        diff_columns = [name for name in target.columns if name in rows.columns]
        if not self.exists(table):
            return record(target, inserts(new_df))
        existing_df = self.read(table) if existing_df is None else existing_df
        new_df = (
            new_df
            if has_only_integer_keys(existing_df, table.key)
            else checkpoint(new_df)
        )
        return record(target, differences(existing_df, new_df, table.key, diff_columns))

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._edit(table, rows, lambda: self.differences(table, rows))

    def replace_tables(self, contents: Mapping[Table, DataFrame]) -> None:
        """Replace the contents of all the given tables atomically."""
        self.apply(
            *run_concurrently(
                self.spark,
                lambda table: self.differences(table, contents[table]),
                contents,
            )
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        target, coerced_df = self._store.prepare(table, rows)
        if self._store.keeps_versions:
            self._store.append(target, coerced_df)
        else:
            self.apply(record(target, inserts(coerced_df)))
        self._snapshots.pop(table.name, None)

    def upsert(self, table: Table, batch_df: DataFrame) -> None:
        """Upsert rows, replacing any with the same key. The batch must match the stored schema and have unique keys."""
        existing_df = self.read(table)
        merged_df = upsert_replace(existing_df, batch_df, table.key)
        self._edit(
            table,
            merged_df,
            lambda: self.record(table, upserts(existing_df, batch_df, table.key)),
        )

    def update(
        self,
        table: Table,
        assignments: Mapping[str, Column],
        where: Column | None = None,
    ) -> None:
        """Update columns in the rows matching ``where``, or in all rows if it is omitted."""
        existing_df = self.read(table)
        changes_df = updates(
            existing_df if where is None else existing_df.filter(where), assignments
        )
        self._edit(
            table,
            update_where(existing_df, assignments, where),
            lambda: self.record(table, changes_df),
        )

    def delete(self, table: Table, where: Column) -> None:
        """Delete the rows matching ``where``."""
        df = self.read(table)
        self._edit(
            table,
            delete_where(df, where),
            lambda: self.record(table, deletes(df.filter(where))),
        )

    def _edit(
        self, table: Table, result_df: DataFrame, compute_changes: Callable[[], Changes]
    ) -> None:
        if self._store.keeps_versions:
            self._store.replace(*self._store.prepare(table, result_df))
            self._snapshots.pop(table.name, None)
        else:
            self.apply(compute_changes())
