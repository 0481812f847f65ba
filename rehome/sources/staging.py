"""Build a staging table from a database table's changes and generate the SQL that applies them."""

import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from rehome.operators.changes import Changes
from rehome.runtime import checkpoint_measured
from rehome.schema import Table
from rehome.sources.connections import ColumnMetadata
from rehome.sources.dialects import Dialect

# Action codes for staged rows, in execution order. INSERT_UNNUMBERED inserts a row with a database-generated ID.
DELETE, UPDATE, INSERT, INSERT_UNNUMBERED = range(4)


class StagingTable:
    """A staging table with one row per change, split into ``parts`` partitions that are written in parallel.

    Target rows are matched on the primary key, or on all columns if there is none. Updates carry only the columns
    assigned by at least one update, and identical updates or deletes are deduplicated.
    """

    def __init__(self, changes: Changes, primary_key: Sequence[str], parts: int):
        self.changes = changes
        self.parts = parts
        types = changes.table.columns
        match_columns = (primary_key or types) if changes.displaced else ()
        self._old = {name: f"old_{i}" for i, name in enumerate(match_columns)}
        self._new = {
            name: f"new_{i}"
            for i, name in enumerate(types if changes.inserted else changes.assigned)
        }
        self._generated = [name for name in changes.table.generated if name in types]
        value_columns = {
            alias: types[name]
            for aliases in (self._old, self._new)
            for name, alias in aliases.items()
        }
        self.table = Table(
            f"rehome_stage_{uuid.uuid4().hex[:16]}",
            {"mark": "int", "action": "int", **value_columns},
        )
        self._rows, self._measured = checkpoint_measured(
            self._staged_rows().withColumn(
                "part", (monotonically_increasing_id() % parts).cast("int")
            ),
            unnumbered=f"count_if(action = {INSERT_UNNUMBERED})",
            **{
                alias: f"any(action < {INSERT} AND {alias} IS NULL)"
                for alias in self._old.values()
            },
        )

    def rows(self, parts: Sequence[int]) -> DataFrame:
        """Return the given partitions, one per task, each with an extra marker row holding its ID in ``mark``.

        Each task writes in one transaction, so a partition is committed if and only if its marker is. Markers are
        unique, so a task that is retried after committing writes nothing.
        """
        markers_df = self._rows.sparkSession.range(self.parts).selectExpr(
            "int(id) AS part", "int(id) AS mark"
        )
        df = self._rows.unionByName(markers_df, allowMissingColumns=True).filter(
            col("part").isin(list(parts))
        )
        return df.repartitionById(self.parts, "part")

    def index(self, dialect: Dialect) -> Iterator[str]:
        """Yield a CREATE INDEX on up to four integer match columns, if any, to speed up staging row lookups."""
        types = self.table.columns
        if int_columns := [
            dialect.quoted(alias)
            for alias in self._old.values()
            if types[alias].endswith("int")
        ]:
            yield f"CREATE INDEX {self.table.name}_old ON {self.table.name} ({', '.join(int_columns[:4])})"

    def statements(
        self, dialect: Dialect, columns: Mapping[str, ColumnMetadata]
    ) -> Iterator[tuple[str, int]]:
        """Yield the DML statements that apply the changes, each with its expected affected row count."""
        changes = self.changes
        target = self.changes.table.name
        staging = self.table.name
        target_columns = {
            name: dialect.quoted(metadata.column_name)
            for name, metadata in columns.items()
        }
        staging_columns = {
            name: f"{staging}.{dialect.quoted(name)}" for name in self.table.columns
        }

        def match_column(name: str) -> str:
            left = f"{target}.{target_columns[name]}"
            right = staging_columns[self._old[name]]
            equal = (
                dialect.same_text(left, right)
                if name in changes.table.text_columns
                else f"{left} = {right}"
            )
            return (
                f"({equal} OR {left} IS NULL AND {right} IS NULL)"
                if self._measured[self._old[name]]
                else equal
            )

        def match_row(action: int) -> str:
            return " AND ".join(
                [
                    f"{staging_columns['action']} = {action}",
                    *map(match_column, self._old),
                ]
            )

        if changes.deleted:
            yield f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {match_row(DELETE)})", changes.deleted
        if changes.updated:
            assignments = {
                target_columns[name]: staging_columns[self._new[name]]
                for name in changes.assigned
            }
            yield dialect.update_from(
                target, staging, assignments, match_row(UPDATE)
            ), changes.updated
        generated_id_count = self._measured["unnumbered"]
        for action, count in (
            (INSERT, changes.inserted - generated_id_count),
            (INSERT_UNNUMBERED, generated_id_count),
        ):
            if count:
                names = [
                    name
                    for name in self._new
                    if action == INSERT or name not in self._generated
                ]
                select_list = ", ".join(
                    staging_columns[self._new[name]] for name in names
                )
                select_sql = f"SELECT {select_list} FROM {staging} WHERE {staging_columns['action']} = {action}"
                yield f"INSERT INTO {target} ({', '.join(map(target_columns.get, names))}) {select_sql}", count

    def _staged_rows(self) -> DataFrame:
        needs_generated_id = " OR ".join(
            ["false", *[f"new.`{name}` IS NULL" for name in self._generated]]
        )
        df = self.changes.rows.selectExpr(
            f"""CASE WHEN new IS NULL THEN {DELETE} WHEN old IS NOT NULL THEN {UPDATE}
                     WHEN {needs_generated_id} THEN {INSERT_UNNUMBERED} ELSE {INSERT} END AS action""",
            *[f"old.`{name}` AS {alias}" for name, alias in self._old.items()],
            *[
                f"if(old IS NULL OR {name in self.changes.assigned}, new.`{name}`, NULL) AS {alias}"
                for name, alias in self._new.items()
            ],
        )
        return df.filter(f"action >= {INSERT}").union(
            df.filter(f"action < {INSERT}").distinct()
        )
