"""Driver-side JDBC connection for metadata and transactions, which Spark's JDBC data source does not expose.

Table data is never transferred over this connection.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ColumnMetadata(NamedTuple):
    """Column metadata from the database catalog. Field names follow JDBC, and all values are read as strings."""

    column_name: str
    data_type: str
    type_name: str
    column_size: str | None
    decimal_digits: str | None
    column_def: str | None
    is_nullable: str
    is_autoincrement: str


class Connection:
    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(options))
        self._connection = java.sql.DriverManager.getConnection(url, properties)
        self._catalog = self._connection.getMetaData()

    def close(self) -> None:
        self._connection.close()

    def execute(self, statement: str, *parameters: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.prepareStatement(statement)) as prepared:
            for index, value in enumerate(parameters, 1):
                prepared.setString(index, value)
            return prepared.executeLargeUpdate()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a transaction, committing on success and rolling back on failure."""
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)

    def columns(self, table: str) -> dict[str, ColumnMetadata]:
        """Return column metadata in table order, keyed by lowercase column name."""
        rows = self._listed(
            self._catalog.getColumns(*self._address(table), None),
            table,
            ColumnMetadata._fields,
        )
        return {row[0].lower(): ColumnMetadata(*row) for row in rows}

    def primary_key(self, table: str) -> list[str]:
        """Return the lowercase primary key column names, or an empty list if there is no primary key."""
        rows = self._listed(
            self._catalog.getPrimaryKeys(*self._address(table)),
            table,
            ["key_seq", "column_name"],
        )
        return [name.lower() for _, name in sorted(rows, key=lambda row: int(row[0]))]

    def indexes(self, table: str) -> list[tuple[list[str], bool]]:
        """Return the lowercase column names and uniqueness flag of each index on the table."""
        columns_by_index = defaultdict(list)
        fields = ["index_name", "non_unique", "column_name"]
        result_set = self._catalog.getIndexInfo(*self._address(table), False, True)
        for index_name, non_unique, column_name in self._listed(
            result_set, table, fields
        ):
            if column_name is not None:
                columns_by_index[
                    index_name, non_unique.lower() in ("0", "f", "false")
                ].append(column_name.lower())
        return [
            (column_names, is_unique)
            for (_, is_unique), column_names in columns_by_index.items()
        ]

    def _address(self, table: str) -> tuple[str | None, str | None, str]:
        table_name = (
            table.upper() if self._catalog.storesUpperCaseIdentifiers() else table
        )
        return self._connection.getCatalog(), self._connection.getSchema(), table_name

    def _listed(
        self, result_set: JavaObject, table: str, fields: Sequence[str]
    ) -> Iterator[list[str | None]]:
        # JDBC treats underscores in table names as wildcards, so filter on the exact name.
        table_name = self._address(table)[2]
        with closing(result_set):
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table_name:
                    yield [result_set.getString(field.upper()) for field in fields]
