"""Database-specific SQL generation. Column names passed to the statement builders must already be quoted."""

import uuid
from collections.abc import Mapping, Sequence

from rehome.sources.connections import ColumnMetadata, Connection


class Dialect:
    """Base dialect that generates standard SQL."""

    # Text types whose size is measured in UTF-8 bytes or UTF-16 code units rather than code points.
    sized_in_bytes: Mapping[str, int] = {}
    sized_in_utf16: Sequence[str] = ()

    def quoted(self, name: str) -> str:
        return '"{}"'.format(name.replace('"', '""'))

    def same_text(self, left: str, right: str) -> str:
        """Build a predicate for exact code point equality, regardless of the collation's case and padding rules."""
        return f"({left} = {right} AND CHAR_LENGTH({left}) = CHAR_LENGTH({right}))"

    def update_from(
        self, table: str, staging: str, assignments: Mapping[str, str], condition: str
    ) -> str:
        """Build an UPDATE that sets columns from the single staging row matching the condition."""
        from_clause = f"FROM {staging} WHERE {condition}"
        set_clause = ", ".join(
            f"{column} = (SELECT {value} {from_clause})"
            for column, value in assignments.items()
        )
        return f"UPDATE {table} SET {set_clause} WHERE EXISTS (SELECT 1 {from_clause})"

    def create_like(
        self, connection: Connection, table: str, template: str
    ) -> list[str]:
        """Build the DDL for an empty table with the template's columns, defaults, primary key and indexes."""
        return [f"CREATE TABLE {table} (LIKE {template} INCLUDING ALL)"]

    def rename(self, renames: Sequence[tuple[str, str]]) -> list[str]:
        """Build statements that rename tables in order. They are atomic when run in a single transaction."""
        return [f"ALTER TABLE {old} RENAME TO {new}" for old, new in renames]


class MySql(Dialect):
    sized_in_bytes = {"TINYTEXT": 2**8 - 1, "TEXT": 2**16 - 1, "MEDIUMTEXT": 2**24 - 1}

    def quoted(self, name: str) -> str:
        return "`{}`".format(name.replace("`", "``"))

    def same_text(self, left: str, right: str) -> str:
        return " = ".join(
            f"CAST(CONVERT({operand} USING utf8mb4) AS BINARY)"
            for operand in (left, right)
        )

    def update_from(
        self, table: str, staging: str, assignments: Mapping[str, str], condition: str
    ) -> str:
        set_clause = ", ".join(
            f"{table}.{column} = {value}" for column, value in assignments.items()
        )
        return f"UPDATE {table} JOIN {staging} ON {condition} SET {set_clause}"

    def create_like(
        self, connection: Connection, table: str, template: str
    ) -> list[str]:
        return [f"CREATE TABLE {table} LIKE {template}"]

    def rename(self, renames: Sequence[tuple[str, str]]) -> list[str]:
        """Build one atomic statement for all renames, since a rename implicitly commits in MySQL."""
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)]


class Derby(Dialect):
    sized_in_utf16 = ("CHAR", "VARCHAR", "LONG VARCHAR", "CLOB")

    def same_text(self, left: str, right: str) -> str:
        """Compare with LENGTH and LOCATE, since Derby's large text types do not support ``=``."""
        return f"(LENGTH({left}) = LENGTH({right}) AND (LENGTH({left}) = 0 OR LOCATE({left}, {right}) = 1))"

    def create_like(
        self, connection: Connection, table: str, template: str
    ) -> list[str]:
        columns = connection.columns(template)
        key = connection.primary_key(template)

        def format_columns(names: Sequence[str]) -> str:
            return ", ".join(self.quoted(columns[name].column_name) for name in names)

        clauses = [
            *map(self._definition, columns.values()),
            *([f"PRIMARY KEY ({format_columns(key)})"] if key else []),
        ]
        index_statements = [
            f"CREATE {'UNIQUE' if unique else ''} INDEX rehome_{uuid.uuid4().hex} ON {table} ({format_columns(names)})"
            for names, unique in connection.indexes(template)
            if names != key
        ]
        return [f"CREATE TABLE {table} ({', '.join(clauses)})", *index_statements]

    def rename(self, renames: Sequence[tuple[str, str]]) -> list[str]:
        return [f"RENAME TABLE {old} TO {new}" for old, new in renames]

    def _definition(self, column: ColumnMetadata) -> str:
        parts = [self.quoted(column.column_name), column.type_name]
        if column.type_name in ("CHAR", "VARCHAR", "CLOB", "BLOB"):
            parts.append(f"({column.column_size})")
        elif column.type_name in ("DECIMAL", "NUMERIC"):
            parts.append(f"({column.column_size}, {column.decimal_digits})")
        if column.is_autoincrement == "YES":
            parts.append("GENERATED BY DEFAULT AS IDENTITY")
        elif column.column_def is not None:
            parts.append(f"DEFAULT {column.column_def}")
        return " ".join([*parts, "NOT NULL"] if column.is_nullable == "NO" else parts)


def get_dialect(url: str) -> Dialect:
    """Return the SQL dialect for a JDBC URL."""
    return {"mysql": MySql, "mariadb": MySql, "derby": Derby}.get(
        url.split(":")[1], Dialect
    )()
