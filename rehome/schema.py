"""Table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        columns: Ordered mapping of column name to SQL type.
        key: Columns that uniquely identify a row; empty if duplicates are allowed.
        defaults: Default values used to fill missing values in required columns.
        max_lengths: Maximum length of each string column, in code points.
        max_bytes: Maximum length of each string column, in UTF-8 bytes.
        max_utf16_units: Maximum length of each string column, in UTF-16 code units.
        ranges: Minimum and maximum value of each numeric column.
        split_by: Integer or string column used to partition database reads across tasks.
        partition_by: Columns used for directory partitioning in a file store.
        required: NOT NULL columns of the stored table.
        generated: Auto-increment columns populated by the database.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    max_utf16_units: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple] = field(default_factory=dict)
    split_by: str | None = None
    partition_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    generated: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select the columns in order and cast them to their declared types."""
        return [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        ]

    @property
    def text_columns(self) -> list[str]:
        """The names of the string columns."""
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]

    @property
    def limited_columns(self) -> list[str]:
        """The names of the columns with a length or range constraint."""
        limits = (self.max_lengths, self.max_bytes, self.max_utf16_units, self.ranges)
        return [name for name in self.columns if any(name in limit for limit in limits)]

    def as_stored(self, schema: StructType, **constraints: object) -> "Table":
        """Return a copy with the stored schema's columns, replacing declared defaults and limits with ``constraints``."""
        stored_types = {
            column.name.lower(): column.dataType.simpleString() for column in schema
        }
        types = {
            name: self.columns.get(name, data_type)
            for name, data_type in stored_types.items()
        }
        empty_constraints = {
            attr: {}
            for attr in (
                "defaults",
                "max_lengths",
                "max_bytes",
                "max_utf16_units",
                "ranges",
            )
        }
        return replace(self, **{"columns": types, **empty_constraints, **constraints})

    def narrowed(self, *names: str) -> "Table":
        """Return a projection of the table for reading only the given columns."""
        return Table(self.name, {name: self.columns[name] for name in names})


def columns(**types: str) -> dict[str, str]:
    """Build a mapping of column name to SQL type from keyword arguments."""
    return types
