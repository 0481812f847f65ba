"""Base interfaces for table sources, sinks and stores."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rehome.operators.changes import Changes
from rehome.operators.membership import filter_by_keys, id_spans
from rehome.operators.reshape import coerce_to_stored_schema
from rehome.runtime import run_concurrently
from rehome.schema import Table


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def default_for_type(data_type: str) -> str:
    """Return the fallback value for a required column with no default, as a string castable to its type."""
    return (
        ""
        if data_type in ("string", "binary")
        else "1970-01-01" if data_type.startswith(("date", "timestamp")) else "0"
    )


def build_spans_predicate(column: str, spans: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that matches values in any of the inclusive integer ranges."""
    return " OR ".join(f"{column} BETWEEN {low} AND {high}" for low, high in spans)


class Source(ABC):
    """A readable namespace of tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema."""

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    def read_among(self, table: Table, key: str, ids_df: DataFrame) -> DataFrame:
        """Read rows whose integer ``key`` is in ``ids_df``, using range predicates to limit the scan."""
        spans = id_spans(ids_df, key)
        return (
            filter_by_keys(self._read_spans(table, key, spans), key, ids_df)
            if spans
            else empty_dataframe(self.spark, table)
        )

    def describe(self, table: Table) -> Table:
        """Return the stored table's columns, limits and defaults, or the declared definition if it does not exist."""
        return table

    def stored_bytes(self, table: Table) -> int | None:
        """Return the table's storage size in bytes, or None if it is not available without a scan."""
        return None

    def _read_spans(
        self, table: Table, key: str, spans: Sequence[tuple[int, int]]
    ) -> DataFrame:
        return self.read(table).filter(build_spans_predicate(f"`{key}`", spans))


class Sink(Source):
    """A readable and writable namespace of tables. Writes always resolve columns by name."""

    @abstractmethod
    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if needed."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table, creating it if needed."""

    def prepare(self, table: Table, rows: DataFrame) -> tuple[Table, DataFrame]:
        """Return the stored definition and ``rows`` coerced to it, omitting generated columns absent from ``rows``."""
        stored_table = self.describe(table)
        if omitted_columns := set(stored_table.generated) - set(rows.columns):
            write_columns = {
                name: data_type
                for name, data_type in stored_table.columns.items()
                if name not in omitted_columns
            }
            stored_table = replace(stored_table, columns=write_columns)
        return stored_table, coerce_to_stored_schema(rows, stored_table)

    def load(self, table: Table, staged_df: DataFrame) -> None:
        """Like ``replace``, for data already staged in files. The store may take ownership of checkpoint files."""
        self.replace(table, staged_df)

    def truncate(self, table: Table) -> None:
        """Truncate the table, creating it if needed."""
        stored_table = self.describe(table)
        self.replace(stored_table, empty_dataframe(self.spark, stored_table))

    def reset_tables(self, tables: Iterable[Table]) -> None:
        """Truncate the tables concurrently, preserving their schemas."""
        run_concurrently(self.spark, self.truncate, tables)

    def replace_tables(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite the tables concurrently. The writes are independent and do not share a transaction."""
        run_concurrently(
            self.spark,
            lambda table: self.replace(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else empty_dataframe(self.spark, table)
        )

    def read_or_create(
        self, table: Table, build_initial_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table, first creating it from ``build_initial_df`` if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else self.save(table, build_initial_df())
        )


class TableSwap(NamedTuple):
    """A ``live`` table, its ``incoming`` replacement, and the ``outgoing`` table that retains the old data."""

    live: Table
    incoming: Table
    outgoing: Table


class Store(Sink):
    """A directory, catalog or database that also supports row-level changes and table swaps.

    Concurrent writers are not supported.
    """

    # Whether overwrites are atomic and leave the previous version readable.
    keeps_versions = False

    @abstractmethod
    def apply(self, batch: Sequence[Changes], name: str | None = None) -> None:
        """Apply the batch atomically, without truncating any table, and record its ``name`` in the store."""

    @abstractmethod
    def has_applied(self, name: str) -> bool:
        """Return whether the named batch has been applied."""

    @abstractmethod
    def create_like(self, table: Table, template: Table) -> None:
        """Create a new, empty table with the same structure as the existing ``template`` table."""

    @abstractmethod
    def switch(self, swaps: Sequence[TableSwap]) -> None:
        """Swap all tables atomically, without copying data. The outgoing names must not be in use."""

    def finish_stopped(self) -> None:
        """Complete any batch or table swap left partially applied by an interrupted job."""

    def read_repeatedly(self, table: Table) -> DataFrame:
        """Like ``read``, for jobs that scan the table multiple times."""
        return self.read(table)
