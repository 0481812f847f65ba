"""Test helpers for creating each kind of target store and interrupting jobs mid-run."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from rehome.schema import Table
from rehome.sources.base import Sink, Store, empty_dataframe
from rehome.sources.catalog import CatalogStore, create_scratch_catalog
from rehome.sources.connections import Connection
from rehome.sources.database import DatabaseStore, embedded_database
from rehome.sources.folders import FolderStore

STORE_KINDS = ("folder", "catalog", "database")


@dataclass(frozen=True)
class Scenario:
    """A test case that receives a fresh target store of the given kind and a scratch directory."""

    check: Callable[[Store, Path], None]
    kind: str

    def __str__(self) -> str:
        return f"{self.check.__name__}-{self.kind}"

    def run(self, spark: SparkSession, folder: Path) -> None:
        if self.kind == "database":
            with embedded_database(spark) as database:
                self.check(DatabaseStore(spark, database.url, connections=2), folder)
        elif self.kind == "catalog":
            self.check(create_scratch_catalog(spark), folder)
        else:
            self.check(FolderStore(spark, folder / "target"), folder)


class Scenarios(list):
    def on(self, *kinds: str) -> Callable:
        return lambda check: self.extend(
            Scenario(check, kind) for kind in kinds or STORE_KINDS
        )


def get_store_location(store: Store) -> str:
    """Return the location string that another session can use to open the store."""
    if isinstance(store, CatalogStore):
        return f"catalog:{store.database}"
    return store.url if isinstance(store, DatabaseStore) else store.root


def create_literal_df(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    if not rows:
        return empty_dataframe(spark, table)
    row_structs = [
        struct(*map(lit, row)).cast(f"struct<{table.schema}>") for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*row_structs)))


def overwrite_table(store: Sink, table: Table, rows: Sequence[Sequence]) -> None:
    store.replace(table, create_literal_df(store.spark, table, rows))


def execute(database: DatabaseStore, *statements: str) -> None:
    with closing(Connection(database.spark, database.url, {})) as connection:
        for statement in statements:
            connection.execute(statement)


def create_tables(database: DatabaseStore, definitions: Iterable[str]) -> None:
    execute(database, *[f"CREATE TABLE {definition}" for definition in definitions])


@contextmanager
def stopping(
    store: Sink, method: str, when: Callable = lambda *_: True, after: bool = False
) -> Iterator[None]:
    """Inject an ``InterruptedError`` before (or ``after``) a matching store call and assert the block raises it."""
    original_method = getattr(store, method)

    def inject_failure(*args: object) -> object:
        should_interrupt = when(*args)
        result = original_method(*args) if after or not should_interrupt else None
        if should_interrupt:
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, method, inject_failure)
        yield
