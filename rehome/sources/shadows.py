"""Shadow tables stored alongside a store's main tables."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rehome.operators.changes import Changes
from rehome.schema import Table
from rehome.sources.base import Store, TableSwap


class ShadowStore(Store):
    """A wrapper that exposes a store's ``<name>__<label>`` tables under their unsuffixed names.

    Shadow tables persist with the store and any job can modify them like regular tables. Batch names are suffixed too.
    """

    def __init__(self, store: Store, label: str):
        if not re.fullmatch("[a-z0-9_]{1,32}", label):
            raise ValueError(
                f"{label!r} must be at most 32 lower-case letters, digits and underscores"
            )
        super().__init__(store.spark)
        self._store = store
        self._label = label
        self.keeps_versions = store.keeps_versions

    def stored(self, table: Table) -> Table:
        """Return the table definition with its physical name in the underlying store."""
        return replace(table, name=f"{table.name}__{self._label}")

    def exists(self, table: Table) -> bool:
        return self._store.exists(self.stored(table))

    def describe(self, table: Table) -> Table:
        return replace(self._store.describe(self.stored(table)), name=table.name)

    def read(self, table: Table) -> DataFrame:
        return self._store.read(self.stored(table))

    def read_repeatedly(self, table: Table) -> DataFrame:
        return self._store.read_repeatedly(self.stored(table))

    def read_among(self, table: Table, key: str, ids: DataFrame) -> DataFrame:
        return self._store.read_among(self.stored(table), key, ids)

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._store.replace(self.stored(table), rows)

    def load(self, table: Table, df: DataFrame) -> None:
        self._store.load(self.stored(table), df)

    def append(self, table: Table, rows: DataFrame) -> None:
        self._store.append(self.stored(table), rows)

    def truncate(self, table: Table) -> None:
        self._store.truncate(self.stored(table))

    def apply(self, batch: Sequence[Changes], name: str | None = None) -> None:
        shadow_batch = [
            changes._replace(table=self.stored(changes.table)) for changes in batch
        ]
        self._store.apply(
            shadow_batch, None if name is None else self._batch_name(name)
        )

    def has_applied(self, name: str) -> bool:
        return self._store.has_applied(self._batch_name(name))

    def create_like(self, table: Table, template: Table) -> None:
        self._store.create_like(self.stored(table), self.stored(template))

    def switch(self, swaps: Sequence[TableSwap]) -> None:
        self._store.switch([TableSwap(*map(self.stored, swap)) for swap in swaps])

    def _batch_name(self, name: str) -> str:
        return f"{name}__{self._label}"
