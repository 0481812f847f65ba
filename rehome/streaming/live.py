"""Merge-on-read tables used as streaming sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rehome.schema import Table
from rehome.sources.base import empty_dataframe
from rehome.sources.folders import FolderStore

Transform = Callable[[DataFrame], DataFrame]

# A running stream starts checking for compaction at FEW_VERSIONS and always compacts at MANY_VERSIONS.
FEW_VERSIONS, MANY_VERSIONS = 8, 200

# Compact once changes make up this fraction of the stored bytes. Using a fraction rather than a batch
# count bounds write amplification: total bytes rewritten stay proportional to total bytes ingested.
CHANGED_SHARE = 0.25


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


@dataclass(frozen=True)
class LiveTable:
    """A folder-backed table that applies each micro-batch exactly once.

    Each batch writes only its own changes, versioned by batch ID, so retries after a restart are idempotent.

    Attributes:
        merge: Combines existing rows and changes into the current rows, regardless of order. Updates and
            deletes are applied here: on read, and permanently on compaction.
        shown: SQL predicate selecting the rows visible to readers. Other rows are markers used by ``merge``.
    """

    table: Table
    merge: Transform = unchanged
    shown: str = "true"

    def read(self, store: FolderStore) -> DataFrame:
        """Read the table as of the last applied batch. Safe to call while the stream is running."""
        return self._merged(store).filter(self.shown)

    def apply(self, store: FolderStore, changes: DataFrame, batch_id: int) -> None:
        """Upsert one batch's changes, which must already be merged within the batch."""
        store.append(self.table, changes, number=batch_id + 1)
        self._compact_if_due(store, FEW_VERSIONS)

    def settle(self, store: FolderStore) -> None:
        """Finalize a run: create the table if it is missing, or compact it if due so readers can skip the merge."""
        if not store.exists(self.table):
            store.replace(
                self.table, empty_dataframe(store.spark, self.table), number=0
            )
        elif self.merge is not unchanged:
            self._compact_if_due(store, 2)

    def _merged(self, store: FolderStore) -> DataFrame:
        versions = store.current(self.table)
        rows = store.read(self.table, versions)
        return self.merge(rows) if len(versions) > 1 else rows

    def _compact_if_due(self, store: FolderStore, min_versions: int) -> None:
        versions = store.current(self.table)
        if len(versions) < min_versions:
            return
        base_size = store.stored_bytes(self.table, versions[:1])
        delta_size = store.stored_bytes(self.table, versions[1:])
        if len(versions) >= MANY_VERSIONS or delta_size >= CHANGED_SHARE * (
            base_size + delta_size
        ):
            # Clean up before replacing, to retain versions a reader may have opened since the last compaction.
            store.discard_own_superseded(self.table)
            store.replace(self.table, self._merged(store), number=versions[-1].number)
