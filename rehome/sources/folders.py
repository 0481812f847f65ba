"""Directory-based tables on any file system that Spark supports."""

import dataclasses
import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rehome.files import FileSystem
from rehome.operators.changes import Changes, apply_row_changes
from rehome.runtime import detach_checkpoint
from rehome.schema import Table
from rehome.sources.base import Source, TableSwap, empty_dataframe
from rehome.sources.journal import JournaledStore

log = logging.getLogger(__name__)

VERSION_FOLDER = re.compile(r"(\d+)-(full|added)-\w+")

# Each table switch writes a numbered manifest here that maps table names to their new subdirectories.
SWITCHES = "rehome-switches"
SWITCH_FILE = re.compile(r"\d+\.json")

SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Version(NamedTuple):
    """A committed write to a table: either a complete snapshot (``full``) or an append."""

    number: int
    full: bool
    path: str


class FolderStore(JournaledStore):
    """A crash-safe store of versioned tables that supports overwriting a table with data read from it.

    An in-place overwrite deletes the old rows before the new ones exist. Instead, each write goes to a new
    directory, ``<root>/<table>/<number>-full-<id>`` or ``...-added-<id>``, and is committed once Spark writes
    the ``_SUCCESS`` marker. A table consists of its latest full version plus any subsequent appends.

    Concurrent writers to a table are not supported. Versions from previous runs are never deleted;
    ``superseded`` lists those that are no longer read.

    Table directories are resolved when the store is opened, so later switches by other instances are not visible.
    """

    keeps_versions = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        **write_options: str,
    ):
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._format = file_format
        self._write_options = {SUCCESS_MARKER_CONF: "true", **write_options}
        self._written: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        switches = sorted(
            filter(
                SWITCH_FILE.fullmatch, self._files.children(f"{self.root}/{SWITCHES}")
            )
        )
        self._switches = len(switches)
        self._folders = (
            json.loads(self._files.read_text(f"{self.root}/{SWITCHES}/{switches[-1]}"))
            if switches
            else {}
        )

    def path(self, table: Table) -> str:
        """Return the directory that contains the table's versions."""
        return f"{self.root}/{self._folder(table)}"

    def current(self, table: Table) -> list[Version]:
        """Return the table's active versions, oldest first."""
        active_versions: dict[int, Version] = {}
        for version in self._finished(table):
            active_versions.setdefault(version.number, version)
            if version.full:
                break
        return sorted(active_versions.values())

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of committed versions that are no longer active."""
        active_versions = self.current(table)
        return [
            version.path
            for version in self._finished(table)
            if version not in active_versions
        ]

    def exists(self, table: Table) -> bool:
        return bool(self.current(table))

    def read(self, table: Table, versions: Sequence[Version] = ()) -> DataFrame:
        """Read the given ``versions`` of the table, defaulting to the active ones."""
        paths = [version.path for version in versions or self.current(table)]
        if not paths:
            raise FileNotFoundError(f"{self.root} holds no table {table.name}")
        reader = self.spark.read.format(self._format).schema(table.schema)
        if table.partition_by:
            return reduce(DataFrame.union, map(reader.load, paths)).select(
                *table.columns
            )
        return reader.load(paths)

    def describe(self, table: Table) -> Table:
        if not (versions := self.current(table)):
            return table
        if versions[0].path not in self._schemas:
            self._schemas[versions[0].path] = (
                self.spark.read.format(self._format).load(versions[0].path).schema
            )
        return table.as_stored(self._schemas[versions[0].path])

    def journal_folder(self) -> str:
        return f"{self.root}/rehome-journal"

    def stored_bytes(self, table: Table, versions: Sequence[Version] = ()) -> int:
        return sum(
            self._files.size(version.path)
            for version in versions or self.current(table)
        )

    def replace(self, table: Table, rows: DataFrame, number: int | None = None) -> None:
        """Write a full version. If ``number`` is given, it supersedes all versions up to that number."""
        self._write(table, rows, "full", number)

    def load(self, table: Table, df: DataFrame) -> None:
        """Replace the table by moving a compatible checkpoint into place, falling back to a regular write."""
        can_move = (
            self._format == "parquet"
            and not table.partition_by
            and df.dtypes == list(table.columns.items())
        )
        checkpoint_dir = detach_checkpoint(df) if can_move else None
        if checkpoint_dir is None or not self._files.also_holds(checkpoint_dir):
            self.replace(table, df)
            return
        # Some file systems move a directory file by file, so write the _SUCCESS marker last.
        path = self._next_path(table, "full", None)
        self._files.remove(f"{checkpoint_dir}/_SUCCESS")
        self._files.move(checkpoint_dir, path)
        self._files.write_text(f"{path}/_SUCCESS")
        self._note_written(path, df)

    def append(self, table: Table, rows: DataFrame, number: int | None = None) -> None:
        """Append rows. Only one append per version ``number`` is read, so retries that reuse it are idempotent."""
        self._write(table, rows, "added", number)

    def create_like(self, table: Table, template: Table) -> None:
        new_table = dataclasses.replace(self.describe(template), name=table.name)
        self.replace(new_table, empty_dataframe(self.spark, new_table))

    def switch(self, swaps: Sequence[TableSwap]) -> None:
        """Repoint tables to different subdirectories by atomically publishing a new manifest."""
        number = self._switches + 1
        manifest = dict(self._folders)
        for live, incoming, outgoing in swaps:
            manifest[outgoing.name], manifest[live.name] = self._folder(
                live
            ), self._folder(incoming)
            manifest[incoming.name] = f"{incoming.name}-{number}"
        tmp_path = f"{self.root}/{SWITCHES}/draft-{uuid.uuid4().hex}"
        path = f"{self.root}/{SWITCHES}/{number:08d}.json"
        if self._files.exists(path):
            raise RuntimeError(f"{self.root} has been switched since it was opened")
        self._files.write_text(tmp_path, json.dumps(manifest))
        self._files.move(tmp_path, path)
        self._switches, self._folders = number, manifest

    def discard_own_superseded(self, table: Table) -> None:
        """Delete the superseded versions written by this instance."""
        for path in self._written.intersection(self.superseded(table)):
            self._files.remove(path)
            self._written.remove(path)

    def _stage(self, changes: Changes, staging_dir: str) -> dict:
        """Write the table's next version without the ``_SUCCESS`` marker that commits it."""
        table = changes.table
        df = (
            apply_row_changes(self.read(table), changes)
            if changes.displaced
            else changes.arriving
        )
        path = self._write(
            table,
            df,
            "full" if changes.displaced else "added",
            None,
            **{SUCCESS_MARKER_CONF: "false"},
        )
        return {"version": path.removeprefix(f"{self.root}/")}

    def _take_step(self, step: dict, again: bool) -> None:
        marker_path = f"{self.root}/{step['version']}/_SUCCESS"
        if not self._files.exists(marker_path):
            self._files.write_text(marker_path)

    def _folder(self, table: Table) -> str:
        return self._folders.get(table.name, table.name)

    def _finished(self, table: Table) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        table_dir = self.path(table)
        matches = map(VERSION_FOLDER.fullmatch, self._files.children(table_dir))
        versions = [
            Version(int(match[1]), match[2] == "full", f"{table_dir}/{match[0]}")
            for match in matches
            if match
        ]
        return (
            version
            for version in sorted(versions, reverse=True)
            if self._files.exists(f"{version.path}/_SUCCESS")
        )

    def _next_path(self, table: Table, kind: str, number: int | None) -> str:
        if number is None:
            number = (
                max((version.number for version in self.current(table)), default=0) + 1
            )
        return f"{self.path(table)}/{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        number: int | None,
        **options: str,
    ) -> str:
        path = self._next_path(table, kind, number)
        rows = rows.selectExpr(*table.casts)
        writer = rows.write.options(**(self._write_options | options))
        writer.save(path, self._format, partitionBy=list(table.partition_by) or None)
        self._note_written(path, rows)
        return path

    def _note_written(self, path: str, rows: DataFrame) -> None:
        self._written.add(path)
        self._schemas[path] = rows.schema
        log.info("wrote %s", path)


class ParquetSource(Source):
    """A read-only directory of Parquet tables.

    Each table is stored either as ``<name>.parquet`` (a file or a directory) or in the ``FolderStore`` layout.
    This lets the target of one job, such as a loaded dump, serve as the source of the next.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._versions = FolderStore(spark, self.root)

    def read(self, table: Table) -> DataFrame:
        if path := self._plain_path(table):
            return self.spark.read.schema(table.schema).parquet(path)
        return self._versions.read(table)

    def exists(self, table: Table) -> bool:
        return self._plain_path(table) is not None or self._versions.exists(table)

    def describe(self, table: Table) -> Table:
        if path := self._plain_path(table):
            return table.as_stored(self.spark.read.parquet(path).schema)
        return self._versions.describe(table)

    def stored_bytes(self, table: Table) -> int:
        if path := self._plain_path(table):
            return self._files.size(path)
        return self._versions.stored_bytes(table)

    def _plain_path(self, table: Table) -> str | None:
        path = f"{self.root}/{table.name}.parquet"
        return path if self._files.exists(path) else None
