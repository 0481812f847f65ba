"""Resolve a location to the source or sink that reads or writes it.

A location is a directory path, ``catalog:<database>``, a ``jdbc:`` URL, or a caller-supplied ``Source``.
"""

from os import PathLike

from pyspark.sql import SparkSession

from rehome.runtime import scratch_path
from rehome.sources.base import Sink, Source, Store
from rehome.sources.catalog import CatalogStore
from rehome.sources.database import DatabaseStore
from rehome.sources.editing import TableEditor
from rehome.sources.folders import FolderStore, ParquetSource

Location = str | PathLike | Source


def _open(
    spark: SparkSession, location: Location, folder_source_cls: type[Source]
) -> Source:
    if isinstance(location, Source):
        return location
    uri = str(location)
    if uri.startswith("jdbc:"):
        return DatabaseStore(spark, uri)
    if uri.startswith("catalog:"):
        return CatalogStore(spark, uri.removeprefix("catalog:"))
    return folder_source_cls(spark, uri)


def open_source(spark: SparkSession, location: Location) -> Source:
    """Open the legacy site's tables for reading."""
    return _open(spark, location, ParquetSource)


def open_target(
    spark: SparkSession, location: Location | None, to_write: bool = True
) -> Sink:
    """Open a target. Without a location, the job is a dry run and writes to a new scratch directory.

    If ``to_write`` is true, first replay any incomplete journal entry left by an interrupted job.
    """
    target = _open(spark, location or scratch_path(spark, "target"), FolderStore)
    if not isinstance(target, Sink):
        raise ValueError("the target is read-only")
    if to_write and location and isinstance(target, Store):
        target.finish_stopped()
    return target


def open_store(spark: SparkSession, location: Location | None) -> Store:
    """Open a target for a job that needs the underlying folder, catalog or database store rather than a wrapper."""
    target = open_target(spark, location)
    if not isinstance(target, Store):
        raise ValueError(
            "this job needs a folder, a catalog or a database as its target"
        )
    return target


def open_editor(spark: SparkSession, location: Location | None) -> TableEditor:
    """Open any type of target for read-modify-write operations."""
    return (
        location
        if isinstance(location, TableEditor)
        else TableEditor(open_store(spark, location))
    )


def open_folder(spark: SparkSession, location: Location | None) -> FolderStore:
    """Open a target for a job that requires versioned tables, such as a streaming job."""
    target = open_target(spark, location)
    if not isinstance(target, FolderStore):
        raise ValueError(
            "this job needs a folder as its target, where a table is replaced in one step"
        )
    return target
