"""Back up and restore the seven target tables that a migration truncates.

Backups are written to the given location, or by default to ``<name>__backup`` tables in the target. In both cases a
later session can find the backup using the same arguments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.migration.manifests import (
    MANIFEST_COLUMNS,
    measure_phase,
    measure_tables,
    find_mismatched_tables,
)
from rehome.migration.site import migrate_site
from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table
from rehome.sources.base import Sink, Store
from rehome.sources.locations import Location, open_store, open_target
from rehome.sources.shadows import ShadowStore
from rehome.sources.tables import TARGET_TABLES

# Written last, after the backup is validated against the target. ``is_spent`` is set once the backup has been used to
# roll back a trial migration, since later edits to the target may make it stale.
MANIFEST = Table("manifest", {**MANIFEST_COLUMNS, "is_spent": "boolean"})


class IncompleteBackupError(RuntimeError):
    """A backup is incomplete or does not match the original target data."""


def back_up_target(
    spark: SparkSession, target: Location, backup: Location | None = None
) -> DataFrame:
    """Back up all columns of the seven target tables and return each table's row count and checksum.

    A complete backup that is not marked ``is_spent`` is validated and reused, so a restarted job never overwrites it
    with a partially modified target.
    """
    store = open_store(spark, target)
    backup_store = _open_backup(store, backup)
    if not backup_store.read_or_empty(MANIFEST).filter("NOT is_spent").isEmpty():
        _validate_backup(backup_store, backup_store.read(MANIFEST))
        return backup_store.read(MANIFEST)
    backup_store.truncate(MANIFEST)
    backup_store.replace_tables(
        {table: store.read(table) for table in map(store.describe, TARGET_TABLES)}
    )
    manifest = checkpoint(measure_tables(store).withColumn("is_spent", lit(False)))
    _validate_backup(backup_store, manifest)
    return backup_store.save(MANIFEST, manifest.coalesce(1))


def restore_target(
    spark: SparkSession, backup: Location | None, target: Location
) -> DataFrame:
    """Restore the target from a backup, overwriting any later changes, and return the manifest.

    Incomplete or corrupt backups are rejected before any write. Pass None to use the backup stored in the target.
    """
    store = open_store(spark, target)
    backup_store = _open_backup(store, backup)
    if (
        not all(map(backup_store.exists, TARGET_TABLES))
        or backup_store.read_or_empty(MANIFEST).isEmpty()
    ):
        raise IncompleteBackupError(
            f"{backup or 'the target'} holds no finished backup"
        )
    _validate_backup(backup_store, backup_store.read(MANIFEST))
    run_concurrently(
        spark,
        lambda table: store.load(table, backup_store.read(table)),
        map(backup_store.describe, TARGET_TABLES),
    )
    return backup_store.read(MANIFEST)


def roll_back_migration(
    spark: SparkSession,
    source: Location,
    target: Location,
    backup: Location | None = None,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Migrate into an existing target, roll back, and return 'before', 'migrated' and 'restored' metrics per table.

    If interrupted, rerunning with the same arguments restores the target to its state before the first run.
    """
    store = open_store(spark, target)
    back_up_target(spark, store, backup)
    backup_store = _open_backup(store, backup)
    before_metrics = measure_phase(backup_store, "before")
    try:
        migrate_site(spark, source, store, config)
        migrated_metrics = measure_phase(store, "migrated")
    finally:
        manifest = restore_target(spark, backup, store)
        backup_store.replace(MANIFEST, manifest.withColumn("is_spent", lit(True)))
    return union_batches(
        [before_metrics, migrated_metrics, measure_phase(store, "restored")]
    )


def _open_backup(store: Store, backup: Location | None) -> Sink:
    return open_target(store.spark, backup) if backup else ShadowStore(store, "backup")


def _validate_backup(backup_store: Sink, manifest: DataFrame) -> None:
    if mismatched := find_mismatched_tables(backup_store, manifest):
        raise IncompleteBackupError(
            f"the copies of {', '.join(mismatched)} differ from the original"
        )
