"""Cut over to the migrated site with an atomic table swap, so readers never see an empty or partially loaded site.

A release is staged in the target as ``<name>__<release>`` tables with the same schemas as the live tables. The swap
renames them to the live names and retains the previous tables as ``<name>__before_<release>``. All state is stored in
the target, so an interrupted job can simply be rerun. Each cutover needs a unique release name.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.migration.loading import check_keys
from rehome.migration.manifests import (
    MANIFEST_COLUMNS,
    SIZE_METRICS,
    measure_phase,
    measure_tables,
    find_mismatched_tables,
)
from rehome.migration.site import migrate_site
from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table
from rehome.sources.base import Store, TableSwap
from rehome.sources.locations import Location, open_store
from rehome.sources.shadows import ShadowStore
from rehome.sources.tables import POSTS, TARGET_TABLES

log = logging.getLogger(__name__)

FIRST_RELEASE = "migration"

# Written last, once all tables of a release are staged. Also records the live tables' size metrics at that time.
MANIFEST = Table(
    "rehome_release",
    {**MANIFEST_COLUMNS, **{f"live_{metric}": "bigint" for metric in SIZE_METRICS}},
)


class IncompleteSiteError(RuntimeError):
    """Tables due to go live are missing or have been modified since staging."""


class Release:
    """The three table sets in a cutover: live (``store``), ``staged`` and ``retired``."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.staged = ShadowStore(store, name)
        self.retired = ShadowStore(store, f"before_{name}")

    def has_gone_live(self) -> bool:
        return self.retired.exists(POSTS)

    def switch(self, incoming: ShadowStore, outgoing: ShadowStore) -> None:
        self.store.switch(
            [
                TableSwap(table, incoming.stored(table), outgoing.stored(table))
                for table in TARGET_TABLES
            ]
        )

    def seal(self) -> None:
        """Write the release manifest. The staged tables can go live only while they match it."""
        live_metrics = measure_tables(self.store).selectExpr(
            "target_table", *[f"{metric} AS live_{metric}" for metric in SIZE_METRICS]
        )
        self.staged.replace(
            MANIFEST,
            checkpoint(
                measure_tables(self.staged).join(live_metrics, "target_table")
            ).coalesce(1),
        )

    def as_staged(self) -> DataFrame:
        metric_exprs = [f"live_{metric} AS {metric}" for metric in SIZE_METRICS]
        return self.staged.read(MANIFEST).selectExpr(
            "target_table", "'staged' AS phase", *metric_exprs
        )


def stage_site(
    spark: SparkSession,
    source: Location,
    target: Location,
    release: str = FIRST_RELEASE,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Migrate the site into staging tables and return metrics for the live tables, which are left unchanged.

    Restaging overwrites a release and is allowed until it goes live. Missing live tables are created empty.
    """
    deployment = Release(open_store(spark, target), release)
    store = deployment.store
    staged = deployment.staged
    if deployment.has_gone_live():
        raise ValueError(
            f"the release {release} has already gone live; give the next one another name"
        )

    def create_missing_tables(table: Table) -> None:
        if not store.exists(table):
            store.truncate(table)
        if not staged.exists(table):
            store.create_like(staged.stored(table), table)

    staged.truncate(MANIFEST)
    run_concurrently(spark, create_missing_tables, TARGET_TABLES)
    migrate_site(spark, source, staged, config)
    deployment.seal()
    return deployment.as_staged()


def switch_site(
    spark: SparkSession, target: Location, release: str = FIRST_RELEASE
) -> DataFrame:
    """Atomically promote all seven tables of a staged release and return 'switched' and 'retired' table metrics.

    Rejects a release that is incomplete, changed since staging or has duplicate keys. Skips the swap if already live.
    """
    deployment = Release(open_store(spark, target), release)
    if not deployment.has_gone_live():
        staged = deployment.staged
        if (
            not all(map(staged.exists, TARGET_TABLES))
            or staged.read_or_empty(MANIFEST).isEmpty()
        ):
            raise IncompleteSiteError(
                f"the release {release} has not been staged to its end"
            )
        check_keys(
            {table: staged.read(table.narrowed(*table.key)) for table in TARGET_TABLES}
        )
        if mismatched := find_mismatched_tables(staged, staged.read(MANIFEST)):
            raise IncompleteSiteError(
                f"{', '.join(mismatched)} of the release {release} are not as they were staged"
            )
        deployment.switch(staged, deployment.retired)
    phases = {"switched": deployment.store, "retired": deployment.retired}
    return union_batches(
        run_concurrently(
            spark, lambda phase: measure_phase(phases[phase], phase), phases
        )
    )


def switch_back(
    spark: SparkSession, target: Location, release: str = FIRST_RELEASE
) -> DataFrame:
    """Atomically roll back to the tables that a release replaced and return their metrics.

    The current live tables become the release's staged tables, including any writes made since the cutover.
    """
    deployment = Release(open_store(spark, target), release)
    if deployment.has_gone_live():
        if not all(map(deployment.retired.exists, TARGET_TABLES)):
            raise IncompleteSiteError(
                f"some tables of the site before the release {release} are gone"
            )
        deployment.switch(deployment.retired, deployment.staged)
    elif not deployment.staged.exists(MANIFEST):
        raise ValueError(f"the target has no release {release}")
    return measure_phase(deployment.store, "restored")


def cut_over_site(
    spark: SparkSession,
    source: Location,
    target: Location,
    release: str = FIRST_RELEASE,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stage and promote the migrated site, and return per-table metrics for three phases.

    'staged' describes the live tables after staging, 'switched' the live tables after the swap, and 'retired' the
    retained previous tables. If the release has already gone live, only the metrics are returned.
    """
    deployment = Release(open_store(spark, target), release)
    if deployment.has_gone_live():
        log.warning(
            "the release %s has already gone live, so the source is not migrated again",
            release,
        )
    else:
        stage_site(spark, source, deployment.store, release, config)
    return switch_site(spark, deployment.store, release).unionByName(
        deployment.as_staged()
    )
