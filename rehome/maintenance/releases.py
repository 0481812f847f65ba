"""Keep a staged release in sync with a source that is still being edited.

This lets a large site be staged days ahead, with a content freeze only for the final refresh and the cutover.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.maintenance.catch_up import sync_site_incrementally
from rehome.migration.cut_over import (
    FIRST_RELEASE,
    MANIFEST,
    IncompleteSiteError,
    Release,
)
from rehome.migration.manifests import find_mismatched_tables
from rehome.sources.locations import Location, open_store
from rehome.sources.tables import BOOKMARKS, COMMENTS, TARGET_TABLES

log = logging.getLogger(__name__)


def refresh_release(
    spark: SparkSession,
    source: Location,
    target: Location,
    release: str = FIRST_RELEASE,
    config: MigrationConfig = DEFAULT_CONFIG,
    ranges: Location | None = None,
) -> DataFrame:
    """Incrementally refresh a staged release, writing only the rows that differ, and return the changes.

    Live tables are not modified. See ``sync_site_incrementally`` for the result format and ``ranges``.

    The release's checksums are rewritten last, so ``switch_site`` rejects a release modified by an interrupted
    refresh. ``ranges`` is used only if the release still matches its checksums. Otherwise, whether due to an
    interruption or corruption, the release is repaired with a full row-by-row comparison.
    """
    deployment = Release(open_store(spark, target), release)
    staged = deployment.staged
    if deployment.has_gone_live():
        raise ValueError(
            f"the release {release} has already gone live; catch the live site up instead"
        )
    if not all(map(staged.exists, (MANIFEST, *TARGET_TABLES))):
        raise IncompleteSiteError(f"the release {release} has not been staged")
    if ranges is not None and (
        mismatched := find_mismatched_tables(staged, staged.read(MANIFEST))
    ):
        log.warning(
            "%s of the release %s are not as recorded, so all rows are compared",
            ", ".join(mismatched),
            release,
        )
        ranges = None
    changes = sync_site_incrementally(spark, source, staged, config, ranges)
    staged.reset_tables(
        [table for table in (COMMENTS, BOOKMARKS) if not staged.read(table).isEmpty()]
    )
    deployment.seal()
    return changes
