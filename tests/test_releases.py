"""Tests for refreshing a staged release while the old site stays live."""

import pytest

from rehome import maintenance, migration
from rehome.migration.cut_over import FIRST_RELEASE, IncompleteSiteError
from rehome.sources.shadows import ShadowStore
from rehome.sources.tables import (
    NODES,
    POSTMETA,
    POSTS,
    RELATIONSHIPS,
    TAXONOMY,
    TERM_NODES,
)
from tests.sites import THREE_NODE_SITE
from tests.stores import Scenarios, get_store_location, overwrite_table, stopping
from tests.support import assert_rows_equal, side_by_side, write_site
from tests.test_cut_over import (
    NEW_SITE_ROW_COUNTS,
    OLD_SITE_ROW_COUNTS,
    COMMENTS_WITH_AUTHOR,
    set_up_old_site,
    count_rows_in_new_session,
)

# Node 2 has a new title, and one of its two categories has been removed.
EDITED_SITE_CONTENTS = THREE_NODE_SITE | {
    NODES: [
        (*node[:4], "Gamma", *node[5:]) if node[0] == 2 else node
        for node in THREE_NODE_SITE[NODES]
    ],
    TERM_NODES: [(1, 10), (2, 20)],
}
EDITED_SITE_ROW_COUNTS = NEW_SITE_ROW_COUNTS | {RELATIONSHIPS.name: 6}

SCENARIOS = Scenarios()


def stage_and_edit_source(store, folder):
    """Stage the three-node site and return the paths to its edited source and the changed ranges."""
    previous_source = set_up_old_site(store, folder)
    source = write_site(folder / "edited", EDITED_SITE_CONTENTS)
    migration.stage_site(store.spark, previous_source, store)
    maintenance.find_changed_ranges(
        store.spark, source, previous_source, folder / "ranges"
    )
    return source, folder / "ranges"


def assert_goes_live(store):
    assert count_rows_in_new_session(store) == OLD_SITE_ROW_COUNTS
    migration.switch_site(store.spark, store)
    assert count_rows_in_new_session(store) == EDITED_SITE_ROW_COUNTS
    assert_rows_equal(
        store.read(POSTS).select("id", "post_title"), [(1, "Alpha"), (2, "Gamma")]
    )


@SCENARIOS.on()
def only_the_edits_are_written_and_only_to_the_release(store, folder):
    source, ranges_path = stage_and_edit_source(store, folder)
    writes, original_apply = [], store.apply
    store.apply = lambda batch, name: writes.extend(batch) or original_apply(
        batch, name
    )
    changes_df = maintenance.refresh_release(
        store.spark, source, store, ranges=ranges_path
    )
    store.apply = original_apply

    assert_rows_equal(
        changes_df,
        [
            (POSTS.name, 2, "", "update"),
            (RELATIONSHIPS.name, 2, "category:10", "delete"),
        ],
    )
    assert {
        write.table.name: (write.inserted, write.updated, write.deleted)
        for write in writes
    } == {
        f"{POSTS.name}__{FIRST_RELEASE}": (0, 1, 0),
        f"{TAXONOMY.name}__{FIRST_RELEASE}": (0, 1, 0),
        f"{RELATIONSHIPS.name}__{FIRST_RELEASE}": (0, 0, 1),
    }
    assert_goes_live(store)
    with pytest.raises(ValueError, match="already gone live"):
        maintenance.refresh_release(store.spark, source, store)
    with pytest.raises(IncompleteSiteError, match="not been staged"):
        maintenance.refresh_release(store.spark, source, store, "another")


@SCENARIOS.on("folder")
def a_stopped_and_damaged_release_stays_offline_until_a_refresh_mends_it(store, folder):
    source, ranges_path = stage_and_edit_source(store, folder)
    with stopping(store, "apply", after=True):
        maintenance.refresh_release(store.spark, source, store, ranges=ranges_path)
    with pytest.raises(IncompleteSiteError, match=POSTS.name):
        migration.switch_site(store.spark, get_store_location(store))

    # These rows are outside the changed ranges, so only a full diff can detect them.
    staging_store = ShadowStore(store, FIRST_RELEASE)
    staging_store.truncate(POSTMETA)
    overwrite_table(staging_store, COMMENTS_WITH_AUTHOR, [(1, 9, "stray", None)])
    maintenance.refresh_release(
        store.spark.newSession(), source, get_store_location(store), ranges=ranges_path
    )
    assert_goes_live(store)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folders = {job: tmp_path_factory.mktemp("release") for job in SCENARIOS}
    with side_by_side(request, lambda job: job.run(spark, folders[job])) as futures:
        yield futures


@pytest.mark.parametrize("job", SCENARIOS, ids=str)
def test_scenario(outcomes, job):
    outcomes[job].result()
