"""Tests for atomic site cutover and rollback, including recovery from interrupted jobs."""

import os
import subprocess
import sys
from dataclasses import replace

import pytest

from rehome import migration
from rehome.migration.cut_over import FIRST_RELEASE, IncompleteSiteError
from rehome.operators.keys import DuplicateKeyError
from rehome.operators.reshape import union_batches
from rehome.schema import Table
from rehome.sources.catalog import CatalogStore
from rehome.sources.connections import Connection
from rehome.sources.locations import open_source
from rehome.sources.shadows import ShadowStore
from rehome.sources.tables import COMMENTS, POSTS, RELATIONSHIPS, TARGET_TABLES, TERMS
from tests.sites import THREE_NODE_SITE
from tests.stores import (
    Scenarios,
    create_tables,
    execute,
    get_store_location,
    overwrite_table,
    stopping,
)
from tests.support import assert_rows_equal, side_by_side, write_site

COMMENTS_WITH_AUTHOR = Table(COMMENTS.name, {**COMMENTS.columns, "author": "string"})

OLD_SITE_ROW_COUNTS = {COMMENTS.name: 2, RELATIONSHIPS.name: 1}
NEW_SITE_ROW_COUNTS = {
    "wp_posts": 2,
    "wp_postmeta": 8,
    "wp_terms": 8,
    "wp_term_taxonomy": 8,
    "wp_term_relationships": 7,
}

# Trial migration, run in a subprocess that exits without cleanup just before restoring the target.
CRASHING_TRIAL_SCRIPT = """
import os, sys
from rehome.migration import backups
from rehome.runtime import build_session
backups.migrate_site = lambda spark, source, store, config: store.reset_tables(backups.TARGET_TABLES) or os._exit(9)
backups.roll_back_migration(build_session("local[2]", {"spark.sql.shuffle.partitions": "2"}), *sys.argv[1:])
"""

SCENARIOS = Scenarios()


def set_up_old_site(store, folder):
    for table, rows in (
        (COMMENTS_WITH_AUTHOR, [(1, 9, " é ", None)] * 2),
        (RELATIONSHIPS, [(5, 1)]),
    ):
        partition_cols = (
            tuple(table.columns)[-1:] if isinstance(store, CatalogStore) else ()
        )
        overwrite_table(store, replace(table, partition_by=partition_cols), rows)
    store.reset_tables(
        table for table in TARGET_TABLES if table.name not in OLD_SITE_ROW_COUNTS
    )
    return write_site(folder / "source", THREE_NODE_SITE)


def count_rows_by_table(reader):
    table_names_df = union_batches(
        reader.read(table).selectExpr(f"'{table.name}' AS name")
        for table in TARGET_TABLES
    )
    return dict(table_names_df.groupBy("name").count().collect())


def count_rows_in_new_session(store):
    return count_rows_by_table(
        open_source(store.spark.newSession(), get_store_location(store))
    )


def sizes(report, phase):
    return {
        row.target_table: row.row_count
        for row in report
        if row.phase == phase and row.row_count
    }


@SCENARIOS.on()
def readers_find_one_whole_site_after_any_stop(store, folder):
    spark = store.spark
    source = set_up_old_site(store, folder)
    with stopping(store, "load", lambda table, _: table.name.startswith(TERMS.name)):
        migration.cut_over_site(spark, source, store)
    with pytest.raises(IncompleteSiteError, match="to its end"):
        migration.switch_site(spark, get_store_location(store))
    assert count_rows_in_new_session(store) == OLD_SITE_ROW_COUNTS

    mid_switch_failure = ("_take_step", lambda step, _: step["table"] == POSTS.name)
    with (
        stopping(store, *mid_switch_failure)
        if isinstance(store, CatalogStore)
        else stopping(store, "switch", after=True)
    ):
        migration.cut_over_site(spark, source, store)
    assert count_rows_in_new_session(store) == NEW_SITE_ROW_COUNTS

    report = migration.cut_over_site(
        spark.newSession(), source, get_store_location(store)
    ).collect()
    assert [sizes(report, phase) for phase in ("staged", "switched", "retired")] == [
        OLD_SITE_ROW_COUNTS,
        NEW_SITE_ROW_COUNTS,
        OLD_SITE_ROW_COUNTS,
    ]
    assert (COMMENTS.name, "retired", 2, 6, 2) in report and "author" in store.describe(
        COMMENTS
    ).columns
    with pytest.raises(ValueError, match="already gone live"):
        migration.stage_site(spark, source, get_store_location(store))

    assert (
        sizes(
            migration.switch_back(spark, get_store_location(store)).collect(),
            "restored",
        )
        == OLD_SITE_ROW_COUNTS
    )
    assert (
        sizes(
            migration.switch_site(spark, get_store_location(store)).collect(),
            "switched",
        )
        == NEW_SITE_ROW_COUNTS
    )


@SCENARIOS.on("folder")
def a_damaged_release_is_refused_and_an_early_reader_keeps_the_old_site(store, folder):
    spark = store.spark
    source = set_up_old_site(store, folder)
    pre_cutover_reader = open_source(spark, store.root)
    staging_store = ShadowStore(store, FIRST_RELEASE)
    assert (
        sizes(migration.stage_site(spark, source, store).collect(), "staged")
        == OLD_SITE_ROW_COUNTS
    )
    relationships = staging_store.read(RELATIONSHIPS).collect()
    for corrupt_rows, expected_error in (
        (relationships[1:], IncompleteSiteError),
        (relationships + relationships[:1], DuplicateKeyError),
    ):
        overwrite_table(staging_store, RELATIONSHIPS, corrupt_rows)
        with pytest.raises(expected_error, match=RELATIONSHIPS.name):
            migration.switch_site(spark, store.root)
    overwrite_table(staging_store, RELATIONSHIPS, relationships)
    migration.switch_site(spark, store.root)
    assert (
        count_rows_by_table(pre_cutover_reader),
        count_rows_in_new_session(store),
    ) == (OLD_SITE_ROW_COUNTS, NEW_SITE_ROW_COUNTS)
    assert (
        sizes(
            migration.cut_over_site(spark, source, store.root, "second").collect(),
            "retired",
        )
        == NEW_SITE_ROW_COUNTS
    )
    assert count_rows_by_table(pre_cutover_reader) == OLD_SITE_ROW_COUNTS


@SCENARIOS.on("database")
def a_database_keeps_its_keys_and_renames_all_tables_or_none(store, folder):
    columns = "name VARCHAR(12) NOT NULL, slug VARCHAR(200) DEFAULT 'it''s', term_group DECIMAL(5, 0)"
    create_tables(
        store,
        [
            f"wp_terms (term_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, {columns})"
        ],
    )
    execute(store, "CREATE INDEX by_slug ON wp_terms (slug, name)")
    spark = store.spark
    source = set_up_old_site(store, folder)
    connection = Connection(store.spark, store.url, {})
    original_schema = connection.columns(TERMS.name), sorted(
        connection.indexes(TERMS.name)
    )

    # This database cannot rename a table with a dependent view, and the relationships table is renamed after most others.
    execute(store, "CREATE VIEW obstacle AS SELECT * FROM wp_term_relationships")
    with pytest.raises(Exception, match="OBSTACLE"):
        migration.cut_over_site(spark, source, store)
    assert count_rows_in_new_session(store) == OLD_SITE_ROW_COUNTS
    execute(store, "DROP VIEW obstacle")
    migration.switch_site(spark, store.url)
    assert (
        connection.columns(TERMS.name),
        sorted(connection.indexes(TERMS.name)),
    ) == original_schema
    assert count_rows_in_new_session(store) == NEW_SITE_ROW_COUNTS


@SCENARIOS.on("catalog", "database")
def a_trial_stopped_before_its_restore_is_undone_by_the_next(store, folder):
    spark = store.spark
    source = set_up_old_site(store, folder)
    with stopping(store, "load", lambda table, _: table.name == COMMENTS.name):
        migration.roll_back_migration(spark, source, store)
    assert COMMENTS.name not in count_rows_in_new_session(store)
    report = migration.roll_back_migration(
        spark.newSession(), source, get_store_location(store)
    ).collect()
    assert [sizes(report, phase) for phase in ("before", "migrated", "restored")] == [
        OLD_SITE_ROW_COUNTS,
        NEW_SITE_ROW_COUNTS,
        OLD_SITE_ROW_COUNTS,
    ]


@SCENARIOS.on("folder")
def a_trial_whose_process_died_is_undone_and_its_backup_is_not_used_again(
    store, folder
):
    spark = store.spark
    source = set_up_old_site(store, folder)
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path), "TMPDIR": str(folder)}
    assert (
        subprocess.run(
            [sys.executable, "-c", CRASHING_TRIAL_SCRIPT, source, store.root], env=env
        ).returncode
        == 9
    )
    assert count_rows_in_new_session(store) == {}
    migration.roll_back_migration(spark, source, store.root)
    assert_rows_equal(store.read(COMMENTS_WITH_AUTHOR), [(1, 9, " é ", None)] * 2)

    overwrite_table(store, RELATIONSHIPS, [(6, 6)])
    migration.back_up_target(spark, store.root)
    migration.restore_target(spark, None, store.root)
    assert_rows_equal(store.read(RELATIONSHIPS), [(6, 6)])


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folders = {scenario: tmp_path_factory.mktemp("cut-over") for scenario in SCENARIOS}
    with side_by_side(
        request, lambda scenario: scenario.run(spark, folders[scenario])
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", SCENARIOS, ids=str)
def test_scenario(outcomes, job):
    outcomes[job].result()
