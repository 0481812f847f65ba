"""Test job sequences against pre-populated folder, catalog and embedded database targets."""

from datetime import datetime

import pytest

from rehome import MigrationConfig, maintenance, migration
from rehome.migration.backups import IncompleteBackupError
from rehome.operators.keys import DuplicateKeyError
from rehome.schema import Table
from rehome.sources.catalog import create_scratch_catalog
from rehome.sources.database import DatabaseStore, embedded_database
from rehome.sources.folders import FolderStore
from rehome.sources.tables import (
    ALIASES,
    CLASS_VALUES,
    COMMENTS,
    FIELDS,
    HIERARCHY,
    NODES,
    POSTMETA,
    POSTS,
    RELATIONSHIPS,
    REVISIONS,
    TARGET_TABLES,
    TAXONOMY,
    TERMS,
    TERM_DATA,
    TERM_NODES,
)
from tests.sites import THREE_NODE_SITE
from tests.stores import create_tables, overwrite_table, stopping
from tests.support import assert_rows_equal, side_by_side, write_site

DAY_1 = datetime(1970, 1, 1)
DAY_2 = datetime(1970, 1, 2)

# Term 21 is new in the source, and its ID collides with one the first migration assigned to a degree.
SITE_WITH_NEW_CATEGORY = THREE_NODE_SITE | {
    TERM_DATA: [*THREE_NODE_SITE[TERM_DATA], (21, "Music", "")],
    HIERARCHY: [*THREE_NODE_SITE[HIERARCHY], (21, 0)],
    TERM_NODES: [*THREE_NODE_SITE[TERM_NODES], (1, 21)],
}

# In addition to the new category, node 1 is updated, node 2 is deleted and node 4 is inserted.
EDITED_SITE_CONTENTS = SITE_WITH_NEW_CATEGORY | {
    NODES: [
        (1, 12, 7, "scholarship", "Alpha", 1, 0, 86400),
        (4, 41, 7, "scholarship", "Delta", 1, 0, 0),
    ],
    REVISIONS: [
        *THREE_NODE_SITE[REVISIONS],
        (12, "new", "t", 1, 7, 0),
        (41, "D", "t", 4, 7, 0),
    ],
    CLASS_VALUES: [*THREE_NODE_SITE[CLASS_VALUES], (1, 12, "5")],
    FIELDS: [
        *THREE_NODE_SITE[FIELDS],
        (1, 12, "0", None, None, "2018-03-01T09:00:00", "500", "never"),
    ],
}

NARROW_TABLE_DDL = [
    """wp_posts (id BIGINT PRIMARY KEY, post_author BIGINT NOT NULL, post_date TIMESTAMP, post_content CLOB NOT NULL,
       post_title VARCHAR(4) NOT NULL, post_excerpt CLOB NOT NULL, post_name VARCHAR(200) NOT NULL,
       post_modified TIMESTAMP, post_type VARCHAR(20) NOT NULL, post_status VARCHAR(20) NOT NULL,
       comment_status VARCHAR(20) NOT NULL DEFAULT 'it''s open', to_ping CLOB NOT NULL, menu_order INT DEFAULT -1)""",
    """wp_postmeta (meta_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, post_id BIGINT NOT NULL,
       meta_key VARCHAR(255) NOT NULL, meta_value CLOB)""",
    "wp_terms (term_id BIGINT PRIMARY KEY, name VARCHAR(12) NOT NULL, slug VARCHAR(200) NOT NULL, term_group BIGINT)",
]

SEQUENCES = []


def sequence(function):
    SEQUENCES.append(function)
    return function


def read_links_with_terms(store):
    links = store.read(RELATIONSHIPS).join(
        store.read(TAXONOMY), "term_taxonomy_id", "full"
    )
    return links.join(store.read(TERMS), "term_id", "full").select(
        "object_id", "taxonomy", "name", "parent", "count"
    )


@sequence
def loading_taxonomies_keeps_unrelated_terms(spark, folder):
    source = write_site(folder / "source", THREE_NODE_SITE)
    store = FolderStore(spark, folder / "target")
    maintenance.upsert_terms(spark, source, store)
    maintenance.add_missing_terms(spark, source, store)
    existing_terms = set(store.read(TERMS).collect())
    for name in ("degrees", "categories", "classes", "majors"):
        getattr(migration, f"migrate_{name}")(spark, source, store)
        terms = store.read(TERMS).collect()
        assert existing_terms <= set(terms) and len(
            {term.term_id for term in terms}
        ) == len(terms)
    assert len(terms) == len(existing_terms) + 6


@sequence
def loading_a_taxonomy_keeps_the_links_that_lead_to_no_taxonomy_row(spark, folder):
    store = FolderStore(spark, folder / "target")
    overwrite_table(
        store, TAXONOMY, [(1, 10, "degree", "", 0, 1), (2, 11, "post_tag", "", 0, 1)]
    )
    overwrite_table(store, RELATIONSHIPS, [(5, 1), (5, 2), (5, 0), (6, 70)])
    migration.migrate_degrees(
        spark, write_site(folder / "source", THREE_NODE_SITE), store
    )
    assert_rows_equal(store.read(RELATIONSHIPS), [(5, 2), (5, 0), (6, 70), (1, 72)])


@sequence
def a_recount_after_a_retag_changes_only_counts(spark, folder):
    source = write_site(folder / "source", THREE_NODE_SITE)
    store = FolderStore(spark, folder / "target")
    overwrite_table(
        store,
        TAXONOMY,
        [(1, 10, "category", "kept", 40, 5), (2, 40, "menu", None, 0, None)],
    )
    maintenance.retag_as_category(
        spark, source, store, MigrationConfig(tag_renames={"menu": "section"})
    )
    terms = store.read(TERMS).collect()
    migration.recount_terms(spark, source, store)
    assert_rows_equal(
        store.read(TAXONOMY),
        [(1, 10, "category", "kept", 40, 0), (2, 40, "section", None, 0, 0)],
    )
    assert_rows_equal(store.read(TERMS), terms)


@sequence
def a_stopped_remap_keeps_every_link_and_is_finished_once(spark, folder):
    store = create_scratch_catalog(spark)
    ordered_links = Table(RELATIONSHIPS.name, {**RELATIONSHIPS.columns, "rank": "int"})
    overwrite_table(
        store, TAXONOMY, [(2, 1, "category", "", 0, 0), (3, 2, "category", "", 0, 0)]
    )
    overwrite_table(
        store, ordered_links, [(7, 1, 5), (8, 2, 6), (8, 2, 6), (8, 1, None)]
    )
    with stopping(store, "_take_step"):
        maintenance.remap_stored_links(spark, store)
    assert_rows_equal(store.read(RELATIONSHIPS), [(7, 1), (8, 2), (8, 2), (8, 1)])
    for _ in range(2):
        maintenance.remap_stored_links(spark, f"catalog:{store.database}")
        assert_rows_equal(
            store.read(ordered_links), [(7, 2, 5), (8, 3, 6), (8, 3, 6), (8, 1, None)]
        )


@sequence
def aliases_are_read_in_disjoint_ranges(spark, folder):
    rows = [(f"node/{nid}'s" if nid % 2 else "node/1", str(nid)) for nid in range(200)]
    with embedded_database(spark) as database:
        create_tables(database, ["d_url_alias (src VARCHAR(128), dst VARCHAR(128))"])
        overwrite_table(database, ALIASES, rows)
        database.append(ALIASES.narrowed("dst"), spark.sql("SELECT 'unsourced' AS dst"))
        aliases_df = DatabaseStore(spark, database.url, connections=5).read(ALIASES)
        assert_rows_equal(aliases_df, [*rows, (None, "unsourced")])
        assert aliases_df.selectExpr("spark_partition_id()").distinct().count() >= 4


@sequence
def a_backup_outlives_a_half_finished_migration(spark, folder):
    store = FolderStore(spark, folder / "target")
    backup_path = str(folder / "backup")
    comments_with_author = Table(
        COMMENTS.name, {**COMMENTS.columns, "author": "string"}
    )
    comments = [(1, 9, " é ", None), (1, 9, " é ", None)]
    store.reset_tables(TARGET_TABLES)
    overwrite_table(store, comments_with_author, comments)
    with pytest.raises(IncompleteBackupError, match="no finished backup"):
        migration.restore_target(spark, backup_path, store)

    migration.back_up_target(spark, store, backup_path)
    store.truncate(COMMENTS)
    overwrite_table(store, RELATIONSHIPS, [(1, 1)])
    migration.back_up_target(spark, store, backup_path)
    migration.restore_target(spark, backup_path, store.root)
    assert_rows_equal(store.read(comments_with_author), comments)
    assert store.read(RELATIONSHIPS).isEmpty()

    overwrite_table(FolderStore(spark, backup_path), comments_with_author, comments[:1])
    with pytest.raises(IncompleteBackupError, match=COMMENTS.name):
        migration.restore_target(spark, backup_path, store)


@sequence
def a_stopped_merge_is_completed_without_adding_anything_twice(spark, folder):
    source = write_site(folder / "source", THREE_NODE_SITE)
    store = FolderStore(spark, folder / "target")
    overwrite_table(store, TERMS, [(3, "LAW (main) ", "law", 0)])
    overwrite_table(store, TAXONOMY, [(4, 3, "category", None, 30, 9)])
    overwrite_table(store, RELATIONSHIPS, [(2, 4), (2, 4), (50, 60)])
    with stopping(
        store, "_take_step", lambda step, _: step["version"].startswith(TERMS.name)
    ):
        migration.merge_site_into_target(spark, source, store)
    assert_rows_equal(
        migration.merge_site_into_target(spark, source, store),
        [(1, 1, 5, 4, [4]), (2, 51, 3, 3, [4])],
    )
    assert_rows_equal(
        store.read(TAXONOMY).filter("taxonomy = 'category'"),
        [(4, 3, "category", None, 30, 3), (61, 31, "category", "A", 3, 1)],
    )
    expected_counts = {POSTS: 2, POSTMETA: 8, TERMS: 6, TAXONOMY: 6, RELATIONSHIPS: 10}
    assert {
        table: store.read(table).count() for table in expected_counts
    } == expected_counts


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folders = {job: tmp_path_factory.mktemp("sequence") for job in SEQUENCES}
    with side_by_side(request, lambda job: job(spark, folders[job])) as futures:
        yield futures


@pytest.mark.parametrize("job", SEQUENCES)
def test_sequence(outcomes, job):
    outcomes[job].result()
