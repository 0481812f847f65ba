"""End-to-end migration tests against hand-computed target tables."""

from datetime import datetime

import pytest

from rehome import MigrationConfig, migration
from rehome.operators.keys import DuplicateKeyError
from rehome.sources.folders import FolderStore
from rehome.sources.tables import (
    BOOKMARKS,
    COMMENTS,
    MAJOR_VALUES,
    POSTMETA,
    POSTS,
    RELATIONSHIPS,
    TAXONOMY,
    TERMS,
)
from tests.sites import THREE_NODE_SITE
from tests.support import assert_rows_equal, write_site

DAY_1 = datetime(1970, 1, 1)
DAY_2 = datetime(1970, 1, 2)

EXPECTED_TABLES = {
    POSTS: [
        (1, 7, DAY_1, "<p>A</p>", "Alpha", "t1", "alpha", DAY_2, "post", "publish"),
        (2, 8, DAY_2, "B", "Beta", "t2", "beta", DAY_2, "post", "private"),
    ],
    POSTMETA: [
        *[
            (1, "field_need_value", "1"),
            (1, "field_uf_value", None),
            (1, "field_gpa_value", "3.50"),
        ],
        *[(1, "field_deadline_value", "2018-03-01"), (1, "field_value_value", "500")],
        *[
            (2, "field_need_value", None),
            (2, "field_uf_value", "1"),
            (2, "field_expire_value", "2018-06-01T00:00:00"),
        ],
    ],
    TERMS: [
        (10, "Law (Main)", "law_", 0),
        (20, "Arts, Media & Design", "arts_and_media_and_design", 0),
        (21, "Undergraduate", "undergraduate", 0),
        (22, "Graduate", "graduate", 0),
        (23, "Professional", "professional", 0),
        (24, "Graduate Student", "graduate_student", 0),
        (25, "High School Senior", "high_school_senior", 0),
        (26, "Major 1", "major_1", 0),
    ],
    TAXONOMY: [
        *[(1, 10, "category", "L", 0, 2), (2, 20, "category", "A", 10, 1)],
        *[
            (3, 21, "degree", "", 0, 0),
            (4, 22, "degree", "", 0, 1),
            (5, 23, "degree", "", 0, 0),
        ],
        *[
            (6, 24, "class", "", 0, 1),
            (7, 25, "class", "", 0, 1),
            (8, 26, "major", "", 0, 1),
        ],
    ],
    RELATIONSHIPS: [(1, 1), (1, 4), (1, 6), (1, 8), (2, 1), (2, 2), (2, 7)],
    COMMENTS: [],
    BOOKMARKS: [],
}

EXPECTED_LEGACY_TABLES = EXPECTED_TABLES | {
    POSTS: [
        EXPECTED_TABLES[POSTS][0],
        (2, 8, DAY_2, "B", "Beta", "t2", "", DAY_2, "post", "private"),
    ],
    TAXONOMY: [
        *[(1, 10, "category", "L", 0, 0), (2, 20, "category", "A", 10, 0)],
        *[
            (3, 21, "degree", "", 0, 0),
            (4, 22, "degree", "", 0, 1),
            (5, 23, "degree", "", 0, 0),
        ],
        *[(6, 24, "class", "", 0, 1), (7, 26, "major", "", 0, 1)],
    ],
    RELATIONSHIPS: [(1, 0), (1, 6), (1, 7), (1, 1), (2, 1), (2, 2)],
}


class FailOnRelationshipsStore(FolderStore):
    def load(self, table, staged_df):
        if table.name == RELATIONSHIPS.name:
            raise InterruptedError
        super().load(table, staged_df)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("source"), THREE_NODE_SITE)


def write_extended_site(folder, extra_rows):
    return write_site(
        folder / "source",
        THREE_NODE_SITE
        | {table: THREE_NODE_SITE[table] + extra_rows[table] for table in extra_rows},
    )


def read_links_with_terms(store):
    links_df = store.read(RELATIONSHIPS).join(
        store.read(TAXONOMY), "term_taxonomy_id", "left"
    )
    return links_df.join(store.read(TERMS), "term_id", "left").select(
        "object_id", "taxonomy", "name", "count"
    )


def test_config_is_applied_to_taxonomies(spark, source):
    config = MigrationConfig(
        spam_name_bytes=11,
        degrees=["Alpha"],
        degree_index_type="node",
        class_standings={1: "Pupil's year"},
    )
    assert_rows_equal(
        migration.recount_terms(spark, source, config=config),
        [
            ("category", 10, "Law (Main)", 2),
            ("degree", 0, "Alpha", 1),
            ("class", 0, "Pupil's year", 1),
        ]
        + [("major", 0, "Major 1", 1)],
    )


def test_unknown_majors_map_to_configured_fallback(spark, tmp_path):
    source = write_extended_site(
        tmp_path, {MAJOR_VALUES: [(1, 11, "999"), (1, 11, "any"), (2, 21, "")]}
    )
    links_df = migration.migrate_majors(
        spark, source, config=MigrationConfig(unknown_major="Others")
    )
    assert_rows_equal(
        links_df,
        [(1, "Major 1", "major_1"), (1, "Others", "others"), (2, "Others", "others")],
    )
