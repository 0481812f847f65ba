"""Test audits, listings and change logs on a synthetic site against hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rehome import audits
from rehome.jobs import JOBS
from rehome.sources.tables import (
    ALIASES,
    CLASS_VALUES,
    FIELDS,
    HIERARCHY,
    MAJOR_CODES,
    MAJOR_VALUES,
    NODES,
    REVISIONS,
    SEARCH_INDEX,
    TERM_DATA,
    TERM_NODES,
)
from tests.support import assert_rows_equal, side_by_side, write_site

DAY_1, DAY_2, DAY_3 = (datetime(1970, 1, day) for day in (1, 2, 3))
MARCH_1 = date(2017, 3, 1)
MARCH_9 = date(2017, 3, 9)

# Node 2 references an older revision, node 3 is private, node 4's revision is missing, and node 6 has been deleted.
SITE = {
    NODES: [
        (1, 11, 7, "scholarship", "Alpha", 1, 0, 86400),
        (2, 20, None, "scholarship", None, 1, 86400, None),
        (3, 30, 7, "scholarship", "Gamma", 0, None, 172800),
        (4, 40, 9, "scholarship", "Lost", 1, 0, 0),
        (5, 50, 9, "page", "About", 1, 0, 0),
    ],
    REVISIONS: [
        *[(10, "a", None, 1, 7, 86400), (11, "a", None, 1, 7, 0)],
        *[(20, None, None, 2, 7, 0), (21, "b", None, 2, 7, None)],
        *[(30, "c", None, 3, 7, 0), (50, "e", None, 5, 7, 0)],
    ],
    ALIASES: [
        *[("node/1", "a"), ("node/1", "a"), ("node/1", "é")],
        *[("node/2", " "), ("node/2", None), ("node/5", "x"), ("node/5", "y")],
    ],
    TERM_DATA: [
        (1, "Law", ""),
        (2, "GRADUATE ", ""),
        (3, "é" * 25, ""),
        (4, "Loose", ""),
    ],
    HIERARCHY: [(1, 0), (2, 1), (3, 1), (3, 8)],
    TERM_NODES: [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (1, 2),
        (2, 2),
        (6, 3),
        (4, 3),
        (1, 4),
        (1, 9),
    ],
    SEARCH_INDEX: [
        (1, "graduate", "field_15"),
        (2, "Graduate ", "field_15"),
        (2, "professional", "node"),
    ],
    CLASS_VALUES: [(1, 10, "9"), (1, 11, "01"), (2, 20, "1x")],
    MAJOR_CODES: [(1, "Law"), (2, "Law"), (3, "Art"), (4, "Unused")],
    MAJOR_VALUES: [
        *[(1, 10, "3"), (1, 10, "1"), (1, 11, "1"), (1, 11, "2")],
        *[(2, 20, "1.0"), (2, 20, ""), (3, 29, "3"), (3, 30, None)],
    ],
    FIELDS: [
        (1, 10, "0", None, Decimal("3.50"), None, "100", None),
        (1, 11, "1", None, Decimal("3.00"), "2017-03-09T00:00:00", "100", ""),
        (2, 20, "yes", "0", None, "2017-03-01", "$1,500.5", "soon"),
        (5, 50, None, None, Decimal("9.99"), None, None, None),
    ],
}

CLASS_AND_NEED_FACETS = [
    ("1", "1"),
    ("1", "all"),
    ("all", "1"),
    ("none", "none"),
    ("none", "all"),
    ("all", "none"),
]

EXPECTED = {
    "filter_spam_terms": [
        (1, "Law", 3, True, 0),
        (2, "GRADUATE ", 9, True, 0),
        (3, "é" * 25, 50, False, 2),
    ],
    "lookup_single_parent": [
        *[(1, 1, "found", 0, None), (2, 1, "found", 1, "Law")],
        *[(3, 2, "ambiguous", None, None), (4, 0, "none", None, None)],
    ],
    "find_key_violations": [
        ("wp_posts", 1, "", 2),
        ("wp_term_taxonomy", 3, "", 2),
        ("wp_term_relationships", 1, "Law", 2),
    ],
    "find_orphan_references": [
        *[("d_node.vid", 40, 1), ("d_term_node.nid", 6, 1)],
        *[("d_term_node.tid", 9, 1), ("d_term_hierarchy.parent", 8, 1)],
    ],
    "reconcile_nodes": [
        *[
            (1, "publish", 2, 6, False),
            (2, "publish", 2, 5, False),
            (3, "private", 1, 0, False),
        ],
        *[
            (4, "no_revision", 1, 0, True),
            (5, "other_type", 0, 3, True),
            (6, "absent", 1, 0, True),
        ],
    ],
    "reconcile_category_links": [
        *[
            (1, "migrated", 4, 1, 3, 0, 0),
            (2, "migrated", 2, 0, 2, 0, 0),
            (3, "migrated", 2, 0, 0, 2, 0),
        ],
        *[(4, "no_hierarchy", 1, 0, 0, 0, 1), (9, "no_term", 1, 0, 0, 0, 1)],
    ],
    "find_version_drift": [(2, "d_node_revisions", 20, 21, 1)],
    "audit_unknown_codes": [
        ("class", "9", 1, 0),
        ("class", "1x", 1, 1),
        ("major", "", 1, 1),
    ],
    "find_taxonomy_name_clashes": [
        (1, "major", "Law", 2),
        (2, "degree", "GRADUATE ", 2),
    ],
    "validate_attributes": [
        (1, True, None, Decimal(3), MARCH_9, None, Decimal(100), ""),
        (
            2,
            None,
            False,
            None,
            MARCH_1,
            None,
            Decimal("1500.5"),
            "field_expire_value,field_need_value",
        ),
        (5, None, None, None, None, None, None, "field_gpa_value"),
    ],
    "list_authors_to_create": [(7, 2, 1, DAY_1, DAY_3), (0, 1, 1, DAY_2, None)],
    "majors_with_others": [("Law", 2), ("Art", 0), ("Unused", 0), ("Others", 1)],
    "search_listings": [
        ("graduate", "Law", 1, 2, MARCH_1),
        ("graduate", "Law", 2, 1, MARCH_9),
    ],
    "facet_counts": [
        *[
            (degree, *facets, 1)
            for degree in ("graduate", "all")
            for facets in CLASS_AND_NEED_FACETS
        ],
        *[("graduate", "all", "all", 2), ("all", "all", "all", 2)],
    ],
    "deadline_calendar": [
        (1, MARCH_1, 2, 1, Decimal("1600.5")),
        (2, MARCH_1, 2, 1, Decimal("1600.5")),
    ],
    "top_awards_per_category": [
        *[(1, 1, 2, "", Decimal("1500.5")), (1, 2, 1, "Alpha", Decimal(100))],
        *[(2, 1, 2, "", Decimal("1500.5")), (2, 2, 1, "Alpha", Decimal(100))],
    ],
    "category_cooccurrence": [(1, 2, 2, 2 / 3)],
    "related_posts": [(1, 2, 1.0, 1), (2, 1, 1.0, 1)],
    "attribute_change_log": [
        (11, "field_need_value", 1, 10, "0", "1"),
        (11, "field_gpa_value", 1, 10, "3.50", "3.00"),
        (11, "field_deadline_value", 1, 10, None, "2017-03-09T00:00:00"),
        (11, "field_expire_value", 1, 10, None, ""),
    ],
    "major_change_log": [
        *[(1, 10, "Art", "added"), (1, 10, "Law", "added"), (1, 11, "Art", "removed")],
        *[(2, 20, "Law", "added"), (3, 29, "Art", "added"), (3, 30, "Art", "removed")],
    ],
    "migrate_revision_history": [
        *[
            (10, 1, 1, DAY_2, DAY_1, False, "a", True),
            (11, 1, 2, DAY_1, None, True, "a", False),
        ],
        *[
            (20, 2, 1, DAY_1, None, True, "", True),
            (21, 2, 2, None, None, False, "b", True),
        ],
        (30, 3, 1, DAY_1, None, True, "c", True),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("worked"), SITE)


@pytest.fixture(scope="module")
def outcomes(request, spark, site):
    with side_by_side(
        request, lambda job: assert_rows_equal(JOBS[job](spark, site), EXPECTED[job])
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[job].result()


def test_profiles_string_and_numeric_columns(spark, site):
    assert_rows_equal(
        audits.profile_sources(spark, site).filter("column_name IN ('dst', 'changed')"),
        [
            ("d_url_alias", "dst", 7, 1, 1, 1, 1, 2),
            ("d_node", "changed", 5, 1, None, None, None, None),
        ],
    )


def test_matches_long_term_names_at_edit_distance_one(spark, tmp_path):
    long_name = "ab😀" * 40_000 + "z" * 80_000
    names = [
        long_name,
        long_name[:-1],
        f"{long_name[:99_999]}x{long_name[100_000:]}",
        f"ba{long_name[2:]}",
        "Law",
        "LAW ",
        "läw",
        "lwa",
    ]
    site = write_site(
        tmp_path, {TERM_DATA: [(tid, name, "") for tid, name in enumerate(names)]}
    )
    assert_rows_equal(
        audits.find_similar_term_names(spark, site),
        [
            (0, 1, long_name, names[1]),
            (0, 2, long_name, names[2]),
            (4, 6, "law", "läw"),
        ],
    )
