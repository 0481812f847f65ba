"""Tests for truncating and clamping values that exceed their column limits."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from rehome import migration
from rehome.functions.limits import (
    clamp,
    cut_to_bytes,
    cut_to_utf16_units,
    decimal_range,
    integer_range,
)
from rehome.migration.coercion import COERCED_VALUES
from rehome.operators.keys import DuplicateKeyError
from rehome.sources.tables import NODES, POSTS, TAXONOMY, TERM_DATA, TERM_NODES
from tests.sites import THREE_NODE_SITE
from tests.stores import Scenarios, create_tables
from tests.support import assert_rows_equal, create_df, side_by_side, write_site

OVERSIZED_VALUES_SITE = THREE_NODE_SITE | {
    NODES: [
        (1, 11, 2**63 - 1, "scholarship", "a😀😀", 1, 0, 0),
        (2, 21, -40_000, "scholarship", "éé ", 1, 0, 0),
    ],
    TERM_DATA: [(10, "Law", "学部 of law")],
    TERM_NODES: [(nid, 10) for nid in range(200)],
}

SCENARIOS = Scenarios()


def test_truncates_strings_at_code_point_boundaries(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(" é学😀", repeat=length)
    ]
    cases = [(cut_to_bytes, "utf-8", 1), (cut_to_utf16_units, "utf-16-be", 2)]
    truncated_df = create_df(spark, "text string", zip([*texts, None])).select(
        *[
            truncate(col("text"), limit)
            for truncate, _, _ in cases
            for limit in range(9)
        ]
    )
    expected = [
        [
            text.encode(codec)[: unit_bytes * limit].decode(codec, "ignore")
            for _, codec, unit_bytes in cases
            for limit in range(9)
        ]
        for text in texts
    ]
    assert_rows_equal(truncated_df, [*expected, [None] * 18])


def test_clamps_numbers_to_type_range(spark):
    max_bigint = 2**63 - 1
    max_decimal = Decimal("9.99")
    cases = {
        "5": (5, 5, Decimal(5)),
        "-129": (-128, 0, -max_decimal),
        str(max_bigint): (127, max_bigint, max_decimal),
        "9" * 30: (127, None, max_decimal),
        "9.999": (None, None, max_decimal),
        **dict.fromkeys(("many", "NaN", None), (None, None, None)),
    }
    limits = {
        "tinyint": integer_range(8),
        "bigint": integer_range(64, True),
        "decimal(3,2)": decimal_range(3, 2),
    }
    clamped_cols = [clamp(col("value"), dtype, *limits[dtype]) for dtype in limits]
    assert_rows_equal(
        create_df(spark, "value string", zip(cases)).select("value", *clamped_cols),
        [(v, *cases[v]) for v in cases],
    )


@SCENARIOS.on("database")
def a_database_tells_its_own_limits(store, folder):
    text_columns = ", ".join(
        f"post_{name} CLOB" for name in ("content", "excerpt", "name", "type", "status")
    )
    timestamp_columns = "post_date TIMESTAMP, post_modified TIMESTAMP"
    id_columns = "term_taxonomy_id INT, term_id INT, parent INT"
    create_tables(
        store,
        [
            f"wp_posts (id INT PRIMARY KEY, post_author SMALLINT, post_title VARCHAR(4), {text_columns}, {timestamp_columns})",
            f'wp_term_taxonomy ({id_columns}, taxonomy VARCHAR(32), description CLOB(4), "count" DECIMAL(2, 0))',
        ],
    )
    source = write_site(folder / "source", OVERSIZED_VALUES_SITE)
    assert_rows_equal(
        migration.coerce_site_into_target(store.spark, source, store),
        [
            (POSTS.name, "post_author", 1, "", "", "32767", 2**63 - 2**15),
            (POSTS.name, "post_author", 2, "", "", "-32768", -7232),
            (POSTS.name, "post_title", 1, "", "", "a😀", 4),
            (TAXONOMY.name, "description", 10, "category", "Law", "学部 o", 5),
            (TAXONOMY.name, "count", 10, "category", "Law", "99", 101),
        ],
    )
    assert ("category", 10, "Law", 99) in migration.recount_terms(
        store.spark, source, store
    ).collect()


@SCENARIOS.on("folder")
def limits_can_be_stated_for_any_column(store, folder):
    source = write_site(folder / "source", OVERSIZED_VALUES_SITE)
    max_bytes = {
        "wp_posts.post_title": 5,
        "wp_postmeta.meta_value": 10,
        "wp_terms.name": 16,
    }
    migration.coerce_site_into_target(
        store.spark, source, store, max_bytes, {"wp_term_taxonomy.count": [0, 150]}
    )
    expected_coercions = [
        (POSTS.name, "post_title", 1, "", "", "a😀", 4),
        ("wp_postmeta", "meta_value", 2, "", "field_expire_value", "2018-06-01", 9),
        ("wp_terms", "name", 0, "class", "High School Senior", "High School Seni", 2),
        (TAXONOMY.name, "count", 10, "category", "Law", "150", 50),
    ]
    assert_rows_equal(store.read(COERCED_VALUES), expected_coercions)
    with pytest.raises(ValueError, match="wp_posts.id"):
        migration.coerce_site_into_target(
            store.spark, source, store, {"wp_posts.id": 1}
        )
    with pytest.raises(DuplicateKeyError):
        migration.coerce_site_into_target(
            store.spark, source, store, ranges={"wp_posts.id": [0, 1]}
        )
    assert_rows_equal(
        store.read(POSTS).select("id", "post_title"), [(1, "a😀"), (2, "éé ")]
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folders = {scenario: tmp_path_factory.mktemp("coercion") for scenario in SCENARIOS}
    with side_by_side(
        request, lambda scenario: scenario.run(spark, folders[scenario])
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", SCENARIOS, ids=str)
def test_scenario(outcomes, job):
    outcomes[job].result()
