"""Tests for key discovery, empty markup detection and name matching, checked against brute-force results."""

import random
import re
import unicodedata
from itertools import combinations

import pyarrow.parquet as pq

from rehome import MigrationConfig, audits, maintenance, migration
from rehome.config import EMPTY_PARAGRAPHS
from rehome.functions.markup import find_empty_elements, strip_empty_elements
from rehome.functions.text import normalize_name, normalize_name_str
from rehome.operators import uniqueness
from rehome.operators.lookups import join_normalized, match_vocabulary
from rehome.operators.uniqueness import find_minimal_keys
from rehome.runtime import run_concurrently
from rehome.sources.tables import (
    HIERARCHY,
    MAJOR_VALUES,
    NODES,
    REVISIONS,
    SEARCH_INDEX,
    SOURCE_TABLES,
    TERM_DATA,
    TERM_NODES,
)
from tests.support import (
    assert_rows_equal,
    fetch_rows,
    create_df,
    sample_site_path,
    write_site,
)


def keys_by_brute_force(column_names, rows):
    distinct_rows, keys = set(rows), {}
    for indices in (
        subset
        for size in range(len(column_names))
        for subset in combinations(range(len(column_names)), size + 1)
    ):
        if not any(set(key) <= set(indices) for key in keys):
            values = [tuple(row[i] for i in indices) for row in distinct_rows]
            if len(set(values)) == len(values):
                keys[indices] = sum(None in value for value in values)
    return [
        (tuple(column_names[i] for i in key), null_count)
        for key, null_count in keys.items()
    ], len(rows) - len(distinct_rows)


def test_minimal_keys_match_brute_force_on_random_tables(spark, monkeypatch):
    monkeypatch.setattr(uniqueness, "SETS_PER_PASS", 7)
    monkeypatch.setattr(uniqueness, "TRIAL_ROWS", 5)
    rng = random.Random(0)
    column_names = ["count", "size", "c0", "x", "y"]
    values = [None, "", "a", "A", "a ", "x" * 40, "x" * 40 + "y"]
    tables = [
        [],
        [("a",) * 5] * 3,
        [
            tuple(values[int(row_idx == col_idx)] for col_idx in range(5))
            for row_idx in range(6)
        ],
    ]
    for num_rows in (2, 6, 12, 25, 60):
        domains = [rng.sample(values, rng.randint(1, 7)) for _ in column_names]
        tables.append([tuple(map(rng.choice, domains)) for _ in range(num_rows)] * 2)
    schema = ", ".join(f"{name} string" for name in column_names)
    for rows, result in zip(
        tables,
        run_concurrently(
            spark,
            lambda rows: find_minimal_keys(create_df(spark, schema, rows)),
            tables,
        ),
    ):
        assert result[:2] == keys_by_brute_force(column_names, rows)


def test_key_search_prunes_low_cardinality_candidates_and_superkeys(spark):
    digit_exprs = [f"id div {3**power} % 3 AS digit_{power}" for power in range(4)]
    result = find_minimal_keys(
        spark.range(81).selectExpr("id", "'constant' AS same", *digit_exprs)
    )
    assert [len(key.columns) for key in result.keys] == [1, 4] and result.counted == [
        6,
        0,
        0,
        1,
    ]


def test_source_keys_match_brute_force_on_sample_site(spark):
    site, expected = sample_site_path("sf0.01"), []
    for table in SOURCE_TABLES:
        data = pq.read_table(f"{site}/{table.name}.parquet").to_pydict()
        keys, duplicate_count = keys_by_brute_force(
            list(data), list(zip(*data.values()))
        )
        expected += [
            (table.name, ",".join(sorted(key)), null_count, duplicate_count)
            for key, null_count in keys
        ]
    assert_rows_equal(audits.discover_source_keys(spark, site), expected)


def test_find_empty_elements_handles_edge_cases(spark):
    long_element = "<p>" + " &nbsp;" * 50_000 + "</p>"
    cases = {
        "<P>\t&NBSP;\u00a0\r\n</p><h1\nclass='x'></H1>": [
            "<P>\t&NBSP;\u00a0\r\n</p>",
            "<h1\nclass='x'></H1>",
        ],
        "<div><p><b></b></p><i> </i><i> </i></div>": [
            "<b></b>",
            "<i> </i>",
            "<i> </i>",
        ],
        "<p>x</p><pre></p><p></pre><p/></p><1></1><p></p ><p>\f</p><p a='<'></p><\u212a></k><p>&nbsp</p>": [],
        long_element + long_element[:-2]: [long_element],
        None: None,
    }
    assert_rows_equal(
        create_df(spark, "html string", zip(cases)).select(
            "html", find_empty_elements("html")
        ),
        cases.items(),
    )


def test_empty_markup_audit_discovers_known_fragments(spark):
    fragments = {
        row.fragment: row
        for row in audits.find_empty_markup(spark, sample_site_path("sf0.01")).collect()
    }
    assert set(EMPTY_PARAGRAPHS) < set(fragments)
    extended_config = MigrationConfig(
        strip_fragments=[*EMPTY_PARAGRAPHS, *sorted(fragments)]
    )
    remaining = (
        audits.find_empty_markup(spark, sample_site_path("sf0.01"), extended_config)
        .groupBy()
        .sum("left_in_posts")
        .first()[0]
    )
    assert remaining < sum(row.left_in_posts for row in fragments.values()) / 4


def test_elements_emptied_by_cleanup_are_counted_per_post(spark, tmp_path):
    nodes = [
        (nid, 1, 7, node_type, "", 1, 0, 0)
        for nid, node_type in enumerate(["scholarship", "scholarship", "page"])
    ]
    revisions = [
        (1, "<div><p>&nbsp;</p></div>" * 2, "", 0, 7, 0),
        (2, "<p>&nbsp;</p>", "", 0, 7, 0),
    ]
    result_df = audits.find_empty_markup(
        spark, write_site(tmp_path, {NODES: nodes, REVISIONS: revisions})
    )
    assert_rows_equal(result_df, [("<p>&nbsp;</p>", 3, 2, 0), ("<div></div>", 0, 0, 4)])


def test_strips_nested_empty_elements_and_preserves_meaningful_markup(spark):
    preserved = (
        "a<b> </b>b<td></td><pre></pre><div\nID = 'map'></div><p name='top'></p>"
    )
    cases = {
        "<div> " * 40 + "<P data-id='1'>&nbsp;</p>" + "</div>" * 40 + "x": "x",
        preserved: preserved,
        "": "",
        None: None,
    }
    stripped_df = create_df(spark, "html string", zip(cases)).select(
        "html", strip_empty_elements("html", ["p", "div"])
    )
    assert_rows_equal(stripped_df, cases.items())


def test_strip_empty_markup_is_idempotent(spark, tmp_path):
    site, expected = sample_site_path("sf0.01"), []
    for post_id, content in fetch_rows(
        site, "SELECT id, post_content FROM target_posts"
    ):
        stripped, removed = content, True
        while removed:
            stripped, removed = re.subn(
                r"(?i)<(p|div|blockquote|h[1-6])( [^<>]*)?>(\s|&nbsp;)*</\1>",
                "",
                stripped,
            )
        expected += [(post_id, stripped, len(content) - len(stripped))] * (
            stripped != content
        )
    assert expected
    assert_rows_equal(maintenance.strip_empty_markup(spark, site, tmp_path), expected)
    assert maintenance.strip_empty_markup(spark, site, tmp_path).isEmpty()


def test_accents_are_dropped_by_canonical_decomposition(spark):
    letters = [
        chr(code_point)
        for code_point in range(0xA0, 0x3100)
        if unicodedata.decomposition(chr(code_point))
    ]
    texts = [
        *letters,
        "Café ",
        "cafe\u0301",
        " Ø ß",
        "한",
        "e \u0301",
        "क\u093c\u093f",
        "",
        "plain",
    ]
    normalized_df = create_df(spark, "text string", zip([*texts, None])).select(
        "text", normalize_name("text", ignore_accents=True)
    )
    assert_rows_equal(
        normalized_df,
        [
            (None, None),
            *[(text, normalize_name_str(text, ignore_accents=True)) for text in texts],
        ],
    )
    assert [normalize_name_str(text, True) for text in texts[-8:-4]] == [
        "cafe",
        "cafe",
        " ø ß",
        "\u1112\u1161\u11ab",
    ]


def test_salted_join_and_vocabulary_match_can_ignore_accents(spark):
    words_df = create_df(spark, "word string", zip(["cafe ", "CAFÈ", " cafe"] * 9))
    names_df = create_df(spark, "name string", [("Café",)])
    joined_df = join_normalized(
        words_df, names_df, ("word", "name"), ["cafe"], ignore_accents=True
    )
    assert_rows_equal(joined_df, [("cafe ", "Café"), ("CAFÈ", "Café")] * 9)
    assert "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        match_vocabulary(names_df, words_df, ("name", "word"), ignore_accents=True),
        [("Café",)],
    )
    assert match_vocabulary(names_df, words_df, ("name", "word")).isEmpty()


def test_collation_audit_and_ignore_accents_setting(spark, tmp_path):
    names = ["Café", "cafe ", "CAFE", " cafe", " ", "\u0301"]
    words = [
        (1, "Café"),
        (1, "café"),
        (2, "CAFÉ "),
        (3, "cafe\u0301"),
        (4, "cafe"),
        (5, ""),
        (6, "\u0300"),
        (7, None),
    ]
    site_data = {
        TERM_DATA: [(tid, name, "") for tid, name in enumerate(names, 1)],
        HIERARCHY: [(tid, 0) for tid in range(1, 7)],
        TERM_NODES: [(1, tid) for tid in range(1, 7)],
        SEARCH_INDEX: [(*word, None) for word in words * 2]
        + [(8, "graduaté", "field_15")],
        MAJOR_VALUES: [(1, 1, "Économie"), (2, 2, "economie")],
    }
    site = write_site(tmp_path, site_data)
    assert_rows_equal(
        audits.compare_name_collations(spark, site)
        .filter("taxonomy = 'category'")
        .drop("taxonomy", "name"),
        [
            (1, 1, 2, 4, 2),
            (2, 0, 1, 4, 1),
            (3, 0, 1, 4, 1),
            (4, 0, 0, 0, 0),
            (5, 0, 0, 0, 0),
            (6, 0, 0, 1, 0),
        ],
    )
    for ignore_accents, expected in (
        (False, [(1, "Économie")]),
        (True, [(1, "economie"), (8, "Graduate")]),
    ):
        links_df = migration.migrate_term_links(
            spark, site, config=MigrationConfig(ignore_accents=ignore_accents)
        )
        assert_rows_equal(
            links_df.filter("taxonomy != 'category'").select("object_id", "name"),
            [*expected, (2, "economie")],
        )
