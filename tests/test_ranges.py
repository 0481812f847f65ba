"""Tests for diffing two source snapshots by key range and syncing only the changed ranges."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from rehome.operators.digests import find_differing_ranges, compute_partial_digests
from rehome.operators.membership import MAX_SPANS, id_spans
from rehome.sources.database import embedded_database
from rehome.sources.locations import open_source
from rehome.sources.tables import TERM_NODES
from tests.support import assert_rows_equal, create_df, write_site

WIDTHS = (1000, 10, 1)


def compute_digests(spark, table_name, rows):
    return compute_partial_digests(
        table_name, create_df(spark, "at bigint, a string, b string", rows), col("at")
    )


def ranges_by_brute_force(table_name, previous, current):
    for width in WIDTHS:
        for start in {row[0] // width * width for row in previous + current}:
            row_counts = [
                Counter(row for row in rows if start <= row[0] < start + width)
                for rows in (previous, current)
            ]
            if row_counts[0] != row_counts[1]:
                yield table_name, width, start, row_counts[0].total(), row_counts[
                    1
                ].total()


def test_differing_ranges_match_brute_force(spark):
    rng = random.Random(0)
    common = [(rng.randrange(-9000, 9000), rng.choice("ab"), None) for _ in range(1500)]
    pairs = [
        ([(1, None, "x")], [(1, "x", None)]),
        ([(-1, "", "x")], [(-1, None, "x")]),
        ([(1000, "ab", "c")], [(1000, "a", "bc")]),
        ([(2000, "a", "a")] * 2, [(2000, "b", "b")] * 2),
        (
            [(3000, "a", "")] * 3 + [(3000, "b", "")],
            [(3000, "a", "")] + [(3000, "b", "")] * 3,
        ),
        ([(4001, "a", ""), (4002, "b", "")], [(4001, "b", ""), (4002, "a", "")]),
        ([(2**63 - 1, "x" * 99_999 + "a", "")], [(2**63 - 1, "x" * 99_999 + "A", "")]),
        ([(-20_001, "gone", "")], [(20_000, "new", "")]),
    ]
    previous, current = (
        common + [row for pair in pairs for row in pair[side]] for side in (0, 1)
    )
    rng.shuffle(current)
    tables = {"edited": (previous, current), "same": (previous, previous[::-1])}
    tables |= {"filled": ([], common[:5]), "empty": ([], [])}
    digests = (
        [
            compute_digests(spark, name, snapshots[side])
            for name, snapshots in tables.items()
        ]
        for side in (0, 1)
    )
    ranges_df = find_differing_ranges(*digests, WIDTHS)
    assert_rows_equal(
        ranges_df,
        [
            row
            for name, snapshots in tables.items()
            for row in ranges_by_brute_force(name, *snapshots)
        ],
    )


@pytest.mark.parametrize("widths", [(), (1, 10), (10, 3), (10, 0)])
def test_rejects_range_widths_that_do_not_nest(widths):
    with pytest.raises(ValueError, match="divisor"):
        find_differing_ranges([], [], widths)


@pytest.mark.parametrize(
    "ids", [[None], [5, None], [-(2**63), 0, 2**63 - 1], [i * i for i in range(999)]]
)
def test_id_spans_cover_all_ids_within_span_limit(spark, ids):
    spans = id_spans(create_df(spark, "id bigint", zip(ids)), "id")
    assert len(spans) <= MAX_SPANS and {
        bound for span in spans for bound in span
    } <= set(ids)
    assert all(
        sum(low <= row_id <= high for low, high in spans) == 1
        for row_id in ids
        if row_id is not None
    )


def test_reads_only_spans_containing_requested_ids(spark, tmp_path):
    links = [(nid, 1) for nid in range(1000)]
    ids_df = create_df(spark, "nid bigint", zip([3, 5, 900]))
    file_source = open_source(spark, write_site(tmp_path, {TERM_NODES: links}))
    assert (
        "GreaterThanOrEqual(nid,3)"
        in file_source.read_among(TERM_NODES, "nid", ids_df)
        ._jdf.queryExecution()
        .toString()
    )
    with embedded_database(spark) as database:
        database.load(TERM_NODES, file_source.read(TERM_NODES))
        assert (
            database._read_spans(TERM_NODES, "nid", id_spans(ids_df, "nid")).count()
            == 4
        )
        assert_rows_equal(
            database.read_among(TERM_NODES, "nid", ids_df), [(3, 1), (5, 1), (900, 1)]
        )
        assert database.read_among(TERM_NODES, "nid", ids_df.limit(0)).isEmpty()
