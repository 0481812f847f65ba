"""Tests for jobs with no exact SQL reference, checked against brute-force results within their stated error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from rehome import addresses, audits, listings
from rehome.audits.profiles import JOIN_COLUMNS
from rehome.sources.tables import ALIASES, NODES, REVISIONS, SOURCE_TABLES
from tests.sites import generate_edge_case_site
from tests.support import assert_rows_equal, fetch_rows, sample_site_path, write_site


@pytest.fixture(scope="module", params=["sample", "awkward"])
def site(request, tmp_path_factory):
    if request.param == "sample":
        return sample_site_path("sf0.01")
    return write_site(tmp_path_factory.mktemp("awkward"), generate_edge_case_site())


def test_approx_cardinalities_are_within_error_bounds(spark, site):
    estimates = audits.approx_source_cardinalities(spark, site).collect()
    assert len(estimates) == sum(len(table.columns) for table in SOURCE_TABLES)
    for table, column, non_null_count, estimate in estimates:
        ((expected_count, distinct_count),) = fetch_rows(
            site, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert 0 < estimate <= non_null_count == expected_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_heavy_keys_are_within_error_bounds(spark, site):
    estimates = audits.approx_heavy_keys(spark, site).collect()
    for table, column in JOIN_COLUMNS:
        exact_counts = dict(
            fetch_rows(
                site,
                f"SELECT {column}::VARCHAR, count({column}) FROM {table.name} GROUP BY ALL",
            )
        )
        total = sum(exact_counts.values())
        heavy_keys = {
            row.key_value: row
            for row in estimates
            if row.source_column == f"{table.name}.{column}"
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        } <= set(heavy_keys)
        for key, row in heavy_keys.items():
            assert row.total_rows == total and exact_counts[key] >= 0.008 * total
            assert abs(row.estimated_rows - exact_counts[key]) <= 0.001 * total


def test_approx_body_size_quantiles_are_within_error_bounds(spark, site):
    sizes_by_type = dict(
        fetch_rows(
            site,
            """SELECT coalesce(type, 'unknown'), list_sort(list(strlen(body)))
               FROM d_node_revisions LEFT JOIN d_node USING (nid) WHERE body IS NOT NULL GROUP BY ALL""",
        )
    )
    quantiles = audits.approx_body_size_quantiles(spark, site).collect()
    expected = [
        (node_type, pct, len(sizes_by_type[node_type]))
        for node_type in sizes_by_type
        for pct in (50, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in quantiles], expected)
    for node_type, pct, revision_count, size in quantiles:
        assert size in sizes_by_type[node_type]
        assert (
            bisect_right(sizes_by_type[node_type], size)
            >= (pct - 0.5) / 100 * revision_count
        )
        assert (
            bisect_left(sizes_by_type[node_type], size)
            <= (pct + 0.5) / 100 * revision_count
        )


@pytest.mark.parametrize("iterations", [3, 20])
def test_page_rank_matches_reference_implementation(spark, site, iterations):
    bodies = dict(
        fetch_rows(
            site,
            "SELECT n.nid, coalesce(body, '') FROM d_node n LEFT JOIN d_node_revisions USING (vid)",
        )
    )
    out_links = {
        nid: {int(target) for target in re.findall(r'href="/node/([0-9]{1,18})"', body)}
        & (bodies.keys() - {nid})
        for nid, body in bodies.items()
    }
    scores = dict.fromkeys(bodies, 1 / len(bodies))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            bodies,
            sum(scores[nid] for nid in bodies if not out_links[nid]) / len(bodies),
        )
        for nid, targets in out_links.items():
            for target in targets:
                contributions[target] += scores[nid] / len(targets)
        scores = {nid: 0.15 / len(bodies) + 0.85 * contributions[nid] for nid in bodies}

    ranked = addresses.rank_nodes_by_links(spark, site, iterations=iterations).collect()
    in_degrees = Counter(target for targets in out_links.values() for target in targets)
    assert_rows_equal(
        [row[:3] for row in ranked],
        [(nid, in_degrees[nid], len(out_links[nid])) for nid in bodies],
    )
    assert {row.nid: row.score for row in ranked} == pytest.approx(scores, rel=1e-9)


def test_related_posts_approximate_exact_top_k(spark, site):
    pairs = fetch_rows(
        site,
        """WITH sized AS (SELECT *, count(*) OVER (PARTITION BY nid) AS size
                          FROM category_links WHERE nid IN (SELECT nid FROM published))
           SELECT a.nid, b.nid, count(*) / (a.size + b.size - count(*)) AS similarity,
                  row_number() OVER (PARTITION BY a.nid ORDER BY similarity DESC) <= 5
           FROM sized a JOIN sized b ON a.tid = b.tid AND a.nid <> b.nid GROUP BY a.nid, b.nid, a.size, b.size""",
    )
    exact_similarities = {(a, b): similarity for a, b, similarity, _ in pairs}
    top_k_similarities = [
        similarity for _, _, similarity, is_top_k in pairs if is_top_k
    ]
    related = listings.related_posts(spark, site).collect()
    assert all(
        row.similarity == exact_similarities[row.id, row.related_id] for row in related
    )
    assert len(related) == len(top_k_similarities) and sum(
        row.similarity for row in related
    ) >= 0.97 * sum(top_k_similarities)


def test_stratified_sample_is_exactly_sized_uniform_and_deterministic(spark, tmp_path):
    ids = range(1, 12_001)
    site_data = {
        NODES: [
            (nid, nid, 0, "scholarship", "", None if nid % 100 == 0 else 1, 0, 0)
            for nid in ids
        ],
        REVISIONS: [(nid, "", "", nid, 0, 0) for nid in ids],
        ALIASES: [
            (f"node/{nid}", None if nid % 11 == 0 else "") for nid in [*ids, *ids]
        ],
    }
    sample = audits.sample_posts_for_review(
        spark, write_site(tmp_path / "forward", site_data)
    ).collect()
    reversed_site = write_site(
        tmp_path / "backward", {table: rows[::-1] for table, rows in site_data.items()}
    )
    assert_rows_equal(audits.sample_posts_for_review(spark, reversed_site), sample)

    strata = {
        nid: ("private" if nid % 100 == 0 else "publish", nid % 11 != 0) for nid in ids
    }
    assert all(strata[row.id] == row[1:3] for row in sample) and len(
        {row.id for row in sample}
    ) == len(sample)
    expected_counts = {
        (*stratum, size): math.ceil(size / 50)
        for stratum, size in Counter(strata.values()).items()
    }
    assert Counter(row[1:] for row in sample) == expected_counts
    assert 0.4 < sum(row.id <= len(ids) / 2 for row in sample) / len(sample) < 0.6
