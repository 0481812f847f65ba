"""Tests for linking nodes to terms by search index words, with bounded partition sizes."""

import re

from rehome import runtime
from rehome.maintenance import resolve_index_words
from rehome.sources.tables import SEARCH_INDEX, EXISTING_TERMS
from tests.support import assert_rows_equal, get_physical_plan, write_site


def test_deduplication_partition_count_scales_with_index_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 10)
    site_data = {
        SEARCH_INDEX: [
            (nid, word, "node")
            for nid in range(30)
            for word in ("law", "Law ", "art", None)
        ],
        EXISTING_TERMS: [
            (1, "Law", "", 0, 7, "menu"),
            (2, "LAW", "", 0, 8, "menu"),
            (3, "law", "", 0, 9, "tag"),
        ],
    }
    links_df = resolve_index_words(spark, write_site(tmp_path, site_data))
    assert re.search(
        r"hashpartitioning\(object_id#\w+, word#\w+, 13\)", get_physical_plan(links_df)
    )
    assert_rows_equal(
        links_df,
        [
            (nid, *term)
            for nid in range(30)
            for term in ((7, "menu", "Law"), (9, "tag", "law"))
        ],
    )
