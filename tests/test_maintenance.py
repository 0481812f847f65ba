"""Tests for the output and idempotency of jobs that write or modify target tables."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from rehome import audits, history, listings, maintenance, migration
from rehome.audits.values import ATTRIBUTE_QUARANTINE
from rehome.history.revisions import PRUNED_REVISIONS
from rehome.listings.search import SEARCH_CATALOG
from rehome.maintenance.posts import SYNCED_POSTS, append_attributes, purge_attributes
from rehome.maintenance.terms import TERM_SURVIVORS
from rehome.sources.exports import export_json
from rehome.sources.folders import FolderStore
from rehome.sources.tables import (
    FIELDS,
    NODES,
    POSTMETA,
    POSTS,
    TAXONOMY,
    TERMS,
    TERM_DATA,
    TERM_NODES,
)
from tests.sites import THREE_NODE_SITE
from tests.support import assert_rows_equal, create_df, write_site


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("source"), THREE_NODE_SITE)


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, tmp_path / "target")


def test_upsert_terms_is_idempotent(spark, source, store):
    for new_term_action in ("inserted", "replaced"):
        actions_df = maintenance.upsert_terms(spark, source, store).select(
            "term_id", "action"
        )
        assert_rows_equal(
            actions_df, [(10, "replaced"), (20, new_term_action), (40, "kept")]
        )
        stored_df = store.read(TERMS).drop("name")
        assert_rows_equal(
            stored_df,
            [(10, "law_", 0), (20, "arts_and_media_and_design", 0), (40, "grad", 0)],
        )


def test_missing_terms_are_added_once(spark, source, store):
    maintenance.add_missing_terms(spark, source, store)
    assert maintenance.add_missing_terms(spark, source, store).isEmpty()
    added = enumerate(
        [
            "Arts, Media & Design",
            "Law (Main)",
            "Professional",
            "Undergraduate",
            "Unused",
        ],
        start=41,
    )
    assert_rows_equal(
        store.read(TERMS).select("term_id", "name"),
        [(10, "Old law"), (40, "GRADUATE "), *added],
    )


def test_retag_as_category_is_idempotent(spark, source, store):
    for _ in range(2):
        maintenance.retag_as_category(spark, source, store)
        assert_rows_equal(
            store.read(TAXONOMY),
            [(1, 10, "category", "", 0, 0), (2, 40, "category", "", 0, 0)],
        )


def test_sync_applies_inserts_updates_and_deletes_idempotently(spark, source, store):
    existing_df = create_df(
        spark,
        "id bigint, vid bigint, post_content string",
        [(1, 10, "old"), (9, 90, "removed")],
    )
    store.replace(SYNCED_POSTS, existing_df)
    expected = [
        (1, 11, "<p>A</p><p>&nbsp;</p>"),
        (2, 21, '<p class="italic">&nbsp;</p>B'),
    ]
    for actions in (
        [(1, "update"), (2, "insert"), (9, "delete")],
        [(1, "keep"), (2, "keep")],
    ):
        assert_rows_equal(
            maintenance.sync_posts(spark, source, store).select("id", "action"), actions
        )
        assert_rows_equal(store.read(SYNCED_POSTS), expected)


def test_expiry_updates_only_the_status_of_migrated_posts(spark, tmp_path, store):
    fields = [
        (nid, nid, None, None, None, None, None, "2018-06-01T23:59:59")
        for nid in (1, 2)
    ]
    source = write_site(tmp_path / "source", THREE_NODE_SITE | {FIELDS: fields})
    posts = migration.migrate_posts(spark, source, store).collect()
    for run_date, unpublished in (
        ("2018-06-01", []),
        ("2018-06-02", [(1,)]),
        ("2018-06-02", []),
    ):
        report_df = maintenance.expire_posts(spark, source, store, run_date)
        assert_rows_equal(report_df.filter("unpublished").select("id"), unpublished)
    assert_rows_equal(store.read(POSTS), [(*post[:-1], "private") for post in posts])


def test_purge_preserves_other_rows_including_nulls_and_duplicates(spark, store):
    other_rows = [(1, "field_need_value", None)] * 2
    staged_df = create_df(
        spark,
        "meta_value string, meta_key string, post_id bigint",
        [("1", "field_class_value", 1)],
    )
    append_attributes(
        store,
        [
            staged_df,
            create_df(
                spark, "post_id bigint, meta_key string, meta_value string", other_rows
            ),
        ],
    )
    assert_rows_equal(
        purge_attributes(spark, store),
        [
            ("field_class_value", 1, 0),
            ("field_degrees_value", 0, 0),
            ("field_majors_value", 0, 0),
        ]
        + [("field_need_value", 2, 2)],
    )
    assert_rows_equal(store.read(POSTMETA), other_rows)


def test_merge_maps_every_term_to_its_surviving_term(spark, tmp_path, store):
    terms = [(1, "Law ", ""), (2, "law", ""), (3, " ", ""), (4, " ", ""), (5, None, "")]
    source = write_site(
        tmp_path / "source",
        {TERM_DATA: terms, TERM_NODES: [(1, 1), (1, 2), (1, 2), (1, 9), (2, 5)]},
    )
    assert_rows_equal(
        maintenance.merge_duplicate_terms(spark, source, store),
        [(1, 1, "Law ", 2), (2, 5, None, 1)],
    )
    assert_rows_equal(
        store.read(TERM_SURVIVORS).drop("name"),
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)],
    )


def test_prune_old_revisions_is_idempotent(spark, source, store):
    for _ in range(2):
        history.prune_old_revisions(spark, source, store)
    tiers_df = store.read(PRUNED_REVISIONS).select("vid", "tier")
    assert_rows_equal(
        tiers_df, [(10, "archive"), (11, "kept"), (21, "kept"), (31, "kept")]
    )


def test_unparseable_values_are_quarantined(spark, tmp_path, store):
    source = write_site(
        tmp_path / "source", {FIELDS: [(1, 1, "yes", "", None, "TBA", "$1,500", None)]}
    )
    (result,) = audits.validate_attributes(spark, source, store).collect()
    assert result.bad_fields == "field_deadline_value,field_need_value"
    assert_rows_equal(
        store.read(ATTRIBUTE_QUARANTINE),
        [(1, "field_need_value", "yes"), (1, "field_deadline_value", "TBA")],
    )


def test_export_overwrites_previous_documents_only_on_success(spark, source, tmp_path):
    published = [(*node[:5], 1, *node[6:]) for node in THREE_NODE_SITE[NODES]]
    previous_df = listings.export_search_catalog(
        spark,
        write_site(tmp_path / "a", THREE_NODE_SITE | {NODES: published}),
        tmp_path,
    )
    folder = str(tmp_path / SEARCH_CATALOG.name)
    with pytest.raises(SparkRuntimeException, match="stop"):
        export_json(
            SEARCH_CATALOG,
            previous_df.withColumn("title", raise_error("stop").cast("string")),
            folder,
        )
    assert_rows_equal(
        spark.read.json(folder).select("id", "title"), [(1, "Alpha"), (2, "Beta")]
    )

    listings.export_search_catalog(spark, source, tmp_path)
    document = (
        '{"id":1,"title":"Alpha","category_ids":[10],"degrees":["Graduate"],"classes":["Graduate Student"],'
        '"majors":["Major 1"],"need":"1","gpa":3.50,"award":"500","deadline":"2018-03-01"}'
    )
    assert_rows_equal(spark.read.text(folder, recursiveFileLookup=True), [(document,)])


def test_reexport_can_increase_partition_count(spark, tmp_path):
    table = SEARCH_CATALOG.narrowed("id")
    for partitions, expected_file_count in ((2, 2), (7, 8), (3, 8)):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        exported_df = export_json(
            replace(table, key=("id",)), session.range(10 * partitions), str(tmp_path)
        )
        assert_rows_equal(exported_df, zip(range(10 * partitions)))
        assert len(list(tmp_path.glob("documents-*"))) == expected_file_count
