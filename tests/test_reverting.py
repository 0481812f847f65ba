"""Tests for writing and applying change files and reverting batches, across all target types."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from rehome.maintenance import apply_change_files, revert_batch, write_change_files
from rehome.maintenance.batches import Batch, apply_batches
from rehome.maintenance.change_files import build_change_requests
from rehome.maintenance.reverting import RevertConflictError
from rehome.operators.changes import deletes, inserts, record, updates
from rehome.operators.undo import undo_log_table, plan_revert, build_undo_log
from rehome.sources.folders import FolderStore
from rehome.sources.locations import open_editor
from rehome.sources.tables import POSTMETA, RELATIONSHIPS, TERMS
from tests.stores import (
    Scenarios,
    create_tables,
    execute,
    get_store_location,
    overwrite_table,
    create_literal_df,
    stopping,
)
from tests.support import assert_rows_equal, create_df, side_by_side, watching_writes

SCENARIOS = Scenarios()

SHIFT_LINKS = Batch(
    "shift",
    lambda editor: {
        RELATIONSHIPS: updates(
            editor.read(RELATIONSHIPS).filter("object_id < 9"),
            {"term_taxonomy_id": expr("term_taxonomy_id + 10")},
        )
    },
)


def random_attributes(seed, count=60):
    rng = random.Random(seed)
    choices = ([None, 1, 1, 1, *range(2, 12)], "ab", [None, "", "x", "X", "x "])
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


def select_outcomes(report_df):
    return report_df.select("id", "outcome", "restored", "removed")


@SCENARIOS.on()
def shipped_changes_give_the_prepared_site_and_are_taken_back(store, folder):
    spark = store.spark
    prepared_store = FolderStore(store.spark, folder / "prepared")
    feed_path = folder / "feed"
    before = {
        POSTMETA: random_attributes(0),
        TERMS: [(1, "Law", "law", 0), (2, "Art", "art", 0), (2, "Arts", None, 1)],
    }
    after = {
        POSTMETA: before[POSTMETA][:40] + random_attributes(1, 15),
        TERMS: [(2, "Art", "art", 0), (3, "", "", 0)],
    }
    for table in before:
        overwrite_table(store, table, before[table])
        overwrite_table(prepared_store, table, after[table])
    write_change_files(spark, prepared_store, store, feed_path, "spring")
    with pytest.raises(ValueError, match="already has"):
        write_change_files(spark, prepared_store, store, feed_path, "spring")
    apply_change_files(spark, feed_path, store, reversible=True)
    for table, rows in after.items():
        assert_rows_equal(store.read(table), rows)

    report_rows = revert_batch(spark, store, "spring").collect()
    assert_rows_equal(
        revert_batch(spark.newSession(), get_store_location(store), "spring"),
        report_rows,
    )
    for table, rows in before.items():
        assert_rows_equal(store.read(table), rows)


@SCENARIOS.on()
def later_edits_are_never_lost(store, _):
    overwrite_table(
        store, RELATIONSHIPS, [(1, 1), (1, 11), (2, 1), (2, 2), (3, 1), (4, 1), (9, 1)]
    )
    apply_batches(store.spark, store, [SHIFT_LINKS], reversible=True)
    # Delete an updated link from post 2, re-add post 3's original link, and add an unrelated link to post 4.
    edited_rows = [(1, 11), (1, 21), (2, 12), (3, 11), (3, 1), (4, 11), (4, 5), (9, 1)]
    open_editor(store.spark, store).replace(
        RELATIONSHIPS, create_literal_df(store.spark, RELATIONSHIPS, edited_rows)
    )
    with pytest.raises(RevertConflictError):
        revert_batch(store.spark, store, "shift")
    assert_rows_equal(store.read(RELATIONSHIPS), edited_rows)

    report_df = revert_batch(store.spark, store, "shift", skip_edited=True)
    skipped = [(2, "edited_since", 0, 0), (3, "edited_since", 0, 0)]
    assert_rows_equal(
        select_outcomes(report_df),
        [(1, "reverted", 2, 2), *skipped, (4, "reverted", 1, 1)],
    )
    assert_rows_equal(
        store.read(RELATIONSHIPS),
        [(1, 1), (1, 11), (2, 12), (3, 11), (3, 1), (4, 1), (4, 5), (9, 1)],
    )


@SCENARIOS.on("folder", "catalog")
def a_stopped_revert_restores_no_row_twice(store, _):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        *[(post_id, "b", "y") for post_id in range(30)],
    ]
    overwrite_table(
        store,
        replace(POSTMETA, partition_by=() if store.keeps_versions else ("meta_key",)),
        rows,
    )
    purge_batch = Batch(
        "purge",
        lambda editor: {
            POSTMETA: deletes(editor.read(POSTMETA).filter("meta_key = 'a'"))
        },
    )
    apply_batches(store.spark, store, [purge_batch], reversible=True)
    assert store.read(undo_log_table(POSTMETA)).count() == 3
    with stopping(store, "_take_step", after=True):
        revert_batch(store.spark, store, "purge")
    assert_rows_equal(
        select_outcomes(revert_batch(store.spark, get_store_location(store), "purge")),
        [(1, "reverted", 2, 0)],
    )
    assert_rows_equal(store.read(POSTMETA), rows)


@SCENARIOS.on("database")
def rows_that_the_database_numbered_are_taken_back(store, _):
    identity_column = "meta_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
    create_tables(
        store,
        [
            f"wp_postmeta ({identity_column}, post_id BIGINT, meta_key VARCHAR(9), meta_value VARCHAR(4))"
        ],
    )
    execute(
        store,
        "INSERT INTO wp_postmeta (post_id, meta_key, meta_value) VALUES (1, 'a', 'old')",
    )
    new_rows_df = create_literal_df(
        store.spark, POSTMETA, [(1, "a", "too long"), (2, "a", None)]
    )
    insert_batch = Batch(
        "add", lambda editor: {POSTMETA: inserts(editor.fit(POSTMETA, new_rows_df))}
    )
    apply_batches(store.spark, store, [insert_batch], reversible=True)
    assert_rows_equal(
        select_outcomes(revert_batch(store.spark, store, "add")),
        [(1, "reverted", 0, 1), (2, "reverted", 0, 1)],
    )
    assert_rows_equal(store.read(store.describe(POSTMETA)), [(1, 1, "a", "old")])


@SCENARIOS.on("folder")
def only_a_reversible_batch_is_taken_back(store, _):
    overwrite_table(store, RELATIONSHIPS, [])
    apply_batches(
        store.spark, store, [SHIFT_LINKS._replace(name="idle")], reversible=True
    )
    assert revert_batch(store.spark, store, "idle").collect() == []
    overwrite_table(store, RELATIONSHIPS, [(1, 1)])
    with pytest.raises(ValueError, match="no batch"):
        revert_batch(store.spark, store, "shift")
    apply_batches(store.spark, store, [SHIFT_LINKS])
    with pytest.raises(ValueError, match="reversible"):
        revert_batch(store.spark, store, "shift")


@pytest.fixture(scope="module")
def outcomes(request, spark, as_if_large, tmp_path_factory):
    folders = {job: tmp_path_factory.mktemp("reverting") for job in SCENARIOS}
    with side_by_side(request, lambda job: job.run(spark, folders[job])) as futures:
        yield futures


@pytest.mark.parametrize("job", SCENARIOS, ids=str)
def test_scenario(outcomes, job):
    outcomes[job].result()


def test_change_requests_include_only_changed_keys(spark, as_if_large):
    rows = random_attributes(2, 35)
    for current, desired in ((rows[:25], rows[10:]), ([], rows), (rows, []), ([], [])):
        check_requests(spark, current, desired)


def check_requests(spark, current, desired):
    expected = []
    for key in {row[:2] for row in current + desired}:
        old, new = (
            [row for row in rows if row[:2] == key] for rows in (current, desired)
        )
        if Counter(old) != Counter(new):
            expected += [
                (*row, "replace" if old and len(new) == 1 else "append") for row in new
            ]
            expected += [(*key, None, "delete")] if old and len(new) != 1 else []
    dfs = (
        create_df(spark, "post_id bigint, meta_key string, meta_value string", rows)
        for rows in (current, desired)
    )
    assert_rows_equal(build_change_requests(*dfs, POSTMETA.key), expected)


def test_plan_revert_matches_on_raw_keys_including_null(spark):
    for edited_id in (None, 2):
        check_reversal(spark, edited_id)


def check_reversal(spark, edited_id):
    def create_links_df(rows):
        return create_df(spark, "object_id bigint, term_taxonomy_id bigint", rows)

    ids = [None, 1, 2]
    before_df = create_links_df([(post_id, 1) for post_id in ids])
    undo_log = build_undo_log(
        before_df,
        record(RELATIONSHIPS, updates(before_df, {"term_taxonomy_id": lit(11)})),
    )
    with watching_writes() as writes:
        plan = plan_revert(
            RELATIONSHIPS,
            create_links_df(
                [(post_id, 11) for post_id in ids if post_id != edited_id]
                + [(11, None)]
            ),
            undo_log,
        )
    assert not any("json" in text.lower() for text, _ in writes)
    assert_rows_equal(
        plan.outcomes, [(post_id, post_id != edited_id, 1, 1) for post_id in ids]
    )
    assert_rows_equal(
        plan.held, [(post_id, 11) for post_id in ids if post_id != edited_id]
    )
    assert_rows_equal(
        plan.wanted, [(post_id, 1) for post_id in ids if post_id != edited_id]
    )


def test_change_requests_avoid_extra_copy_of_short_rows_and_preserve_long_rows(spark):
    texts = [None, "", "é" * 15, "x" * 31, "é" * 16, "x" * 32, "x" * 500]
    current = [(post_id, "a", text) for post_id, text in enumerate(texts)]
    desired = [
        (post_id, key, text)
        for post_id, text in enumerate(reversed(texts))
        for key in "ab"
    ]
    with watching_writes() as writes:
        check_requests(spark, current, desired)
    assert len(writes) == 1 and "json" not in writes[0][0].lower()
