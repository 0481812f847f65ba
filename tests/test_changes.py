"""Tests for computing row-level changes between two tables and applying them to a table."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rehome.operators import changes, reshape
from rehome.operators.changes import (
    deletes,
    differences,
    record,
    updates,
    upserts,
    apply_row_changes,
)
from rehome.schema import Table, columns
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    watching_writes,
)

NOTES = Table("notes", columns(id="bigint", text="string", tag="string"), key=("id",))


def create_notes_df(spark, rows):
    return create_df(spark, "id bigint, text string, tag string", rows).coalesce(2)


def random_rows(rng, count):
    texts = [None, "", "a", "A", "a "]
    return [
        (rng.choice([None, *range(60)]), rng.choice(texts), rng.choice(texts[:2]))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "key, broadcast_digests", [(["id"], changes.BROADCAST_DIGESTS), ([], 0)]
)
def test_applying_diff_produces_desired_multiset(
    spark, monkeypatch, key, broadcast_digests
):
    monkeypatch.setattr(changes, "BROADCAST_DIGESTS", broadcast_digests)
    rng = random.Random(0)
    common = random_rows(rng, 200)
    existing, desired = (common + random_rows(rng, 50) for _ in range(2))
    changeset = record(
        NOTES,
        differences(
            create_notes_df(spark, existing), create_notes_df(spark, desired), key
        ),
    )
    assert_rows_equal(
        apply_row_changes(create_notes_df(spark, existing), changeset), desired
    )
    existing_counts = Counter(existing)
    desired_counts = Counter(desired)
    expected_old_rows = [
        row for row in existing if existing_counts[row] != desired_counts[row]
    ]
    assert_rows_equal(
        changeset.rows.filter("old IS NOT NULL").select("old.*"), expected_old_rows
    )
    assert bool(changeset.updated) == bool(key)


def test_update_preserves_columns_excluded_from_comparison(spark):
    existing = [(1, "a", "own"), (2, "b", "own"), (3, "c", "own")]
    desired = [(1, "a", ""), (2, "B", ""), (4, "d", "")]
    changeset = record(
        NOTES,
        differences(
            create_notes_df(spark, existing),
            create_notes_df(spark, desired),
            ["id"],
            ["id", "text"],
        ),
    )
    assert_rows_equal(
        changeset.rows,
        [(existing[1], (2, "B", "own")), (existing[2], None), (None, desired[2])],
    )
    assert changeset[2:] == (1, 1, 1, ("text",))


def test_upsert_leaves_one_row_per_batch_key(spark):
    existing = [
        (1, "same", None),
        (2, "old", None),
        (3, "twice", None),
        (3, "twice", None),
        (4, "kept", None),
    ]
    batch = [(1, "same", None), (2, None, "new"), (3, "once", None), (5, "added", None)]
    changeset = record(
        NOTES,
        upserts(
            create_notes_df(spark, existing), create_notes_df(spark, batch), ["id"]
        ),
    )
    assert changeset[2:] == (2, 1, 2, ("text", "tag"))
    assert_rows_equal(
        apply_row_changes(create_notes_df(spark, existing), changeset),
        [*batch, existing[-1]],
    )


def test_update_evaluates_assignments_on_old_row_and_skips_no_ops(spark):
    swapped_df = updates(
        create_notes_df(spark, [(1, "a", None), (2, "b", "b")]),
        {"text": col("tag"), "tag": col("text")},
    )
    assert_rows_equal(
        record(NOTES, swapped_df).rows, [((1, "a", None), (1, None, "a"))]
    )


@pytest.mark.parametrize("broadcast_digests", [0, changes.BROADCAST_DIGESTS])
def test_deletes_short_rows_without_json_serialization(
    spark, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(changes, "BROADCAST_DIGESTS", broadcast_digests)
    deleted = [(1, "a", None), (None, None, None), (2, "x" * 40, "")]
    retained = [(1, None, "a"), (1, "A", None), (None, "", None), (2, "x" * 41, "")]
    result_df = apply_row_changes(
        create_notes_df(spark, deleted + retained),
        record(NOTES, deletes(create_notes_df(spark, deleted))),
    )
    assert "json" not in get_physical_plan(result_df).lower()
    assert_rows_equal(result_df, retained)


def test_link_table_diff_uses_one_shuffle_and_no_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_AT_ONCE", 2)
    unchanged = [(1, 1), (None, 2)]
    deleted = [(2, None), *[(3, 3)] * 5]
    inserted = [(None, None), *[(3, 3)] * 4]
    existing_df, desired_df = (
        create_df(spark, "post bigint, term bigint", unchanged + rows)
        for rows in (deleted, inserted)
    )
    with watching_writes() as writes:
        diff_df = differences(existing_df, desired_df, ["post", "term"])
    assert not writes and get_physical_plan(diff_df).count("hashpartitioning") == 1
    assert_rows_equal(
        diff_df, [*[(row, None) for row in deleted], *[(None, row) for row in inserted]]
    )


def test_row_digest_preserves_column_boundaries(spark):
    long_text = "x" * 40
    existing = [
        (1, "ab", ""),
        (2, None, long_text),
        (3, "-", None),
        (4, long_text, long_text),
    ]
    desired = [
        (1, "a", "b"),
        (2, long_text, None),
        (3, None, "-"),
        (4, long_text, long_text),
    ]
    assert_rows_equal(
        differences(
            create_notes_df(spark, existing), create_notes_df(spark, desired), ["id"]
        ),
        zip(existing[:3], desired[:3]),
    )
