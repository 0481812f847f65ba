"""Tests for row-level edits to an existing target, including recovery after interruptions and retries."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, expr, lit

from rehome import maintenance, migration
from rehome.operators.changes import deletes, inserts, updates
from rehome.operators.keys import DuplicateKeyError
from rehome.schema import Table, columns
from rehome.sources.database import ConflictError, DatabaseStore
from rehome.sources.dialects import get_dialect
from rehome.sources.editing import TableEditor
from rehome.sources.locations import open_editor
from rehome.sources.tables import POSTMETA, POSTS, RELATIONSHIPS, TAXONOMY, TERMS
from tests.sites import THREE_NODE_SITE
from tests.stores import (
    Scenarios,
    create_tables,
    execute,
    get_store_location,
    overwrite_table,
    create_literal_df,
    stopping,
)
from tests.support import assert_rows_equal, side_by_side, write_site

NOTES = Table(
    "notes",
    columns(id="bigint", text="string", tag="string"),
    key=("id",),
    split_by="id",
)
PARTITIONED_NOTES = replace(NOTES, name="tagged", partition_by=("tag",))

# Synthetic strings that a database collation or a prefix comparison could treat as equal.
NEAR_DUPLICATE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "á",
    "😀",
    "x" * 40_000,
    "x" * 39_999 + "y",
]

SCENARIOS = Scenarios()


def capture_written_rows(db_store):
    """Return a list that accumulates the rows the store writes to the database, excluding marker rows."""
    written_rows = []
    original_insert = db_store._insert

    def spy_insert(table, df):
        written_rows.extend(df.filter("mark IS NULL").drop("mark", "part").collect())
        original_insert(table, df)

    db_store._insert = spy_insert
    return written_rows


def get_file_mtimes(store, table):
    paths = (
        Path(unquote(urlparse(uri).path)) for uri in store.read(table).inputFiles()
    )
    return {path: path.stat().st_mtime_ns for path in paths}


def seed_incomplete_target(store):
    overwrite_table(
        store, TERMS, [(10, "Old law", "old-law", 2), (40, "GRADUATE ", "grad", 0)]
    )
    deadlines = [
        (1, "field_deadline_value", "2018-03-01T00:00:00"),
        (2, "field_deadline_value", None),
    ]
    labels = [(2, "field_class_value", "1")] * 2 + [
        (2, "Field_class_value", "1"),
        (2, "field_class_value ", "1"),
    ]
    overwrite_table(
        store,
        replace(POSTMETA, partition_by=() if store.keeps_versions else ("meta_key",)),
        deadlines + labels,
    )
    overwrite_table(store, RELATIONSHIPS, [(1, 10), (2, 10), (2, 1), (2, 40)])


@SCENARIOS.on()
def edits_find_exactly_their_rows_in_a_table_without_a_key(store, folder):
    rows = [
        (1, text, tag) for text in NEAR_DUPLICATE_STRINGS for tag in ("t", "t", None)
    ] + [(None, "a", "t"), (2, "b", "it's")]
    for table in (NOTES, PARTITIONED_NOTES):
        overwrite_table(store, table, rows)
        editor = TableEditor(store)
        editor.delete(table, col("text").isin("a", "", NEAR_DUPLICATE_STRINGS[-1]))
        editor.update(
            table, {"tag": lit("u")}, expr("text IS NULL OR text = 'A' AND tag = 't'")
        )
        editor.upsert(
            table,
            editor.fit(
                table,
                create_literal_df(store.spark, table, [(2, "B", "t"), (3, "c", "t")]),
            ),
        )
        editor.append(table, create_literal_df(store.spark, table, [(3, "c", "t")] * 2))
        remaining = [
            row
            for row in rows[:-1]
            if row[1] not in ("a", "", NEAR_DUPLICATE_STRINGS[-1])
        ]
        remaining = [
            (row_id, text, "u" if text is None or (text, tag) == ("A", "t") else tag)
            for row_id, text, tag in remaining
        ]
        assert_rows_equal(
            store.read(table), [*remaining, (2, "B", "t"), *[(3, "c", "t")] * 3]
        )


@SCENARIOS.on()
def five_batches_take_effect_once_in_spite_of_stops(store, folder):
    source = write_site(folder / "source", THREE_NODE_SITE)
    spark = store.spark
    seed_incomplete_target(store)
    for batch_name, fail_after in (("append", True), ("purge", False), ("remap", True)):
        with stopping(store, "apply", lambda _, name: name == batch_name, fail_after):
            maintenance.apply_changes_once(spark, source, store)
    assert_rows_equal(
        maintenance.apply_changes_once(
            spark.newSession(), source, get_store_location(store)
        ),
        [
            ("replace", 10, 0, 1, 0, 1),
            ("replace", 20, 1, 0, 0, 1),
            ("append", 1, 1, 0, 0, 2),
            ("cut", 1, 0, 2, 0, 2),
        ]
        + [
            ("purge", 2, 0, 0, 2, 3),
            ("remap", 1, 0, 1, 0, 1),
            ("remap", 2, 0, 2, 0, 3),
        ],
    )
    assert_rows_equal(
        store.read(POSTMETA).filter("post_id = 1"),
        [(1, "field_deadline_value", "2018-03-01")] * 2,
    )
    assert_rows_equal(store.read(RELATIONSHIPS), [(1, 1), (2, 10), (2, 0), (2, 2)])


@SCENARIOS.on("catalog", "database")
def stopped_maintenance_remaps_no_link_twice(store, folder):
    source = write_site(folder / "source", THREE_NODE_SITE)
    spark = store.spark
    seed_incomplete_target(store)
    overwrite_table(
        store, TAXONOMY, [(40, 10, "category", "", 0, 0), (7, 40, "post_tag", "", 0, 0)]
    )
    migration.migrate_posts(spark, source, store)
    with stopping(store, "apply", lambda _, name: name == "remap", after=True):
        maintenance.maintain_target_in_place(spark, source, store)
    maintenance.maintain_target_in_place(spark, source, get_store_location(store))
    assert_rows_equal(store.read(RELATIONSHIPS), [(1, 40), (2, 10), (2, 0), (2, 7)])
    assert_rows_equal(
        store.read(TAXONOMY),
        [(40, 10, "category", "", 0, 1), (7, 40, "category", "", 0, 1)],
    )
    assert (
        store.read(POSTS).count(),
        store.read(POSTMETA).count(),
        store.read(TERMS).count(),
    ) == (2, 4, 3)


@SCENARIOS.on("folder", "catalog")
def a_batch_stopped_halfway_is_finished_by_the_next_writer(store, folder):
    append_table = replace(NOTES, name="appended")
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "b", "y")]
    for table in (NOTES, PARTITIONED_NOTES, append_table):
        overwrite_table(store, table, rows)
    for batch_num, fail_after in enumerate((False, True), 1):
        editor, increment_id = TableEditor(store), {"id": col("id") + 1}
        batch = [
            editor.record(table, updates(editor.read(table), increment_id))
            for table in (NOTES, PARTITIONED_NOTES)
        ]
        batch.append(
            editor.record(
                append_table, inserts(create_literal_df(store.spark, NOTES, rows))
            )
        )
        with stopping(store, "_take_step", after=fail_after):
            editor.apply(*batch, name=f"step/{batch_num}.")
        assert all(
            store.read(table).count() >= len(rows)
            for table in (NOTES, PARTITIONED_NOTES, append_table)
        )

        open_editor(store.spark, get_store_location(store)).apply(
            *batch, name=f"step/{batch_num}."
        )
        for table in (NOTES, PARTITIONED_NOTES):
            assert_rows_equal(
                store.read(table),
                [(row_id + batch_num, text, tag) for row_id, text, tag in rows],
            )
        assert_rows_equal(store.read(append_table), rows * (1 + batch_num))


@SCENARIOS.on("catalog")
def only_the_partitions_that_hold_a_change_are_written(store, folder):
    table_name = f"{store.database}.{PARTITIONED_NOTES.name}"
    tags = ["kept", "left", "it's/gone\\", None]
    store.spark.sql(
        f"CREATE TABLE {table_name} ({PARTITIONED_NOTES.schema}) USING orc PARTITIONED BY (tag) LOCATION '{folder}/own'"
    )
    overwrite_table(
        store,
        PARTITIONED_NOTES,
        [(row_id, "old", tag) for tag in tags for row_id in (1, 2)],
    )
    mtimes_before = get_file_mtimes(store, PARTITIONED_NOTES)
    editor = TableEditor(store)
    editor.update(PARTITIONED_NOTES, {"tag": lit("")}, expr("tag = 'left' AND id = 1"))
    assert store.read(PARTITIONED_NOTES).filter("tag IS NULL").count() == 3
    editor.delete(PARTITIONED_NOTES, expr("tag IS NULL OR tag LIKE 'it%'"))
    assert {
        path.parent.name
        for path, _ in mtimes_before.items()
        & get_file_mtimes(store, PARTITIONED_NOTES).items()
    } == {"tag=kept"}
    assert_rows_equal(
        store.spark.sql(f"SHOW PARTITIONS {table_name}"), [("tag=kept",), ("tag=left",)]
    )
    assert_rows_equal(
        store.spark.read.orc(f"{folder}/own"),
        [(1, "old", "kept"), (2, "old", "kept"), (2, "old", "left")],
    )
    assert (
        store.spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower()
        == "static"
    )


@SCENARIOS.on("catalog")
def files_that_a_stopped_insert_left_behind_are_not_added_twice(store, folder):
    table_name = f"{store.database}.{PARTITIONED_NOTES.name}"
    rows = [(1, "a", "unlisted"), (2, "b", "uncommitted"), (3, "c", "unsent")]
    store.spark.sql(
        f"CREATE TABLE {table_name} ({PARTITIONED_NOTES.schema}) USING parquet PARTITIONED BY (tag) LOCATION '{folder}'"
    )
    with stopping(store, "_take_step"):
        TableEditor(store).append(
            PARTITIONED_NOTES,
            create_literal_df(store.spark, PARTITIONED_NOTES, rows * 2),
        )
    # Simulate a crash during job commit: one file in its final location, one in a completed task's temporary directory.
    for (row_id, text, tag), base_dir in zip(
        rows, (folder, folder / "_temporary/0/task_1_0_m_0")
    ):
        (base_dir / f"tag={tag}").mkdir(parents=True)
        pq.write_table(
            pa.table({"id": [row_id], "text": [text]}),
            base_dir / f"tag={tag}/part-{row_id}.parquet",
        )
    assert_rows_equal(
        open_editor(store.spark, get_store_location(store)).read(PARTITIONED_NOTES),
        rows * 2,
    )


@SCENARIOS.on("catalog")
def a_table_without_partitions_stays_readable_and_keeps_its_buckets(store, folder):
    table_name = f"{store.database}.{NOTES.name}"
    store.spark.sql(
        f"CREATE TABLE {table_name} ({NOTES.schema}) USING parquet CLUSTERED BY (id) INTO 4 BUCKETS"
    )
    overwrite_table(store, NOTES, [(1, "a", None), (2, "b", None)])
    pre_edit_df = store.read(NOTES)
    mtimes_before = get_file_mtimes(store, NOTES)
    editor = TableEditor(store)
    editor.append(NOTES, create_literal_df(store.spark, NOTES, [(3, "c", None)]))
    assert mtimes_before.items() < get_file_mtimes(store, NOTES).items()
    editor.update(NOTES, {"id": lit(7)}, col("id") == 1)
    assert_rows_equal(pre_edit_df.filter("id < 3"), [(1, "a", None), (2, "b", None)])
    assert_rows_equal(store.read(NOTES).groupBy("id").count(), [(7, 1), (2, 1), (3, 1)])


@SCENARIOS.on("database")
def a_task_that_commits_and_is_run_again_adds_no_row_twice(store, folder):
    db_store = DatabaseStore(store.spark, store.url, connections=3)
    rows = [(1, "same", None)] * 7
    original_insert = db_store._insert
    partitions_per_attempt = []

    def insert_with_task_retry(table, df):
        partitions_per_attempt.append(df.select("part").distinct().count())
        if len(partitions_per_attempt) == 1:
            original_insert(table, df.filter("part = 1"))
        original_insert(table, df.coalesce(1))

    db_store._insert = insert_with_task_retry
    db_store.append(NOTES, create_literal_df(store.spark, NOTES, rows))
    assert partitions_per_attempt == [3, 2]
    assert_rows_equal(store.read(NOTES), rows)
    tables_df = store.spark.read.load(
        format="jdbc",
        url=store.url,
        query="SELECT tablename, tabletype FROM sys.systables",
    )
    assert_rows_equal(tables_df.filter("tabletype = 'T'"), [("NOTES", "T")])


@SCENARIOS.on("database")
def a_batch_that_fails_in_the_database_leaves_no_trace(store, folder):
    create_tables(
        store, ["keyed (id BIGINT PRIMARY KEY, text VARCHAR(9), moment TIMESTAMP)"]
    )
    keyed_table = Table(
        "keyed", columns(id="bigint", text="string", moment="timestamp_ntz")
    )
    store.append(
        keyed_table,
        create_literal_df(store.spark, keyed_table, [(1, None, "2017-09-24 03:00:00")]),
    )
    overwrite_table(store, NOTES, [(1, "a", None), (2, "b", None)])
    editor = TableEditor(store)
    delete_all = editor.record(NOTES, deletes(editor.read(NOTES)))
    duplicate_insert = editor.record(keyed_table, inserts(editor.read(keyed_table)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        editor.apply(delete_all, duplicate_insert, name="batch")
    execute(store, """UPDATE notes SET "text" = 'edited meanwhile' WHERE "id" = 2""")
    with pytest.raises(ConflictError):
        editor.apply(delete_all, name="batch")
    assert store.read(NOTES).count() == 2 and not store.has_applied("batch")
    assert_rows_equal(store.read(keyed_table), [(1, None, datetime(2017, 9, 24, 3))])


@SCENARIOS.on()
def change_files_are_applied_in_order_and_once(store, folder):
    def write_change_batch(batch_name, table, rows):
        change_table = Table(table.name, {**table.columns, "action": "string"})
        create_literal_df(store.spark, change_table, rows).write.parquet(
            str(folder / "feed" / batch_name / f"{table.name}.parquet")
        )
        (folder / "feed" / batch_name / "_SUCCESS").touch()

    write_change_batch(
        "2",
        POSTMETA,
        [(1, "a", "new", "replace"), (2, "a", None, "delete"), (3, "a", "z", "append")],
    )
    write_change_batch(
        "1",
        POSTMETA,
        [(1, "a", "x", "append")] * 2
        + [(2, "a", "y", "replace"), (3, "a", "z", "append")],
    )
    for _ in range(2):
        log_df = maintenance.apply_change_files(
            store.spark, folder / "feed", get_store_location(store)
        ).filter("batch = '2'")
        assert_rows_equal(
            log_df.drop("batch", "target_table"),
            [(1, 1, 0, 2), (2, 0, 0, 1), (3, 1, 0, 0)],
        )
    write_change_batch(
        "3", POSTMETA, [(1, "a", "newer", "replace"), (1, "a", None, "delete")]
    )
    with pytest.raises(DuplicateKeyError):
        maintenance.apply_change_files(store.spark, folder / "feed", store)
    assert_rows_equal(
        store.read(POSTMETA), [(1, "a", "new"), (3, "a", "z"), (3, "a", "z")]
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folders = {job: tmp_path_factory.mktemp("editing") for job in SCENARIOS}
    with side_by_side(request, lambda job: job.run(spark, folders[job])) as futures:
        yield futures


@pytest.mark.parametrize("job", SCENARIOS, ids=str)
def test_scenario(outcomes, job):
    outcomes[job].result()


def test_mysql_compares_bytes_and_renames_in_one_statement():
    mysql = get_dialect("jdbc:mysql://example.invalid/site")
    assert mysql.same_text("a", "b").endswith(
        "AS BINARY) = CAST(CONVERT(b USING utf8mb4) AS BINARY)"
    )
    assert (
        mysql.update_from("t", "s", {"`c`": "s.n"}, "t.k = s.k")
        == "UPDATE t JOIN s ON t.k = s.k SET t.`c` = s.n"
    )
    assert mysql.rename([("a", "b"), ("c", "a")]) == ["RENAME TABLE a TO b, c TO a"]
