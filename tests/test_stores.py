import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from rehome.migration import load_dump
from rehome.runtime import checkpoint, scratch_path, get_shared_dir
from rehome.schema import Table, columns
from rehome.sources.catalog import CatalogStore
from rehome.sources.database import DatabaseStore, embedded_database
from rehome.sources.dumps import quarantine_table, read_dump, write_dump
from rehome.sources.folders import FolderStore
from rehome.sources.locations import open_folder, open_source, open_target
from rehome.sources.tables import TERM_DATA
from tests.support import assert_rows_equal, create_df

NOTES = Table("notes", columns(id="bigint", text="string"), key=("id",), split_by="id")

# Synthetic strings that text formats and databases often corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a  ",
    "NULL",
    "\\N",
    "\\\\N",
    "\\n",
    "\\\n",
    "a\r\nb\rc\n",
    "\t",
    '"',
    "\\",
]
EDGE_CASE_STRINGS += ["é😀", "x" * 70_000]


def create_notes_df(spark, rows):
    return create_df(spark, "id bigint, text string", rows)


@pytest.fixture(params=["folder", "catalog", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        yield FolderStore(spark, str(tmp_path))
    elif request.param == "catalog":
        spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path}'")
        yield open_target(spark, f"catalog:{tmp_path.name}")
    else:
        with embedded_database(spark) as database:
            yield DatabaseStore(spark, database.url, connections=3)


def test_replace_append_and_truncate(spark, store):
    assert not store.exists(NOTES)
    store.replace(NOTES, create_notes_df(spark, [(99, "gone")]))
    store.replace(NOTES, create_notes_df(spark, enumerate(EDGE_CASE_STRINGS)))
    store.append(
        NOTES, create_df(spark, "text string, extra int, id int", [("by name", 0, 50)])
    )
    assert_rows_equal(
        store.read(NOTES), [*enumerate(EDGE_CASE_STRINGS), (50, "by name")]
    )

    store.truncate(NOTES)
    assert store.exists(NOTES)
    assert (
        store.read(NOTES).dtypes == list(NOTES.columns.items())
        and store.read(NOTES).isEmpty()
    )


def test_timestamp_ntz_round_trip(spark, store):
    table = Table("times", columns(moment="timestamp_ntz"))
    saved_df = store.save(
        table, spark.sql("SELECT TIMESTAMP_NTZ '2017-09-24 03:00:00' AS moment")
    )
    assert_rows_equal(saved_df, [(datetime(2017, 9, 24, 3),)])


@pytest.fixture
def machine_east_of_greenwich(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Kolkata"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_database_preserves_timestamp_ntz_regardless_of_jvm_timezone(
    spark, machine_east_of_greenwich
):
    table = Table("times", columns(moment="timestamp_ntz"))
    rows = [("2017-01-01 00:00:00",), ("9999-12-31 23:59:59",)]
    timestamps_df = create_df(spark, "moment string", [*rows, (None,)]).selectExpr(
        *table.casts
    )
    with embedded_database(spark) as database:
        assert_rows_equal(database.save(table, timestamps_df), timestamps_df)
        query = 'SELECT SUBSTR(CAST("moment" AS CHAR(30)), 1, 19) AS shown FROM times WHERE "moment" IS NOT NULL'
        assert_rows_equal(
            spark.read.load(format="jdbc", url=database.url, query=query), rows
        )


@pytest.mark.parametrize("store", ["catalog", "database"], indirect=True)
def test_replace_keeps_extra_columns_of_existing_table(spark, store):
    extended_table = Table(
        NOTES.name, columns(rating="int", text="string", id="bigint")
    )
    store.replace(
        extended_table,
        create_df(spark, "rating int, text string, id bigint", [(5, "old", 1)]),
    )
    store.replace(NOTES, create_notes_df(spark, [(2, "new")]))
    assert_rows_equal(store.read(extended_table), [(None, "new", 2)])


def test_database_load_is_retried_after_duplicate_task_attempt(spark, monkeypatch):
    with embedded_database(spark) as database:
        original_insert = database._insert
        should_duplicate = iter([True, False])

        def insert_duplicates_on_first_call(table, df):
            original_insert(table, df.union(df) if next(should_duplicate) else df)

        monkeypatch.setattr(database, "_insert", insert_duplicates_on_first_call)
        assert_rows_equal(
            database.save(NOTES, create_notes_df(spark, [(1, "once")])), [(1, "once")]
        )


def test_truncate_rejects_jdbc_dialect_that_would_drop_table(spark):
    with pytest.raises(ValueError, match="would drop"):
        DatabaseStore(spark, "jdbc:unheard-of:site").truncate(NOTES)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    saved_df = store.save(NOTES, create_notes_df(spark, [(1, "a"), (2, "b")]))
    with pytest.raises(SparkRuntimeException, match="stop"):
        store.replace(
            NOTES,
            saved_df.selectExpr(
                "id", "if(id = 2, raise_error('stop'), 'changed') AS text"
            ),
        )
    assert_rows_equal(store.read(NOTES), [(1, "a"), (2, "b")])
    assert_rows_equal(store.save(NOTES, store.read(NOTES).filter("id = 1")), [(1, "a")])


def test_only_versions_written_by_the_same_store_are_deleted(spark, tmp_path):
    other_store = FolderStore(spark, str(tmp_path))
    store = FolderStore(spark, str(tmp_path))
    other_store.replace(NOTES, create_notes_df(spark, [(1, "a")]))
    other_version_path = other_store.current(NOTES)[0].path
    for text in "bc":
        store.replace(NOTES, create_notes_df(spark, [(1, text)]))
    store.discard_own_superseded(NOTES)
    assert store.superseded(NOTES) == [other_version_path] and os.path.exists(
        other_version_path
    )
    assert_rows_equal(store.read(NOTES), [(1, "c")])


def test_streams_reject_unversioned_targets(spark):
    with pytest.raises(ValueError, match="needs a folder"):
        open_folder(spark, CatalogStore(spark, "default"))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_rejects_local_dir_and_embedded_database():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="JDBC URL"), embedded_database(
        cluster_session
    ):
        pass


def test_dump_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "\0\ufeff\u2028"]))
    write_dump(create_notes_df(spark, rows), str(tmp_path / "dump"))
    loaded_df, malformed_df = read_dump(spark, str(tmp_path / "dump"), NOTES)
    assert_rows_equal(loaded_df, rows)
    assert malformed_df.isEmpty()


def test_malformed_records_are_quarantined(spark, tmp_path):
    # Synthetic dump in which every line after the first is deliberately malformed.
    Path(tmp_path / "dump").write_bytes(
        b"1\ta\\nb\t\\N\nseven\tb\t\n\tc\t\n3\tshort\n4\t\xff\t\n"
    )
    loaded_df = load_dump(
        spark, str(tmp_path / "dump"), str(tmp_path / "target"), table=TERM_DATA.name
    )
    assert_rows_equal(loaded_df, [(1, "a\nb", None)])
    assert_rows_equal(
        open_source(spark, tmp_path / "target").read(TERM_DATA), loaded_df
    )
    assert_rows_equal(
        FolderStore(spark, str(tmp_path / "target")).read(quarantine_table(TERM_DATA)),
        [
            ("seven\tb\t", "tid is no bigint"),
            ("\tc\t", "tid is no bigint"),
            ("3\tshort", "wrong number of fields"),
            ("4\t\ufffd\t", "not UTF-8"),
        ],
    )


def test_checkpoint_deletes_only_replaced_checkpoint(spark, tmp_path):
    saved_df = FolderStore(spark, tmp_path).save(
        NOTES, create_notes_df(spark, [(1, "a")])
    )
    checkpointed_df = checkpoint(saved_df, replaces=saved_df)
    (checkpoint_file,) = checkpointed_df.inputFiles()
    assert_rows_equal(checkpoint(checkpointed_df, replaces=checkpointed_df), saved_df)
    assert not Path(urlparse(checkpoint_file).path).exists()
