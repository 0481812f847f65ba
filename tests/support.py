"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rehome.expected import with_shared_relations
from rehome.schema import Table
from rehome.sources.tables import MAJOR_CODES, SOURCE_TABLES, EXISTING_TERMS

ALL_TABLES = (*SOURCE_TABLES, MAJOR_CODES, EXISTING_TERMS)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(3,2)": pa.decimal128(3, 2),
}

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
    "bigint[]": "array<bigint>",
}


def sample_site_path(scale: str) -> str:
    """Return the sample site directory for a scale factor, such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Sequence]
) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame from a schema such as 'id bigint, name string' and tuples."""
    return spark.createDataFrame(
        create_arrow_table(dict(column.split() for column in schema.split(", ")), rows)
    )


def write_site(folder: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write the source tables to ``folder`` as Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table.columns, rows_by_table.get(table, ())),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def connect_duckdb(site_path: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the site's Parquet files registered as views."""
    connection = duckdb.connect()
    for path in Path(site_path).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_rows(site_path: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared relations, and return its rows."""
    with connect_duckdb(site_path) as connection:
        return connection.sql(with_shared_relations(query)).fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return f"{value:.12g}" if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} rows too many, such as {str(unexpected[:3])[:900]}; "
        f"{len(missing)} missing, such as {str(missing[:3])[:900]}"
    )


def assert_matches_sql(actual_df: DataFrame, site_path: str, sql: str) -> None:
    """Assert that column names, column types and rows match those of a DuckDB query over the site."""
    with connect_duckdb(site_path) as connection:
        expected = connection.sql(sql)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)
            for dtype in map(str.lower, map(str, expected.types))
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_rows_equal(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def watching_writes() -> Iterator[list[tuple[str, int]]]:
    """Record the physical plan and row count of every Parquet write, including checkpoints."""
    writes = []
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        with stdout_lock:
            writes.append(
                (
                    get_physical_plan(writer._df),
                    writer._spark.read.parquet(path).count(),
                )
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield writes


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for each job in the module's selected tests, yielding futures keyed by job.

    Query planning dominates the runtime of jobs on tiny tables, so this makes a module several times faster.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            job: pool.submit(check, job)
            for job in (test.callspec.params["job"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)
