"""Table store backed by a relational database over JDBC."""

import hashlib
import logging
import os
import re
import tempfile
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    suppress,
)
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import concat, lit, unix_seconds

from rehome.functions.limits import decimal_range, integer_range
from rehome.functions.values import epoch_to_datetime
from rehome.operators.changes import Changes, inserts, record
from rehome.runtime import checkpoint, is_local_mode, get_shared_dir
from rehome.schema import Table
from rehome.sources.base import (
    Store,
    TableSwap,
    default_for_type,
    empty_dataframe,
    build_spans_predicate,
)
from rehome.sources.connections import ColumnMetadata, Connection
from rehome.sources.dialects import get_dialect
from rehome.sources.staging import StagingTable

log = logging.getLogger(__name__)

MAX_LOAD_ATTEMPTS = 3

JDBC_DEFAULTS = {
    "fetchsize": "5000",
    "batchsize": "5000",
    "preferTimestampNTZ": "false",
    # Database collations are often case-insensitive, whereas Spark compares strings exactly.
    "pushDownPredicate": "false",
}

# SQLSTATE codes for "table not found" in MySQL, PostgreSQL and Derby.
UNKNOWN_TABLE_STATES = ("42S02", "42P01", "42X05")

# JDBC type codes for the sortable, length-limited string types: CHAR, VARCHAR, NCHAR and NVARCHAR.
SHORT_TEXT_TYPES = ("1", "12", "-15", "-9")

# String columns of at least this length fit anything Spark can write and are treated as unbounded.
UNLIMITED = 1 << 30

# Bit width of each integer type, keyed by database type name.
INTEGER_BITS = {
    "TINYINT": 8,
    **dict.fromkeys(("SMALLINT", "INT2", "SMALLSERIAL"), 16),
    "MEDIUMINT": 24,
    **dict.fromkeys(("INT", "INTEGER", "INT4", "SERIAL"), 32),
    **dict.fromkeys(("BIGINT", "INT8", "BIGSERIAL"), 64),
}

# Tracks applied batches, keyed by a hash of the name so that lookups are independent of collation.
APPLIED_BATCHES = Table(
    "rehome_batches", {"id": "CHAR(64) PRIMARY KEY", "name": "VARCHAR(1000)"}
)


class ConflictError(RuntimeError):
    """Raised when a table's rows differ from those a batch of changes was computed from."""


def _batch_id(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def _time_columns(table: Table) -> list[str]:
    return [
        name
        for name, data_type in table.columns.items()
        if data_type == "timestamp_ntz"
    ]


def _parse_default_literal(default: str | None, data_type: str) -> str | None:
    """Return a column default as a string, or None if it is absent, a function call or a zero date."""
    if default is None or default.upper().startswith("NULL"):
        return None
    quoted = re.fullmatch(r"'(.*)'(?:::[\w ]+)?", default, re.DOTALL)
    value = quoted[1].replace("''", "'") if quoted else default
    return (
        value
        if data_type == "string" or re.match(r"(?i)(?!0000-)-?\d|true|false", value)
        else None
    )


class DatabaseStore(Store):
    """A relational database identified by its JDBC URL.

    Tables are truncated and never dropped, which preserves their indexes, grants and undeclared
    columns. ``connections`` limits the number of concurrent read or write tasks per table, and
    ``options`` are passed to Spark's JDBC data source.

    Executors write changes and appended rows to a staging table. The database then applies them in a single
    transaction that also records the batch name. The account needs permission to create and drop staging tables.

    JDBC transfers timezone-naive timestamps as instants in the JVM time zone, which must match on the driver and
    executors. Times in a daylight saving gap cannot be represented, so UTC is recommended.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 16,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.url = url
        self._sql = get_dialect(url)
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)
        self._zone = spark._jvm.java.util.TimeZone.getDefault().getID()
        self._connections = connections
        self._options = {
            **JDBC_DEFAULTS,
            **(options or {}),
            "url": url,
            "numPartitions": str(connections),
        }

    def read(self, table: Table) -> DataFrame:
        return self._read_where(table, self._text_ranges(table))

    def exists(self, table: Table) -> bool:
        try:
            self._reader(dbtable=table.name).load()
        except Py4JJavaError as error:
            if self._sql_state(error) in UNKNOWN_TABLE_STATES:
                return False
            raise
        return True

    def read_repeatedly(self, table: Table) -> DataFrame:
        """Checkpoint the table to the shared directory so that repeated scans do not query the database."""
        return checkpoint(self.read(table))

    def describe(self, table: Table) -> Table:
        if not self.exists(table):
            return table
        metadata = self._column_facts(table)
        schema = (
            self._reader(dbtable=table.name)
            .option("preferTimestampNTZ", "true")
            .load()
            .schema
        )
        generated = tuple(
            name for name in metadata if metadata[name].is_autoincrement == "YES"
        )
        required = tuple(
            name
            for name in metadata
            if metadata[name].is_nullable == "NO" and name not in generated
        )
        constraints = defaultdict(dict)
        for name, data_type in table.as_stored(schema).columns.items():
            for constraint, limit in self._limits(metadata[name]):
                constraints[constraint][name] = limit
            default = (
                None
                if name in generated
                else _parse_default_literal(metadata[name].column_def, data_type)
            )
            if default is not None or name in required:
                constraints["defaults"][name] = (
                    default_for_type(data_type) if default is None else default
                )
        return table.as_stored(
            schema, required=required, generated=generated, **constraints
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Materialize ``rows`` before truncating and reloading the table."""
        self.load(table, checkpoint(rows.selectExpr(*table.casts)))

    def load(self, table: Table, staged_df: DataFrame) -> None:
        """Truncate and reload the table.

        Each task writes its partition in a separate transaction, so a task retried after committing inserts
        duplicates. A row count check detects this and the load is retried.
        """
        expected_count = staged_df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self.truncate(table)
            self._insert(table, staged_df)
            if self._row_count(table) == expected_count:
                log.info("loaded %d rows into %s", expected_count, table.name)
                return
            log.warning(
                "%s holds another number of rows than were loaded into it", table.name
            )
        raise RuntimeError(
            f"{table.name} does not hold the {expected_count} rows loaded into it"
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` atomically and exactly once, even if tasks are retried."""
        self.apply([record(table, inserts(rows.selectExpr(*table.casts)))])

    def truncate(self, table: Table) -> None:
        self._write(table, empty_dataframe(self.spark, table), "overwrite")

    def apply(self, batch: Sequence[Changes], name: str | None = None) -> None:
        """Apply the batch atomically. Roll back and raise ``ConflictError`` on an unexpected affected row count."""
        with self._connect() as connection, ExitStack() as cleanup:
            if name is not None and not self.exists(APPLIED_BATCHES):
                column_defs = ", ".join(map(" ".join, APPLIED_BATCHES.columns.items()))
                connection.execute(
                    f"CREATE TABLE {APPLIED_BATCHES.name} ({column_defs})"
                )
            statements = []
            for changes in batch:
                self._create(changes.table)
                staging = StagingTable(
                    changes,
                    connection.primary_key(changes.table.name),
                    self._connections,
                )
                self._create(staging.table)
                cleanup.callback(connection.execute, f"DROP TABLE {staging.table.name}")
                connection.execute(
                    f"ALTER TABLE {staging.table.name} ADD UNIQUE ({self._sql.quoted('mark')})"
                )
                self._send(staging)
                for statement in staging.index(self._sql):
                    connection.execute(statement)
                statements += staging.statements(
                    self._sql, connection.columns(changes.table.name)
                )
            self._commit(connection, statements, name)

    def has_applied(self, name: str) -> bool:
        query = f"SELECT id FROM {APPLIED_BATCHES.name} WHERE id = '{_batch_id(name)}'"
        return self.exists(APPLIED_BATCHES) and bool(
            self._reader(query=query).load().collect()
        )

    def create_like(self, table: Table, template: Table) -> None:
        with self._connect() as connection, connection.transaction():
            for statement in self._sql.create_like(
                connection, table.name, template.name
            ):
                connection.execute(statement)

    def switch(self, swaps: Sequence[TableSwap]) -> None:
        """Rename the tables in one transaction. Triggers, foreign keys and grants follow the renamed table."""
        outgoing_renames = [(swap.live.name, swap.outgoing.name) for swap in swaps]
        incoming_renames = [(swap.incoming.name, swap.live.name) for swap in swaps]
        with self._connect() as connection, connection.transaction():
            for statement in self._sql.rename(outgoing_renames + incoming_renames):
                connection.execute(statement)

    def _read_spans(
        self, table: Table, key: str, spans: Sequence[tuple[int, int]]
    ) -> DataFrame:
        column = self._sql.quoted(self._column_facts(table)[key].column_name)
        num_partitions = min(self._connections, len(spans))
        return self._read_where(
            table,
            [
                build_spans_predicate(column, spans[i::num_partitions])
                for i in range(num_partitions)
            ],
        )

    def _read_where(self, table: Table, predicates: list[str]) -> DataFrame:
        """Read one partition per predicate. Without predicates, read the whole table, by ID range where possible."""
        if predicates:
            options = {
                name: value for name, value in self._options.items() if name != "url"
            }
            df = self.spark.read.jdbc(
                self.url, table.name, predicates=predicates, properties=options
            )
        else:
            df = self._reader(dbtable=table.name, **self._ranges(table)).load()
        local_timestamps = {
            name: epoch_to_datetime(unix_seconds(name), self._zone)
            for name in _time_columns(table)
        }
        return df.withColumns(local_timestamps).selectExpr(*table.casts)

    def _send(self, staging: StagingTable) -> None:
        """Write the staging table, retrying partitions without a commit marker while each attempt makes progress."""
        marker_column = self._sql.quoted("mark")
        pending_partitions = set(range(staging.parts))
        marker_reader = self._reader(
            query=f"SELECT {marker_column} FROM {staging.table.name} WHERE {marker_column} IS NOT NULL"
        )
        while pending_partitions:
            try:
                self._insert(staging.table, staging.rows(sorted(pending_partitions)))
                return
            except (Py4JJavaError, PySparkException):
                committed_partitions = pending_partitions.intersection(
                    row[0] for row in marker_reader.load().collect()
                )
                if not committed_partitions:
                    raise
                pending_partitions -= committed_partitions
                log.warning(
                    "a write to %s failed, with %d parts left to send",
                    staging.table.name,
                    len(pending_partitions),
                )

    def _commit(
        self,
        connection: Connection,
        statements: Sequence[tuple[str, int]],
        name: str | None,
    ) -> None:
        with connection.transaction():
            if name is not None:
                connection.execute(
                    f"INSERT INTO {APPLIED_BATCHES.name} VALUES (?, ?)",
                    _batch_id(name),
                    name[:250],
                )
            for statement, expected_count in statements:
                if (affected_count := connection.execute(statement)) != expected_count:
                    raise ConflictError(
                        f"{affected_count} rows instead of {expected_count} were found by {statement}"
                    )

    def _connect(self) -> AbstractContextManager[Connection]:
        return closing(Connection(self.spark, self.url, self._options))

    def _create(self, table: Table) -> None:
        self._write(table, empty_dataframe(self.spark, table), "ignore")

    def _insert(self, table: Table, rows: DataFrame) -> None:
        """Insert ``rows`` with at-least-once semantics, using one transaction per task."""
        instants = {
            name: concat(name, lit(f" {self._zone}")).cast("timestamp")
            for name in _time_columns(table)
        }
        self._write(
            table, rows.selectExpr(*table.casts).withColumns(instants), "append"
        )

    def _limits(self, column: ColumnMetadata) -> Iterator[tuple[str, object]]:
        """Yield the column's length and range constraints as (``Table`` field name, value) pairs."""
        type_name, unsigned, _ = column.type_name.upper().partition(" UNSIGNED")
        size = int(column.column_size or 0)
        if type_name in INTEGER_BITS and (unsigned or INTEGER_BITS[type_name] < 64):
            yield "ranges", integer_range(INTEGER_BITS[type_name], bool(unsigned))
        elif type_name in ("DECIMAL", "NUMERIC") and 0 < size <= 38:
            yield "ranges", decimal_range(size, int(column.decimal_digits or 0))
        elif type_name in self._sql.sized_in_bytes:
            yield "max_bytes", self._sql.sized_in_bytes[type_name]
        elif 0 < size < UNLIMITED and (
            column.data_type in SHORT_TEXT_TYPES
            or type_name in self._sql.sized_in_utf16
        ):
            yield "max_lengths", size
            if type_name in self._sql.sized_in_utf16:
                yield "max_utf16_units", size

    def _reader(self, **options: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options, **options)

    def _write(self, table: Table, rows: DataFrame, mode: str) -> None:
        if (
            mode == "overwrite"
            and not self._dialect.isCascadingTruncateTable().contains(False)
        ):
            raise ValueError(
                f"Spark cannot truncate tables in this kind of database, and would drop {table.name}"
            )
        rows.write.save(
            format="jdbc",
            mode=mode,
            dbtable=table.name,
            truncate="true",
            **self._options,
        )

    def _row_count(self, table: Table) -> int:
        return (
            self._reader(query=f"SELECT COUNT(*) AS total FROM {table.name}")
            .load()
            .collect()[0][0]
        )

    def _ranges(self, table: Table) -> dict[str, str]:
        """Return JDBC options that partition a read into one ID range per connection."""
        if (
            table.columns.get(table.split_by, "string") == "string"
            or self._connections == 1
        ):
            return {}
        stored_names = {
            name.lower(): name
            for name in self._reader(dbtable=table.name).load().columns
        }
        column = self._dialect.quoteIdentifier(stored_names[table.split_by])
        bounds_reader = self._reader(
            query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table.name}"
        )
        low, high = bounds_reader.load().collect()[0]
        if low is None:
            return {}
        return {
            "partitionColumn": table.split_by,
            "lowerBound": str(low),
            "upperBound": str(high),
        }

    def _text_ranges(self, table: Table) -> list[str]:
        """Return partition predicates for a string column: one evenly sized range per connection, plus one for nulls.

        The database both selects and compares the boundaries, so the ranges are disjoint under any collation.
        """
        if table.columns.get(table.split_by) != "string" or self._connections == 1:
            return []
        metadata = self._column_facts(table).get(table.split_by)
        if metadata is None or metadata.data_type not in SHORT_TEXT_TYPES:
            return []
        column = self._dialect.quoteIdentifier(metadata.column_name)
        sorted_query = f"SELECT {column} AS cut FROM {table.name} WHERE {column} IS NOT NULL ORDER BY {column}"
        # Derby's ROW_NUMBER() does not accept ORDER BY and follows the subquery's order instead.
        order_by = "" if self.url.startswith("jdbc:derby:") else "ORDER BY cut"
        numbered_query = f"SELECT cut, ROW_NUMBER() OVER ({order_by}) AS place FROM ({sorted_query}) sorted"
        stride = int(self._row_count(table)) // self._connections + 1
        boundaries_df = self._reader(
            query=f"SELECT place, cut FROM ({numbered_query}) numbered WHERE MOD(place, {stride}) = 0"
        ).load()
        # Backslash escaping varies by database, so skip boundaries that contain one. Any boundary is safe to omit.
        boundaries = [
            "'{}'".format(value.replace("'", "''"))
            for _, value in sorted(boundaries_df.collect())
            if "\\" not in value
        ]
        if not boundaries:
            return []
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        ]
        return [
            f"{column} IS NULL",
            f"{column} < {boundaries[0]}",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _column_facts(self, table: Table) -> dict[str, ColumnMetadata]:
        with self._connect() as connection:
            return connection.columns(table.name)

    def _sql_state(self, error: Py4JJavaError) -> str | None:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        cause = error.java_exception
        while cause is not None and not sql_exception_class.isInstance(cause):
            cause = cause.getCause()
        return None if cause is None else cause.getSQLState()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[DatabaseStore]:
    """Yield an empty in-process Derby database for trial runs, and delete it on exit.

    No server is started, so other processes cannot connect. Running on a cluster requires an external database.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; name one by its JDBC URL"
        )
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    java.lang.System.setProperty("derby.system.durability", "test")
    # Derby requires a local filesystem, so use the shared directory only if it is local.
    shared_dir = urlparse(get_shared_dir(spark)).path
    with tempfile.TemporaryDirectory(
        prefix="rehome-derby-", dir=shared_dir if os.path.isdir(shared_dir) else None
    ) as temp_dir:
        url = f"jdbc:derby:{temp_dir}/site"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            # Concurrent inserts into the same table are slow in Derby.
            yield DatabaseStore(spark, url, connections=1)
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
