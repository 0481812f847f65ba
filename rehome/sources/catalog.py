"""Table store backed by a Spark catalog database."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, nullif, to_json
from pyspark.sql.types import DecimalType

from rehome.functions.limits import decimal_range, integer_range
from rehome.operators.changes import Changes, apply_row_changes
from rehome.runtime import checkpoint, scratch_path
from rehome.schema import Table
from rehome.sources.base import TableSwap, default_for_type, empty_dataframe
from rehome.sources.journal import JournaledStore

# Spark's column metadata keys for the declared CHAR/VARCHAR type and the default value.
TEXT_TYPE = "__CHAR_VARCHAR_TYPE_STRING"
DEFAULT = "CURRENT_DEFAULT"

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = Mapping[str, str | None]


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    )


def _partition_clause(partition: Partition) -> str:
    return "PARTITION ({})".format(
        ", ".join(
            f"`{name}` = {_sql_literal(value)}" for name, value in partition.items()
        )
    )


def _partition_key(partition_cols: Sequence[str]) -> Column:
    """Encode a row's partition values as a JSON array. Empty strings and nulls share a partition."""
    return to_json(
        array(*[nullif(col(name).cast("string"), lit("")) for name in partition_cols])
    )


def _collect_partition_keys(rows: DataFrame, partition_cols: Sequence[str]) -> set[str]:
    """Collect one key per partition to the driver. This is smaller than the catalog metadata fetched to scan them."""
    return {
        row[0]
        for row in rows.select(_partition_key(partition_cols)).distinct().collect()
    }


class CatalogStore(JournaledStore):
    """File-based tables in an existing catalog database. Existing tables keep their schema, format and grants.

    Insert-only batches append files. Other changes to a partitioned table overwrite only the affected partitions.
    Overwriting an unpartitioned table would leave it temporarily empty, so it is rewritten to a sibling directory
    and its location is then updated. The previous directory is retained for in-flight readers.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database
        self._incoming: dict[str, str] | None = None

    def read(self, table: Table) -> DataFrame:
        if self._incoming is None:
            pending_steps = (
                (step for steps in self._stopped().values() for step in steps)
                if self._folder
                else ()
            )
            self._incoming = {
                step["table"]: step["incoming"]
                for step in pending_steps
                if "incoming" in step
            }
        # A journaled swap is in effect for all of its tables, including those not yet relocated.
        if table.name in self._incoming and self.exists(
            incoming := replace(table, name=self._incoming[table.name])
        ):
            table = incoming
        return self.spark.table(self._name(table)).selectExpr(*table.casts)

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def describe(self, table: Table) -> Table:
        """Return the stored definition. File-based tables lose NOT NULL, so every undeclared column gets a default."""
        if not self.exists(table):
            return table
        schema = self.spark.table(self._name(table)).schema
        defaults, max_lengths, ranges = {}, {}, {}
        for column in schema:
            name = column.name.lower()
            data_type = column.dataType
            if length_match := re.fullmatch(
                r"(?:var)?char\((\d+)\)", column.metadata.get(TEXT_TYPE, "")
            ):
                max_lengths[name] = int(length_match[1])
            elif data_type.simpleString() in INTEGER_BITS:
                ranges[name] = integer_range(INTEGER_BITS[data_type.simpleString()])
            elif isinstance(data_type, DecimalType):
                ranges[name] = decimal_range(data_type.precision, data_type.scale)
            if DEFAULT in column.metadata:
                defaults[name] = self.spark.sql(
                    f"VALUES (string({column.metadata[DEFAULT]}))"
                ).collect()[0][0]
            elif name not in table.columns or not column.nullable:
                defaults[name] = default_for_type(data_type.simpleString())
        required = tuple(
            column.name.lower() for column in schema if not column.nullable
        )
        return table.as_stored(
            schema,
            defaults=defaults,
            max_lengths=max_lengths,
            ranges=ranges,
            required=required,
        )

    def journal_folder(self) -> str:
        if not self._folder:
            raise ValueError(
                f"the database {self.database} has no folder to keep a journal in"
            )
        return f"{self._folder}/rehome-journal"

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Materialize ``rows`` before overwriting the table."""
        self.load(table, checkpoint(rows.selectExpr(*table.casts)))

    def load(self, table: Table, staged_df: DataFrame) -> None:
        self._create(table)
        self._overwrite(table, staged_df, "static")

    def append(self, table: Table, rows: DataFrame) -> None:
        self._create(table)
        self._shaped(table, rows).write.insertInto(self._name(table))

    def truncate(self, table: Table) -> None:
        if self.exists(table):
            self._overwrite(table, empty_dataframe(self.spark, table), "static")
        else:
            self._create(table)

    def create_like(self, table: Table, template: Table) -> None:
        self._create_at(table, template, self._new_location(template))

    def switch(self, swaps: Sequence[TableSwap]) -> None:
        """Point each live table and its partitions at the files of its replacement.

        The swap is atomic when read through this store. The catalog has no transactions, so direct SQL readers
        see tables and partitions change one at a time, although they never see an empty table.
        """
        steps = [
            {
                "table": live.name,
                "incoming": incoming.name,
                "outgoing": outgoing.name,
                "location": self._location(incoming),
                "parts": self._partition_locations(incoming),
                "former_location": self._location(live),
                "former_parts": self._partition_locations(live),
            }
            for live, incoming, outgoing in swaps
        ]
        self._commit(self._new_entry(), steps)

    def finish_stopped(self) -> None:
        super().finish_stopped()
        self._incoming = {}

    @cached_property
    def _folder(self) -> str | None:
        details_df = self.spark.sql(
            "DESCRIBE DATABASE IDENTIFIER(:name)", {"name": self.database}
        )
        return dict(details_df.collect()).get("Location")

    def _stage(self, changes: Changes, staging_dir: str) -> dict:
        table = changes.table
        step = {"table": table.name, "columns": dict(table.columns)}
        if not changes.displaced:
            # Empty partition values are read back as null, so normalize them to keep staged and stored rows comparable.
            string_partition_cols = set(
                self._partition_columns(table) if self.exists(table) else ()
            ) & set(table.text_columns)
            changes.arriving.withColumns(
                {name: nullif(name, lit("")) for name in string_partition_cols}
            ).write.parquet(staging_dir)
            return step | {
                "added": staging_dir,
                "earlier_files": self._file_names(table) if self.exists(table) else [],
            }

        if partition_cols := self._partition_columns(table):
            affected_keys = _collect_partition_keys(
                changes.rows.selectExpr("inline(array_compact(array(old, new)))"),
                partition_cols,
            )
            apply_row_changes(
                self.read(table).filter(
                    _partition_key(partition_cols).isin(affected_keys)
                ),
                changes,
            ).write.parquet(staging_dir)
            emptied_keys = affected_keys - _collect_partition_keys(
                self.spark.read.schema(table.schema).parquet(staging_dir),
                partition_cols,
            )
            return step | {
                "partitions": staging_dir,
                "emptied": [
                    dict(zip(partition_cols, json.loads(key))) for key in emptied_keys
                ],
            }

        # Write through a table with the same definition to preserve the file format and bucketing.
        staging_table = replace(table, name=f"rehome_draft_{uuid.uuid4().hex}")
        location = self._new_location(table)
        self._create_at(staging_table, table, location)
        try:
            self.append(staging_table, apply_row_changes(self.read(table), changes))
        finally:
            self._forget(staging_table)
        return step | {"location": location}

    def _take_step(self, step: dict, is_replay: bool) -> None:
        table = Table(step["table"], step.get("columns", {}))
        if "added" in step:
            staged_df = self.spark.read.schema(table.schema).parquet(step["added"])
            self.append(
                table,
                (
                    self._not_yet_added(table, staged_df, step["earlier_files"])
                    if is_replay
                    else staged_df
                ),
            )
        elif "partitions" in step:
            self._overwrite(
                table,
                self.spark.read.schema(table.schema).parquet(step["partitions"]),
                "dynamic",
            )
            for partition in step["emptied"]:
                self._clear(table, partition)
        elif "incoming" in step:
            outgoing = replace(table, name=step["outgoing"])
            self._create_at(outgoing, table, step["former_location"])
            self._relocate(outgoing, step["former_location"], step["former_parts"])
            self._relocate(table, step["location"], step["parts"])
            self._forget(replace(table, name=step["incoming"]))
        else:
            self._relocate(table, step["location"], [])

    def _not_yet_added(
        self, table: Table, rows: DataFrame, previous_files: Sequence[str]
    ) -> DataFrame:
        """Return the rows that an interrupted insert did not write.

        The insert may have left completed files or entire partitions that would only become visible on the next
        insert, so these are recovered first.
        """
        self.append(table, empty_dataframe(self.spark, table))
        table_name = self._name(table)
        partition_cols = self._partition_columns(table)
        for key in (
            _collect_partition_keys(rows, partition_cols) if partition_cols else ()
        ):
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {_partition_clause(dict(zip(partition_cols, json.loads(key))))}"
            )
        self.spark.catalog.refreshTable(table_name)
        new_files = set(self._file_names(table)) - set(previous_files)
        inserted_df = self.spark.table(table_name).filter(
            col("_metadata.file_name").isin(new_files)
        )
        return rows.exceptAll(inserted_df.selectExpr(*table.casts))

    def _relocate(
        self,
        table: Table,
        location: str,
        partition_locations: Sequence[tuple[Partition, str]],
    ) -> None:
        """Set the table and partition locations and drop unlisted partitions, without moving or deleting files."""
        alter_table = f"ALTER TABLE {self._name(table)}"
        for partition, path in partition_locations:
            self.spark.sql(
                f"{alter_table} ADD IF NOT EXISTS {_partition_clause(partition)} LOCATION {_sql_literal(path)}"
            )
            self.spark.sql(
                f"{alter_table} {_partition_clause(partition)} SET LOCATION {_sql_literal(path)}"
            )
        self.spark.sql(f"{alter_table} SET LOCATION {_sql_literal(location)}")
        for clause in set(map(_partition_clause, self._partitions(table))) - {
            _partition_clause(partition) for partition, _ in partition_locations
        }:
            # Dropping a managed table's partition deletes its files, so point it at an empty location first.
            self.spark.sql(
                f"{alter_table} {clause} SET LOCATION {_sql_literal(f'{location}/_{uuid.uuid4().hex}')}"
            )
            self.spark.sql(f"{alter_table} DROP {clause}")

    def _shaped(self, table: Table, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*table.casts).to(
            self.spark.table(self._name(table)).schema
        )

    def _overwrite(self, table: Table, rows: DataFrame, mode: str) -> None:
        """Overwrite all partitions ('static') or those in ``rows`` ('dynamic'). The mode is set on a cloned session."""
        table_name = self._name(table)
        view_name = f"rehome_{uuid.uuid4().hex}"
        table_mode = re.search(
            r"(?i)partitionOverwriteMode=(\w+)",
            self._details(table).get("Storage Properties", ""),
        )
        if table_mode and table_mode[1].lower() != mode:
            raise ValueError(
                f"{table_name} sets partitionOverwriteMode itself, and cannot be overwritten in {mode} mode"
            )
        self._shaped(table, rows).createTempView(view_name)
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            session.table(view_name).write.insertInto(table_name, overwrite=True)
        finally:
            self.spark.catalog.dropTempView(view_name)
            self.spark.catalog.refreshTable(table_name)

    def _clear(self, table: Table, partition: dict[str, str | None]) -> None:
        # DROP PARTITION alone leaves an external table's files in place, and a later insert would expose them again.
        table_name = self._name(table)
        null_columns = ", ".join(["NULL"] * (len(table.columns) - len(partition)))
        self.spark.sql(
            f"INSERT OVERWRITE {table_name} {_partition_clause(partition)} SELECT {null_columns} LIMIT 0"
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {_partition_clause(partition)}"
        )

    def _create(self, table: Table) -> None:
        partitioned_by = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({table.schema}) USING parquet {partitioned_by}"
        )

    def _create_at(self, table: Table, template: Table, location: str) -> None:
        """Create an external table at ``location``, so that dropping it preserves its files."""
        like_clause = f"LIKE {self._name(template)} LOCATION {_sql_literal(location)}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name(table)} {like_clause}")

    def _forget(self, table: Table) -> None:
        if self.exists(table) and self._details(table)["Type"] == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self._name(table)}")

    def _details(self, table: Table) -> dict[str, str]:
        return {
            row[0]: row[1]
            for row in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._name(table)}"
            ).collect()
        }

    def _location(self, table: Table) -> str:
        return self._details(table)["Location"].rstrip("/")

    def _new_location(self, table: Table) -> str:
        return f"{self._location(table).rpartition('/')[0]}/{table.name}-{uuid.uuid4().hex[:12]}"

    def _partition_columns(self, table: Table) -> list[str]:
        labels = [
            row[0].lower()
            for row in self.spark.sql(f"DESCRIBE TABLE {self._name(table)}").collect()
        ]
        return (
            labels[labels.index("# partition information") + 2 :]
            if "# partition information" in labels
            else []
        )

    def _partitions(self, table: Table) -> list[Partition]:
        if not self._partition_columns(table):
            return []
        paths = (
            row[0].split("/")
            for row in self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        )
        specs = (
            [map(unquote, segment.split("=", 1)) for segment in path] for path in paths
        )
        return [
            {name: None if value == NULL_PARTITION else value for name, value in spec}
            for spec in specs
        ]

    def _partition_locations(self, table: Table) -> list[tuple[Partition, str]]:
        def get_location(partition: Partition) -> str:
            details = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._name(table)} {_partition_clause(partition)}"
            ).collect()
            return next(row[1] for row in details if row[0] == "Location")

        return [
            (partition, get_location(partition))
            for partition in self._partitions(table)
        ]

    def _file_names(self, table: Table) -> list[str]:
        return sorted(
            {
                path.rpartition("/")[2]
                for path in self.spark.table(self._name(table)).inputFiles()
            }
        )

    def _name(self, table: Table) -> str:
        parts = [*self.database.split("."), table.name]
        return ".".join(
            "`{}`".format(part.strip("`").replace("`", "``")) for part in parts
        )


def create_scratch_catalog(spark: SparkSession) -> CatalogStore:
    """Create an empty catalog database in the shared directory for trial runs."""
    database = f"rehome_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {_sql_literal(scratch_path(spark, 'catalog'))}"
    )
    return CatalogStore(spark, database)
