"""Access to the legacy site's tables for a single job run."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.operators.mutations import literal_rows
from rehome.operators.skew import hot_keys
from rehome.runtime import checkpoint
from rehome.schema import Table
from rehome.sources.locations import Location, open_source
from rehome.sources.tables import MAJOR_CODES

# Tables up to this size are safe to broadcast. It is also roughly the minimum that Spark assigns to a single task.
SMALL_TABLE_BYTES = 1 << 20


class Site:
    """The source tables, together with the migration config and cached skew statistics."""

    def __init__(
        self,
        spark: SparkSession,
        source: Location,
        config: MigrationConfig = DEFAULT_CONFIG,
    ):
        self.spark = spark
        self.config = config
        self.source = open_source(spark, source)
        self._frames: dict[Table, DataFrame] = {}
        self._sizes: dict[Table, int | None] = {}
        self._hot: dict[tuple[Table, str], list] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self.source.read(table)
        return self._frames[table]

    def with_only(self, table: Table, key: str, ids: DataFrame) -> "Site":
        """Return a copy of the site with ``table`` filtered to rows whose ``key`` is in ``ids``."""
        filtered_site = Site(self.spark, self.source, self.config)
        filtered_site._frames = {
            **self._frames,
            table: checkpoint(self.source.read_among(table, key, ids)),
        }
        return filtered_site

    def is_small(self, *tables: Table) -> bool:
        """Return whether every table is at most ``SMALL_TABLE_BYTES``. Tables of unknown size count as large."""
        for table in tables:
            if table not in self._sizes:
                self._sizes[table] = self.source.stored_bytes(table)
            if self._sizes[table] is None or self._sizes[table] > SMALL_TABLE_BYTES:
                return False
        return True

    def class_codes(self) -> DataFrame:
        """Return the class standing lookup table. It comes from the config, so it is small enough to broadcast."""
        standings = list(self.config.class_standings.items())
        return broadcast(literal_rows(self.spark, list(MAJOR_CODES.columns), standings))

    @cached_property
    def has_few_majors(self) -> bool:
        """Whether the majors lookup table is small enough to broadcast."""
        size_bytes = self.source.stored_bytes(MAJOR_CODES)
        if size_bytes is None:
            size_bytes = (
                self[MAJOR_CODES]
                .selectExpr("coalesce(sum(8 + octet_length(label)), 0)")
                .collect()[0][0]
            )
        return size_bytes <= SMALL_TABLE_BYTES

    def major_codes(self) -> DataFrame:
        """Return the majors lookup table, with a broadcast hint if it is small and otherwise left to a shuffle join."""
        return (
            broadcast(self[MAJOR_CODES]) if self.has_few_majors else self[MAJOR_CODES]
        )

    def hot_keys(self, table: Table, key: Column | str) -> list:
        """Return the skewed values of a column or expression: those with too many rows for a single task."""
        cache_key = (table, str(key))
        if cache_key not in self._hot:
            self._hot[cache_key] = self.hot_keys_in(self[table], key, table)
        return self._hot[cache_key]

    def hot_keys_in(
        self, rows: DataFrame, key: Column | str, *source_tables: Table
    ) -> list:
        """Return the hot keys of rows derived from ``source_tables``, skipping detection if those are all small."""
        return [] if self.is_small(*source_tables) else hot_keys(rows, key)
