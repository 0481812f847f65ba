"""Run a streaming query that reads from a feed and writes to a live table."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rehome.runtime import is_local_mode
from rehome.schema import Table
from rehome.sources.locations import Location, open_folder
from rehome.sources.site import Site
from rehome.streaming.feeds import Feed
from rehome.streaming.live import LiveTable, Transform, unchanged

# These jobs use no watermark, so state is unbounded and belongs on disk rather than on the heap. These
# settings apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# This format keeps join state in one store per partition instead of four. Only RocksDB supports it.
ROCKSDB_JOIN_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}

_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, so that a query can copy them at startup."""
    settings = dict(STATE_SETTINGS)
    if "RocksDB" in (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        or "RocksDB"
    ):
        settings |= ROCKSDB_JOIN_SETTINGS
    if is_local_mode(spark):
        # Every partition opens a state store, and Spark's default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


class StreamRunner:
    """Manages a single run of a streaming job.

    The checkpoint is stored in the live table's folder, so that the two are moved or dropped together.
    """

    def __init__(
        self, site: Site, feed: Feed, target: Location | None, live_table: LiveTable
    ):
        self._site = site
        self._feed = feed
        self._live = live_table
        self._store = open_folder(site.spark, target)
        self._home = self._store.path(live_table.table)

    def stream(self, source_table: Table) -> DataFrame:
        """Read a source table from the feed as a streaming DataFrame."""
        return self._feed.open(self._site, source_table, f"{self._home}/feed")

    def run(
        self, stream: DataFrame, transform: Transform = unchanged, mode: str = "update"
    ) -> DataFrame:
        """Run the query from its last checkpoint and return the table once it has caught up."""
        interval = self._feed.poll_seconds
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self._home}/progress")
            .trigger(
                **(
                    {"availableNow": True}
                    if interval is None
                    else {"processingTime": f"{interval} seconds"}
                )
            )
            .foreachBatch(
                lambda batch, batch_id: self._live.apply(
                    self._store, transform(batch), batch_id
                )
            )
        )
        with _state_defaults(self._site.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._live.settle(self._store)
        return self._live.read(self._store)
