"""Input sources for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rehome.schema import Table
from rehome.sources.folders import FolderStore
from rehome.sources.site import Site


def _read_file_stream(
    spark: SparkSession, table: Table, folder: str, batch_bytes: int
) -> DataFrame:
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    return reader.load(
        folder,
        "parquet",
        recursiveFileLookup=True,
        maxBytesPerTrigger=max(batch_bytes, 1),
    )


@dataclass(frozen=True)
class FolderFeed:
    """A feed that streams new Parquet files from ``<root>/<table>``.

    Attributes:
        batch_bytes: Approximate maximum input size of a micro-batch.
        poll_seconds: If set, the job keeps running and polls for new files at this interval. Otherwise it
            processes the available files and returns, and the next run resumes from the checkpoint.
    """

    root: str
    batch_bytes: int = 64 << 30
    poll_seconds: int | None = None

    def open(self, site: Site, table: Table, staging_dir: str) -> DataFrame:
        return _read_file_stream(
            site.spark, table, f"{self.root}/{table.name}", self.batch_bytes
        )


@dataclass(frozen=True)
class Replay:
    """A feed that replays unmodified source rows out of order and in several batches, to rehearse a cutover."""

    batches: int = 3
    poll_seconds = None

    def open(self, site: Site, table: Table, staging_dir: str) -> DataFrame:
        """Copy the table to ``staging_dir`` if it is not already staged, and stream the copy."""
        store = FolderStore(site.spark, staging_dir)
        staged_table = Table(
            table.name, {**table.columns, "arrival": "int"}, partition_by=("arrival",)
        )
        if not store.exists(staged_table):
            hash_columns = ", ".join(
                name for name, dtype in table.columns.items() if dtype == "bigint"
            )
            arrival_expr = f"pmod(hash('{table.name}', {hash_columns}), {int(self.batches)}) AS arrival"
            store.replace(
                staged_table, site.source.read(table).selectExpr("*", arrival_expr)
            )
        batch_bytes = int(1.25 * store.stored_bytes(staged_table) / self.batches)
        return _read_file_stream(
            site.spark, table, store.current(staged_table)[0].path, batch_bytes
        )


Feed = FolderFeed | Replay
REPLAY = Replay()
