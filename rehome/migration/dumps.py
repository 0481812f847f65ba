"""Ingest source tables from text dumps."""

from pyspark.sql import DataFrame, SparkSession

from rehome.sources.dumps import quarantine_table, read_dump
from rehome.sources.locations import Location, open_target
from rehome.sources.tables import REVISIONS, source_table


def load_dump(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    table: str = REVISIONS.name,
) -> DataFrame:
    """Load the tab-separated dump at ``source`` into a typed table, and return that table as written.

    Records that do not match the declared schema do not fail the load. They are written to
    ``<table>_quarantine`` with the rejection reason, so no records are dropped.
    """
    schema = source_table(table)
    store = open_target(spark, target)
    valid_df, rejected_df = read_dump(spark, str(source), schema)
    store.replace_tables({schema: valid_df, quarantine_table(schema): rejected_df})
    return store.read(schema)
