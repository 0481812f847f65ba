"""Stage and load tables into a target, and report the target's size metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rehome.operators.keys import require_unique
from rehome.operators.mutations import literal_rows
from rehome.operators.reshape import union_batches
from rehome.runtime import checkpoint, run_concurrently
from rehome.schema import Table
from rehome.sources.base import Sink, Source
from rehome.sources.tables import TARGET_TABLES


def check_keys(table_dfs: Mapping[Table, DataFrame]) -> None:
    """Raise ``DuplicateKeyError`` if any table's rows contain duplicate keys. Only key columns are computed."""
    require_unique(
        {table.name: df.selectExpr(*table.key) for table, df in table_dfs.items()}
    )


class StagedLoad:
    """A load that leaves the target untouched until all rows are materialized, conformed and validated.

    Keys of the ``recomputed`` tables are validated by recomputing them instead of reading the staged data. This avoids
    a shuffle for rows that derive only from checkpoints and are already partitioned by part of their key.
    """

    def __init__(self, target: Sink, recomputed: Sequence[Table] = ()):
        self.target = target
        self.staged: dict[Table, DataFrame] = {}
        self._recomputed = recomputed
        self._checked: dict[Table, DataFrame] = {}

    def stage(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform the rows to the target schema, checkpoint them to the shared directory, and return the checkpoint."""
        target_table, conformed_df = self.target.prepare(
            table, df.selectExpr(*table.casts)
        )
        self.staged[target_table] = checkpoint(conformed_df)
        if table in self._recomputed:
            self._checked[target_table] = conformed_df
        return self.staged[target_table]

    def stage_tables(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.target.spark,
            lambda table: self.stage(table, table_dfs[table]),
            table_dfs,
        )

    def publish(self, emptied: Sequence[Table] = ()) -> None:
        """Validate the staged keys, truncate the ``emptied`` tables, and load the staged rows.

        Truncating first ensures that an interrupted load never mixes new links with old terms; a rerun completes the
        load. A directory target takes over the staged files, so they can no longer be read from the shared directory.
        """
        check_keys(self.staged | self._checked)
        self.target.reset_tables(emptied)
        run_concurrently(
            self.target.spark,
            lambda table: self.target.load(table, self.staged[table]),
            self.staged,
        )


def load_tables(
    target: Sink,
    table_dfs: Mapping[Table, DataFrame],
    emptied: Sequence[Table] = (),
    recomputed: Sequence[Table] = (),
) -> None:
    """Stage the tables and publish them to the target."""
    load = StagedLoad(target, recomputed)
    load.stage_tables(table_dfs)
    load.publish(emptied)


def measure_site(target: Source) -> DataFrame:
    """Return ``row_count`` and ``text_chars`` (code points across all text columns) for each ``target_table``."""
    dfs = [
        literal_rows(
            target.spark, ["target_table"], [(table.name,) for table in TARGET_TABLES]
        )
    ]
    for table in TARGET_TABLES:
        chars_expr = " + ".join(
            ["0L", *[f"coalesce(length({name}), 0)" for name in table.text_columns]]
        )
        dfs.append(
            target.read(table).selectExpr(
                f"'{table.name}' AS target_table", f"{chars_expr} AS chars"
            )
        )
    return (
        union_batches(dfs)
        .groupBy("target_table")
        .agg(
            expr("count(chars) AS row_count"),
            expr("coalesce(sum(chars), 0) AS text_chars"),
        )
    )
