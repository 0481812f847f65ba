"""Checkpointed lookup tables of narrow rows, for joining to larger DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rehome.operators.skew import hot_keys, salted_join
from rehome.runtime import checkpoint_measured

# Broadcast threshold. With a few numbers or a digest per row, the hash table takes tens of megabytes.
BROADCAST_ROWS = 250_000


class Lookup:
    """A table of narrow, fixed-width rows, counted while being checkpointed to shared storage."""

    def __init__(self, rows: DataFrame):
        self.rows, metrics = checkpoint_measured(rows, count="count(1)")
        self.count = metrics["count"]

    def join(
        self,
        others: DataFrame,
        key: str,
        how: str = "inner",
        names: tuple[str, ...] = (),
    ) -> DataFrame:
        """Join ``others`` to this lookup, broadcasting the lookup if it is small and salting hot keys otherwise.

        If ``names`` is given, the lookup's columns are renamed before the join.
        """
        lookup_df = self.rows.toDF(*names) if names else self.rows
        if self.count <= BROADCAST_ROWS:
            return others.join(broadcast(lookup_df), key, how)
        return salted_join(others, lookup_df, key, hot_keys(others, key), how)
