"""Lookup tables for stream-static joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rehome.operators.membership import bloom_prefilter
from rehome.runtime import checkpoint, checkpoint_measured


class StaticLookup:
    """A lookup table that is sorted by its join key and checkpointed once per run."""

    def __init__(self, rows: DataFrame, key: str):
        self._rows = checkpoint(rows.orderBy(key))
        self._key = key
        self._batch = None

    def join(self, batch: DataFrame) -> DataFrame:
        """Inner-join a micro-batch, skipping files outside its key range and Bloom filtering to reduce the shuffle."""
        key = self._key
        self._batch, stats = checkpoint_measured(
            batch,
            self._batch,
            rows="count(1)",
            low=f"coalesce(min({key}), 0)",
            high=f"coalesce(max({key}), 0)",
        )
        in_range = self._rows.filter(col(key).between(stats["low"], stats["high"]))
        return self._batch.join(
            bloom_prefilter(in_range, key, self._batch, stats["rows"]), key
        )
