"""Connected components of a graph of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rehome.llm.lookups import Lookup
from rehome.runtime import checkpoint

# A task processes this many edges in about a second, using tens of megabytes of memory.
EDGES_PER_TASK = 500_000


def connected_components(edges: Lookup, edges_per_task: int = EDGES_PER_TASK) -> Lookup:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component, given ``high``-``low`` edges.

    Each round attaches every node to its smallest neighbour and contracts the resulting trees, until the remaining
    edge count fits in a single task. The result does not depend on ``edges_per_task``.
    """
    edges_df = edges.rows.select("high", "low").filter("high != low")
    if edges.count <= edges_per_task:
        return Lookup(
            edges_df.coalesce(1).mapInArrow(
                _contract_in_memory, "node bigint, root bigint"
            )
        )
    forest = _compress_paths(
        edges_df.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    )
    mapped_df = map_to_roots(
        checkpoint(map_to_roots(edges_df, "high", forest)), "low", forest
    ).filter("high != low")
    contracted = Lookup(
        mapped_df.selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        ).distinct()
    )
    return compose_roots(forest, connected_components(contracted, edges_per_task))


def compose_roots(first: Lookup, second: Lookup) -> Lookup:
    """Compose two node-to-root mappings, applying ``first`` and then ``second``."""
    return (
        Lookup(map_to_roots(first.rows, "root", second).union(second.rows))
        if second.count
        else first
    )


def map_to_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    """Replace the ids in ``column`` with their roots, leaving unmapped ids unchanged."""
    joined_df = roots.join(df, column, "left", names=(column, "_root"))
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _compress_paths(parents_df: DataFrame) -> Lookup:
    """Map every node of a forest to its root by pointer jumping, which halves all paths in each pass."""
    forest = Lookup(parents_df)
    while not forest.join(forest.rows, "root", names=("root", "above")).isEmpty():
        forest = Lookup(map_to_roots(forest.rows, "root", forest))
    return forest


def _contract_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
