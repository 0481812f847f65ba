"""Top-k set similarity search with a guaranteed approximation ratio.

Sets are given as distinct integer ``(owner, member)`` rows. Initial candidates are cheap to find: for a given overlap,
the smallest sets are the most similar. Their scores then provide a lower bound for prefix filtering. With members
sorted by ascending frequency, the overlap of two sets whose first common member is m cannot exceed the length of
either suffix starting at m. A set is compared with the sets containing m only if that upper bound could clearly beat
its initial candidates, which is rare when m is frequent.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rehome.operators.reshape import union_batches
from rehome.operators.sequences import top_per_group
from rehome.operators.skew import (
    checkpoint_with_hot_keys,
    salted_join,
    grid_salted_join,
)
from rehome.runtime import checkpoint, shuffle_partitions

# The similarity at each rank is at least this fraction of the optimum.
APPROXIMATION_RATIO = 0.95

# Sets up to this size are collected into arrays. Larger sets are compared by joining on their members.
ARRAY_MEMBERS = 1024

# Sets that share a member are compared in tiles with roughly this many sets per side.
TILE_SETS = 1024


def find_nearest_sets(rows: DataFrame, places: int) -> DataFrame:
    """Return each set's top ``places`` neighbours as ``(owner, other, jaccard, place)``, with exact Jaccard scores."""
    rows, hot_owners, hot_members = checkpoint_with_hot_keys(rows, "owner", "member")
    sizes = rows.groupBy("owner").agg(expr("count(1) AS size"))
    shared_members = (
        rows.groupBy("member").agg(expr("count(1) AS holders")).filter("holders > 1")
    )
    rows = checkpoint(
        salted_join(
            salted_join(rows, shared_members, "member", hot_members),
            sizes,
            "owner",
            hot_owners,
        )
    )
    sets = checkpoint(
        rows.filter(f"size <= {ARRAY_MEMBERS}")
        .repartition(shuffle_partitions(rows.sparkSession), "owner")
        .groupBy("owner", "size")
        .agg(
            expr("sort_array(collect_list(struct(holders, member))).member AS members")
        )
    )
    initial_candidates = checkpoint(_find_initial_candidates(sets, places))
    candidates = union_batches(
        [
            initial_candidates,
            _refine_candidates(sets, initial_candidates, places, hot_members),
            _find_large_set_pairs(rows, hot_members),
        ]
    )
    return top_per_group(
        candidates.distinct(), ["owner"], "jaccard DESC, other", places
    )


def _find_initial_candidates(sets: DataFrame, places: int) -> DataFrame:
    """Return ``(owner, other, jaccard)`` for the smallest sets that share a member or a suffix with each set.

    No set sharing only one member scores higher. A set with fewer than ``places`` candidates has no other neighbours.
    """
    singletons_expr = (
        "transform(members, one -> struct(xxhash64(one) AS subset, 1 AS shared))"
    )
    suffix_expr = "struct(xxhash64(slice(members, at + 1, size(members))) AS subset, size(members) - at AS shared)"
    subsets_expr = f"array_union({singletons_expr}, transform(members, (one, at) -> {suffix_expr}))"
    inverted_index, hot = checkpoint_with_hot_keys(
        sets.selectExpr("owner", "size", f"inline({subsets_expr})"), "subset"
    )
    smallest_sets = top_per_group(
        inverted_index, ["subset"], "size, xxhash64(subset, owner)", places + 1
    )
    pairs = (
        salted_join(
            inverted_index,
            smallest_sets.selectExpr("subset", "owner AS other", "size AS other_size"),
            "subset",
            hot,
        )
        .filter("owner != other")
        .groupBy("owner", "other")
        .agg(expr("max(shared / (size + other_size - shared)) AS at_least"))
    )
    top_pairs, hot = checkpoint_with_hot_keys(
        top_per_group(pairs, ["owner"], "at_least DESC, other", places), "other"
    )
    paired_sets = salted_join(
        top_pairs.join(sets, "owner"),
        sets.toDF("other", "other_size", "other_members"),
        "other",
        hot,
    )
    return _as_jaccard(
        paired_sets.withColumn(
            "shared", expr("size(array_intersect(members, other_members))")
        )
    )


def _refine_candidates(
    sets: DataFrame, initial_candidates: DataFrame, places: int, hot: Sequence
) -> DataFrame:
    """Find better neighbours by probing members whose similarity upper bound clearly beats the initial candidates."""

    def explode_members(df: DataFrame) -> DataFrame:
        entries = df.selectExpr(
            "*", "posexplode(slice(members, 1, size(members) - 1)) AS (at, member)"
        )
        return entries.withColumn("remaining", expr("size(members) - at"))

    # Identical sets are interchangeable, so ``places + 1`` of them are enough candidates for any query.
    inverted_index = explode_members(
        checkpoint(top_per_group(sets, ["size", "members"], "owner", places + 1))
    )
    member_bounds = inverted_index.groupBy("member").agg(
        expr("min(size) AS least_size"),
        expr("max(remaining) AS most"),
        expr(f"ceil(count(1) / {TILE_SETS}) AS columns"),
    )
    lower_bounds = (
        initial_candidates.groupBy("owner")
        .agg(expr(f"if(count(1) = {places}, min(jaccard), NULL) AS floor"))
        .dropna()
    )
    max_overlap = "least(remaining, most)"
    can_improve = f"{APPROXIMATION_RATIO} * {max_overlap} / (size + greatest(least_size - {max_overlap}, 0)) > floor"
    probes = checkpoint(
        salted_join(
            explode_members(sets.join(lower_bounds, "owner")).drop("members"),
            member_bounds,
            "member",
            hot,
        )
        .filter(can_improve)
        .select("owner", "member", "columns")
    )
    grids = probes.groupBy("member", "columns").agg(
        expr(f"ceil(count(1) / {TILE_SETS}) AS rows")
    )

    def group_by_tile(entries: DataFrame, row_expr: str, column_expr: str):
        tile_keys = ["member", "row", "column"]
        tiled = entries.selectExpr(
            "member",
            f"{row_expr} AS row",
            f"{column_expr} AS `column`",
            "owner",
            "size",
            "members",
        )
        return tiled.repartition(
            shuffle_partitions(sets.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    query_sets = salted_join(probes.drop("columns"), grids, "member", hot).join(
        sets, "owner"
    )
    query_tiles = group_by_tile(
        query_sets, "pmod(hash(owner), rows)", "explode(sequence(0L, columns - 1))"
    )
    candidate_tiles = group_by_tile(
        salted_join(inverted_index, grids, "member", hot),
        "explode(sequence(0L, rows - 1))",
        "pmod(hash(owner), columns)",
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(
        _make_tile_search(places), "owner bigint, other bigint, jaccard double"
    )


def _make_tile_search(places: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile search function as a closure, so executors do not need to import this module."""

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        member_arrays = [
            table["members"].combine_chunks() for table in (queries, candidates)
        ]
        entries = [
            (array.value_parent_indices().to_numpy(), array.flatten().to_numpy())
            for array in member_arrays
        ]
        common_members = np.intersect1d(entries[0][1], entries[1][1])
        overlap = np.zeros((len(queries), len(candidates)))
        for chunk in np.array_split(common_members, len(common_members) // 2048 + 1):
            incidence_matrices = [
                np.zeros((len(array), len(chunk)), np.float32)
                for array in member_arrays
            ]
            for matrix, (set_indices, members) in zip(
                incidence_matrices, entries, strict=True
            ):
                in_chunk = np.isin(members, chunk)
                matrix[
                    set_indices[in_chunk], np.searchsorted(chunk, members[in_chunk])
                ] = 1
            overlap += incidence_matrices[0] @ incidence_matrices[1].T
        query_ids = queries["owner"].to_numpy()
        candidate_ids = candidates["owner"].to_numpy()
        jaccard = overlap / (
            queries["size"].to_numpy()[:, None]
            + candidates["size"].to_numpy()
            - overlap
        )
        jaccard[query_ids[:, None] == candidate_ids] = 0

        id_order, results = np.argsort(candidate_ids), []
        jaccard = jaccard[:, id_order]
        row_indices = np.arange(len(query_ids))
        for _ in range(min(places, len(candidate_ids))):
            best_indices = jaccard.argmax(1)
            pairs = pa.table(
                {
                    "owner": query_ids,
                    "other": candidate_ids[id_order[best_indices]],
                    "jaccard": jaccard[row_indices, best_indices],
                }
            )
            results.append(pairs.filter(jaccard[row_indices, best_indices] > 0))
            jaccard[row_indices, best_indices] = 0
        return pa.concat_tables(
            results
            or [
                pa.table(
                    {
                        "owner": candidate_ids,
                        "other": candidate_ids,
                        "jaccard": np.zeros(0),
                    }
                )
            ]
        )

    return search_tile


def _find_large_set_pairs(rows: DataFrame, hot: Sequence) -> DataFrame:
    """Return all overlapping pairs, in both directions, that include a set larger than ``ARRAY_MEMBERS``."""
    large_sets = rows.filter(f"size > {ARRAY_MEMBERS}").selectExpr(
        "member", "owner AS other", "size AS other_size"
    )
    matches = grid_salted_join(rows, large_sets, "member", hot).filter("owner != other")
    pairs = _as_jaccard(
        matches.groupBy("owner", "size", "other", "other_size").agg(
            expr("count(1) AS shared")
        )
    )
    return pairs.selectExpr(
        "stack(2, owner, other, other, owner) AS (owner, other)", "jaccard"
    )


def _as_jaccard(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "owner", "other", "shared / (size + other_size - shared) AS jaccard"
    )
