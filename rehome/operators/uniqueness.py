"""Candidate key discovery: finding the minimal column sets that uniquely identify a table's rows."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rehome.operators.digests import compact_value
from rehome.runtime import checkpoint, checkpoint_measured, delete_checkpoints

# Spark's grouping_id uses one bit per column.
MAX_COLUMNS = 63

# The query plan grows with the number of grouping sets, so larger levels are split into multiple passes.
SETS_PER_PASS = 256

# Approximate sample size for pre-checking column sets. Only used for tables several times this large.
TRIAL_ROWS = 50_000

ColumnSet = tuple[int, ...]


class CandidateKey(NamedTuple):
    """A minimal unique column set, and the number of distinct rows with a null in any of its columns."""

    columns: tuple[str, ...]
    null_rows: int


class KeyDiscoveryResult(NamedTuple):
    """A table's candidate keys, its duplicate row count, and the number of column sets counted at each level."""

    keys: list[CandidateKey]
    repeated_rows: int
    counted: list[int]


class _GroupingStats(NamedTuple):
    """Group statistics for a column set. If ``groups`` was not counted, ``largest`` is a lower bound."""

    groups: int | None
    largest: int
    null_rows: int = 0


def find_minimal_keys(df: DataFrame) -> KeyDiscoveryResult:
    """Find every minimal column set that is unique across the distinct rows. Nulls compare as equal.

    The search is level-wise, with one pass over the distinct rows per level. Four pruning rules skip most counts
    without affecting the result. A set is not extended if it is unique or if one of its columns is functionally
    dependent on the others, since no superset could be a minimal key. A set cannot be unique if one column's
    cardinality is below the size of a group of the remaining columns, or if it has duplicates in a small sample.
    """
    names = df.columns
    if not 0 < len(names) <= MAX_COLUMNS:
        raise ValueError(f"a table must have between 1 and {MAX_COLUMNS} columns")
    renamed = df.toDF(*[f"c{i}" for i in range(len(names))])
    compacted = renamed.select(
        *[compact_value(col(name), dtype).alias(name) for name, dtype in renamed.dtypes]
    )
    rows, counts = checkpoint_measured(
        compacted.groupBy(*renamed.columns).count(),
        distinct="count(1)",
        all="sum(count)",
    )
    is_large = counts["distinct"] > 4 * TRIAL_ROWS
    sample_df = (
        checkpoint(rows.sample(TRIAL_ROWS / counts["distinct"], seed=0))
        if is_large
        else None
    )

    level, prev_level = _count_groups(rows, [(i,) for i in range(len(names))]), {
        (): _GroupingStats(1, counts["distinct"])
    }
    keys = []
    sets_counted = [len(level)]
    cardinalities = [stats.groups for stats in level.values()]
    while level:
        for columns, stats in level.items():
            if stats.largest <= 1:
                keys.append(
                    CandidateKey(tuple(names[i] for i in columns), stats.null_rows)
                )
        prev_level = {
            columns: stats
            for columns, stats in level.items()
            if _can_extend(columns, stats, prev_level)
        }
        level = dict(_generate_next_level(prev_level, cardinalities))
        if is_large:
            sample_stats = _count_groups(sample_df, _get_uncounted_sets(level))
            level |= {
                columns: _GroupingStats(None, stats.largest)
                for columns, stats in sample_stats.items()
                if stats.largest > 1
            }
        sets_counted += [len(_get_uncounted_sets(level))] if level else []
        level |= _count_groups(rows, _get_uncounted_sets(level))
    delete_checkpoints(rows)
    return KeyDiscoveryResult(
        keys, (counts["all"] or 0) - counts["distinct"], sets_counted
    )


def _get_uncounted_sets(
    level: Mapping[ColumnSet, _GroupingStats | None],
) -> list[ColumnSet]:
    return [columns for columns, stats in level.items() if stats is None]


def _count_groups(
    rows: DataFrame, sets: Sequence[ColumnSet]
) -> dict[ColumnSet, _GroupingStats]:
    results = (
        _count_groups_single_pass(rows, sets[start : start + SETS_PER_PASS])
        for start in range(0, len(sets), SETS_PER_PASS)
    )
    return {columns: stats for result in results for columns, stats in result.items()}


def _count_groups_single_pass(
    rows: DataFrame, sets: Sequence[ColumnSet]
) -> dict[ColumnSet, _GroupingStats]:
    """Compute statistics for all column sets in one GROUPING SETS query, collecting one row per set."""
    indices = sorted(set().union(*sets))
    bits = {i: 1 << shift for shift, i in enumerate(reversed(indices))}
    grouped = rows.groupingSets(
        [[f"c{i}" for i in columns] for columns in sets], *[f"c{i}" for i in indices]
    )
    # Columns excluded from a grouping set are null, so any additional null comes from the data.
    null_mask = " + ".join(f"if(c{i} IS NULL, {bit}L, 0L)" for i, bit in bits.items())
    summary = (
        grouped.agg(expr("grouping_id() AS left_out"), expr("count(1) AS size"))
        .groupBy("left_out")
        .agg(
            count("*"),
            F.max("size"),
            expr(f"sum(if({null_mask} != left_out, size, 0))"),
        )
    )
    stats_by_id = {row[0]: _GroupingStats(*row[1:]) for row in summary.collect()}
    grouping_ids = {
        columns: sum(bits[i] for i in indices if i not in columns) for columns in sets
    }
    return {
        columns: stats_by_id.get(grouping_ids[columns], _GroupingStats(0, 0))
        for columns in sets
    }


def _can_extend(
    columns: ColumnSet,
    stats: _GroupingStats,
    prev_level: Mapping[ColumnSet, _GroupingStats],
) -> bool:
    subsets = (prev_level[subset] for subset in combinations(columns, len(columns) - 1))
    has_redundant_column = stats.groups is not None and any(
        subset.groups == stats.groups for subset in subsets
    )
    return stats.largest > 1 and not has_redundant_column


def _generate_next_level(
    prev_level: Mapping[ColumnSet, _GroupingStats], cardinalities: Sequence[int]
) -> Iterator[tuple]:
    """Yield the sets whose subsets are all extendable, each with a group size bound if that proves it non-unique."""
    for prefix in prev_level:
        for columns in (
            (*prefix, i) for i in range(prefix[-1] + 1, len(cardinalities))
        ):
            subsets = [
                (prev_level.get(columns[:pos] + columns[pos + 1 :]), cardinalities[i])
                for pos, i in enumerate(columns)
            ]
            if all(stats for stats, _ in subsets):
                lower_bound = max(
                    -(-stats.largest // cardinality) for stats, cardinality in subsets
                )
                yield columns, (
                    _GroupingStats(None, lower_bound) if lower_bound > 1 else None
                )
