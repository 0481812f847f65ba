"""Tests for inclusion dependency discovery, checked against brute-force results."""

import random
from itertools import permutations

import pytest

from rehome.audits import discover_source_references
from rehome.operators.inclusions import MAX_COLUMNS, find_inclusion_dependencies
from tests.support import assert_rows_equal, create_df, sample_site_path


def inclusions_by_brute_force(column_values):
    for child, parent in permutations(column_values, 2):
        child_values, parent_values = (
            [value for value in column_values[name] if value is not None]
            for name in (child, parent)
        )
        if shared := set(child_values) & set(parent_values):
            missing = [value for value in child_values if value not in shared]
            yield child, parent, len(shared), len(set(missing)), len(missing), len(
                set(parent_values)
            ), len(parent_values)


def test_inclusion_dependencies_at_bitmask_column_limit(spark):
    rng, dfs, column_values = random.Random(0), {}, {}
    value_pool = [None, -(2**63), 2**63 - 1, *[7] * 20, *range(40)]
    table_specs = {
        "empty": (["value"], 0),
        "clashing": (["child", "count", "value"], 200),
    }
    for table, (column_names, num_rows) in (
        table_specs | {"wide": ([f"c{i}" for i in range(MAX_COLUMNS - 4)], 3)}
    ).items():
        rows = [
            tuple(rng.choice(value_pool) for _ in column_names) for _ in range(num_rows)
        ]
        dfs[table] = create_df(
            spark, ", ".join(f"{name} bigint" for name in column_names), rows
        )
        column_values |= {
            f"{table}.{name}": [row[i] for row in rows]
            for i, name in enumerate(column_names)
        }
    assert_rows_equal(
        find_inclusion_dependencies(dfs), inclusions_by_brute_force(column_values)
    )
    with pytest.raises(ValueError, match="columns"):
        find_inclusion_dependencies(dfs | {"more": spark.range(1)})


def test_discovers_foreign_keys_used_in_migration_joins(spark):
    references = discover_source_references(spark, sample_site_path("sf0.01")).collect()
    best_parents = {row.child: row.parent for row in references if row.rank == 1}
    assert (
        best_parents["d_search_index.sid"]
        == best_parents["d_term_node.nid"]
        == "d_node.nid"
    )
    assert best_parents["d_node.vid"] == "d_node_revisions.vid"
    assert ("d_term_node.tid", "d_term_data.tid") in {row[:2] for row in references}
