"""Test that range digests are aggregated as integers and stored as exact sums of row hashes."""

from pyspark.sql.functions import col, count, expr

from rehome.operators.digests import (
    aggregate_digests,
    to_partial_digests,
    find_differing_ranges,
    compute_partial_digests,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_range_digests_are_compared_without_decimals_and_stored_as_exact_sums(spark):
    original_df = spark.range(3000).selectExpr("id % 30 AS nid", "id AS value")
    modified_df = original_df.withColumn("value", expr("if(value = 47, NULL, value)"))
    previous_digests, current_digests = (
        compute_partial_digests("notes", df, col("nid"))
        for df in (original_df, modified_df)
    )
    expected = [("notes", 10, 10, 1000, 1000), ("notes", 1, 17, 100, 100)]
    diff_df = find_differing_ranges([previous_digests], [current_digests], (10, 1))
    assert "decimal" not in get_physical_plan(diff_df)
    assert_rows_equal(diff_df, expected)

    stored_digests = aggregate_digests(previous_digests, 1)
    hash_sums = [
        expr(f"sum(CAST(xxhash64({seed}, nid, false, value, false) AS decimal(31, 0)))")
        for seed in (1, 2)
    ]
    assert_rows_equal(
        stored_digests.drop("name"),
        original_df.groupBy("nid").agg(count("*"), *hash_sums),
    )
    assert_rows_equal(
        find_differing_ranges(
            [to_partial_digests(stored_digests)], [current_digests], (10, 1)
        ),
        expected,
    )
