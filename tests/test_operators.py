import random
from collections import defaultdict
from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rehome.operators import keys, lookups, mutations, reshape, versions
from rehome.operators.naming import assign_unique_names
from rehome.operators.sequences import with_sequence_columns
from rehome.operators.skew import hot_keys, salted_join
from rehome.schema import Table, columns
from tests.support import assert_rows_equal, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame (half the rows have key 7), with AQE off so shuffle partitions are not adjusted."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 7, id % 1000) AS key")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null(spark):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    assert set(hot_keys(df, "key")) == {"a", None}


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    def find_hot_keys(partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        return hot_keys(
            session.range(300_000).selectExpr("if(id % 300 = 0, 7, id) AS key"), "key"
        )

    assert (find_hot_keys(8), find_hot_keys(1000)) == ([], [7])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    df = create_df(
        spark,
        "key bigint, id bigint",
        [(key, n % 40) for n in range(50) for key in (1, 2, 3, 4, None)],
    )
    lookup_df = create_df(
        spark, "key bigint, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_rows_equal(
        salted_join(df, lookup_df, "key", [1, 3, None], how),
        df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_fraction(lopsided.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_fraction(
            salted_join(lopsided, lookup_df, "key", hot_keys(lopsided, "key"))
        )
        < 0.25
    )


def test_sequence_spreads_hot_key_across_partitions(lopsided):
    assert (
        largest_partition_fraction(
            with_sequence_columns(lopsided, "key", "id", [7]).filter("position > 0")
        )
        < 0.25
    )


@pytest.mark.parametrize("hot", [[], [1, 3, 99]])
def test_sequence_matches_per_group_sort(spark, hot):
    rng = random.Random(0)
    ordinals = rng.sample(range(-500, 500), 300)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, 4]), ordinal, rng.choice(["a", "b", None]))
        for ordinal in ordinals
    ]
    expected = []
    for key in (1, 2, 3):
        group = sorted(row for row in rows if row[0] == key)
        padded = [None, *[(text,) for _, _, text in group], None]
        expected += [
            (row[1], i + 1, padded[i], padded[i + 2], f"owner {key}")
            for i, row in enumerate(group)
        ]

    result_df = with_sequence_columns(
        create_df(spark, "key bigint, ordinal bigint, text string", rows),
        "key",
        "ordinal",
        hot,
        previous=["text"],
        following=["text"],
        owners=create_df(
            spark,
            "key bigint, name string",
            [(key, f"owner {key}") for key in (1, 2, 3)],
        ),
    )
    assert_rows_equal(
        result_df.select("ordinal", "position", "previous", "following", "name"),
        expected,
    )


def test_unique_names_match_sequential_suffix_assignment(spark):
    rng = random.Random(0)
    bases = ["a"] * 12 + ["b", "a-1", "a-02", "a-2-2", "a-2-4", "-2", "a-" + "9" * 30]
    bases += [f"a-{number}" for number in (2, 2, 3, 4, 7, 9, 10, 50, 999)]
    rows = [(row_id, rng.choice(bases)) for row_id in rng.sample(range(1000), 200)]
    used_names = {base for _, base in rows}
    seen_bases = set()
    expected = []
    for row_id, base in sorted(rows):
        name = (
            next(f"{base}-{n}" for n in count(2) if f"{base}-{n}" not in used_names)
            if base in seen_bases
            else base
        )
        seen_bases.add(base)
        used_names.add(name)
        expected.append((row_id, base, name))
    assert_rows_equal(
        assign_unique_names(create_df(spark, "id bigint, base_name string", rows)),
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_ids_are_gapless_and_in_code_point_order(spark, partitions):
    names = [f"{prefix}{number}" for prefix in "aZé😀～" for number in range(40)]
    df = create_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    assert_rows_equal(
        keys.assign_ids(df, "id", ["name"], after=10), zip(sorted(names), count(11))
    )


def test_ids_are_gapless_across_range_partitions(lopsided):
    numbered_df = keys.assign_ids(lopsided.repartition(5), "number", ["id"])
    assert largest_partition_fraction(numbered_df) < 0.25
    assert numbered_df.filter("number != id + 1").isEmpty()


def test_duplicate_key_error_reports_table_and_key(spark):
    unique_df = create_df(spark, "id bigint", [(1,), (2,)])
    duplicate_df = create_df(spark, "id bigint", [(1,), (3,), (3,)])
    keys.require_unique({"sound": unique_df})
    with pytest.raises(keys.DuplicateKeyError, match=r'^posts .*"id":3'):
        keys.require_unique({"sound": unique_df, "posts": duplicate_df})


def test_remap_blocks_collisions_and_preserves_all_links(spark):
    links_df = create_df(
        spark,
        "owner bigint, old_id bigint",
        [(1, old_id) for old_id in (1, 2, 3, 4, 5, 6, 7)] + [(2, 2)],
    )
    mapping_df = create_df(
        spark,
        "old_id bigint, wanted_id bigint",
        [(1, 1), (2, 3), (3, 30), (4, 40), (5, 40)],
    )
    assert_rows_equal(
        keys.remap_keys(links_df, "owner", mapping_df, hot=[2]),
        [
            *[
                (1, 1, 1, "same"),
                (1, 2, 2, "blocked"),
                (1, 3, 30, "moved"),
                (1, 4, 40, "moved"),
            ],
            *[
                (1, 5, 5, "blocked"),
                (1, 6, 0, "moved"),
                (1, 7, 7, "blocked"),
                (2, 2, 3, "moved"),
            ],
        ],
    )


def test_latest_version_keeps_ties_and_never_falls_back(spark):
    rows = [
        (1, 1, 1),
        (1, 2, 2),
        (1, 2, 2),
        (1, 2, 3),
        (2, 3, 1),
        (2, 4, None),
        (3, 5, 1),
        (3, 6, 9),
    ]
    df = create_df(spark, "id bigint, version bigint, code bigint", rows)
    latest_version_by_id = defaultdict(
        int, [(row_id, version) for row_id, version, _ in rows]
    )
    expected = [row for row in rows if row[1] == latest_version_by_id[row[0]]]
    assert_rows_equal(versions.latest_version(df, "id", "version"), expected)
    assert_rows_equal(
        versions.latest_version_single_scan(df, "id", "version"), expected
    )
    assert_rows_equal(
        versions.latest_values(df, "id", "version", "code"), [(1, 2), (1, 3), (3, 9)]
    )
    assert_rows_equal(
        versions.latest_labels(
            df, "id", "version", col("code"), {1: "a", 2: "b", 3: "b"}
        ),
        [(1, "b")],
    )


def test_null_conditions_neither_update_nor_delete(spark):
    df = create_df(spark, "a bigint, b bigint", [(1, 2), (5, 6), (None, 7)])
    condition = col("a") < 3
    swapped_df = mutations.update_where(df, {"a": col("b"), "b": col("a")}, condition)
    assert_rows_equal(swapped_df, [(2, 1), (5, 6), (None, 7)])
    assert_rows_equal(mutations.delete_where(df, condition), [(5, 6), (None, 7)])


def test_upsert_replaces_whole_rows_with_latest_record(spark):
    existing_df = create_df(spark, "id bigint, name string", [(1, "kept"), (2, "old")])
    batch_df = create_df(
        spark,
        "turn int, name string, id bigint",
        [(1, "first", 2), (2, None, 2), (1, "new", 3)],
    )
    assert_rows_equal(
        mutations.upsert_replace(existing_df, batch_df, ["id"], ["turn"]),
        [(1, "kept"), (2, None), (3, "new")],
    )


def test_conform_schema_keeps_all_rows_and_is_idempotent(spark):
    table = Table(
        "strict",
        columns(id="bigint", title="string", parent="bigint", note="string"),
        defaults={"id": 0, "title": "", "parent": 0},
        max_lengths={"title": 2},
    )
    df = create_df(
        spark,
        "title string, id string, extra int",
        [("😀😀😀", "7", 1), (None, "seven", 1)],
    )
    conformed_df = reshape.conform_schema(df, table)
    assert_rows_equal(conformed_df, [(7, "😀😀", 0, None), (0, "", 0, None)])
    assert_rows_equal(reshape.conform_schema(conformed_df, table), conformed_df)


def test_strict_lookup_fails_only_when_ambiguous_key_is_referenced(spark):
    lookup_df = create_df(
        spark, "id bigint, value string", [(1, "a"), (1, "a"), (2, "b"), (2, "c")]
    )
    result_df = lookups.lookup_scalar(
        create_df(spark, "id bigint", [(1,), (3,)]),
        lookup_df,
        "id",
        "value",
        strict=True,
    )
    assert_rows_equal(result_df, [(1, 1, "a"), (3, 0, None)])
    with pytest.raises(SparkRuntimeException, match="several values"):
        lookups.lookup_scalar(
            create_df(spark, "id bigint", [(2,)]), lookup_df, "id", "value", strict=True
        ).collect()


@pytest.mark.parametrize("popular", ["7", "no code"])
def test_decode_spreads_hot_value_across_partitions(spark, lopsided, popular):
    values_df = lopsided.selectExpr(
        "id", f"if(key = 7, '{popular}', string(key)) AS value"
    )
    codebook_df = spark.range(500).selectExpr("id AS code", "'label ' || id AS label")
    decoded_df = lookups.decode_or_keep(
        values_df,
        "value",
        codebook_df,
        hot=hot_keys(values_df, col("value").try_cast("bigint")),
    )
    assert_rows_equal(
        decoded_df, lookups.decode_or_keep(values_df, "value", codebook_df)
    )
    assert (
        decoded_df.groupBy(spark_partition_id())
        .agg(F.count("label").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 10_000
    )
