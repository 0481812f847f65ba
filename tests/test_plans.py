"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from rehome import audits, listings
from rehome.operators.membership import bloom_prefilter
from rehome.operators.skew import grid_salted_join
from rehome.plans.attributes import build_attributes
from rehome.plans.labels import (
    class_labels,
    degree_labels,
    latest_major_values,
    major_labels,
)
from rehome.plans.posts import build_posts
from rehome.plans.taxonomies import build_taxonomies
from rehome.sources.site import Site
from rehome.sources.tables import ALIASES, NODES, REVISIONS
from rehome.streaming.lookups import StaticLookup
from tests.support import assert_rows_equal, sample_site_path

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def site(spark):
    return Site(spark, sample_site_path("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan
        )
        return plan

    return explain


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_posts_push_down_type_filter_and_shuffle_bodies_once(site, plan_of):
    plan = plan_of(build_posts(site))
    assert "EqualTo(type,scholarship)" in plan
    assert len(re.findall(r"Exchange\nInput .*body#", plan)) == 1


def test_bodies_bucketed_by_version_are_not_shuffled(spark, site, plan_of, tmp_path):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    site[REVISIONS].write.bucketBy(8, "vid").saveAsTable(f"bucketed.{REVISIONS.name}")
    for table in (NODES, ALIASES):
        site[table].write.saveAsTable(f"bucketed.{table.name}")
    assert not re.search(
        r"Exchange\nInput .*body#",
        plan_of(build_posts(Site(spark, "catalog:bucketed"))),
    )


def test_attributes_use_one_scan_and_one_shuffle(site, plan_of):
    plan = plan_of(build_attributes(site))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1) and "partial_max_by" in plan


def test_classes_use_one_scan_and_one_shuffle(site, plan_of):
    plan = plan_of(class_labels(site))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)


def test_degrees_push_down_index_type_filter(site, plan_of):
    assert "EqualTo(type,field_15)" in plan_of(degree_labels(site))


def test_large_codebook_is_not_broadcast(site, plan_of):
    assert "Broadcast" not in plan_of(major_labels(site))


def test_author_list_reads_neither_bodies_nor_aliases(spark, site, plan_of):
    assert not re.search(
        "body|dst", plan_of(audits.list_authors_to_create(spark, site.source))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, site, plan_of):
    for job in (listings.top_awards_per_category, listings.search_listings):
        assert re.search(
            r"row_number\(\), \d, Partial", plan_of(job(spark, site.source))
        )


def test_latest_majors_use_one_scan_and_three_shuffles(site):
    values_df = latest_major_values(site)
    values_df.collect()
    final_plan = (
        values_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("- Exchange")) == (1, 3)


def test_category_links_use_term_id_as_join_key(site, plan_of):
    plan = plan_of(build_taxonomies(site, ["category"])[1])
    assert re.search(r"Left keys .*source_tid#\d+L", plan) and "term_key" not in plan


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_and_no_row_shuffle(
    spark, plan_of
):
    df = spark.range(20_000).selectExpr("id", "string(id) AS body")
    keys_df = spark.range(0, 20_000, 10)
    filtered_df = bloom_prefilter(df, "id", keys_df, 2000)
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 20_000, 10)) and len(ids) < 2400
    assert bloom_prefilter(
        df, "id", keys_df, 2000, passing=False
    ).count() == 20_000 - len(ids)
    assert not re.search(r"Exchange\nInput .*body#", plan_of(filtered_df))


def test_grid_salted_join_salts_key_skewed_on_both_sides(spark):
    left_df, right_df = (
        spark.range(60).selectExpr("least(id, 3) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = grid_salted_join(left_df, right_df, "key", [3])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert "_line" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_static_lookup_filters_materialized_table_to_batch_key_range(
    spark, site, plan_of
):
    nodes_df = site[NODES].select("nid", "title")
    batch_df = nodes_df.select("nid").orderBy("nid").limit(3)
    joined_df = StaticLookup(nodes_df, "nid").join(batch_df)
    plan = plan_of(joined_df)
    assert NODES.name not in plan and "LessThanOrEqual(nid," in plan
    assert_rows_equal(joined_df, batch_df.join(nodes_df, "nid"))
