"""Measure how database collation affects name matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    rtrim,
    when,
)

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.text import normalize_name
from rehome.operators.membership import bloom_prefilter
from rehome.operators.reshape import union_batches
from rehome.operators.skew import checkpoint_with_hot_keys, salted_join
from rehome.plans.taxonomies import build_vocabulary, with_target_taxonomy_names
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import SEARCH_INDEX

# Each collation key is prefixed with its rule's digit so that the keys of all rules can share one column.
RULES = {"exact": "0", "case_blind": "1", "accent_blind": "2"}


def compare_name_collations(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the nodes whose indexed words match each term's name under three collation rules.

    'exact' compares code points, 'case_blind' ignores case and trailing spaces, and 'accent_blind' also ignores
    accents. ``accent_twins`` counts the other terms that collide with the term only under 'accent_blind'. Blank names
    never match. If the last two rules give different results, review the ``ignore_accents`` setting before migrating.
    """
    site = Site(spark, source, config)
    term_cols = ["taxonomy", "source_tid", "name"]
    terms = with_target_taxonomy_names(build_vocabulary(site), config).select(
        *term_cols
    )
    term_keys, hot_keys = checkpoint_with_hot_keys(
        terms.select(*term_cols, explode_outer(_collation_keys("name")).alias("form")),
        "form",
    )

    # Few words match a term name, so apply a Bloom filter at scan time, before the shuffle.
    words = site[SEARCH_INDEX].select(
        "sid", "word", _collation_key("word", "accent_blind").alias("form")
    )
    word_keys = bloom_prefilter(words, "form", term_keys, term_keys.count()).select(
        "sid", explode(_collation_keys("word")).alias("form")
    )
    counts = (
        union_batches([word_keys.distinct(), term_keys.select("form", "name")])
        .groupBy("form")
        .agg(count("sid").alias("nodes"), count("name").alias("namesakes"))
    )

    def count_for_rule(rule: str, count_col: str) -> Column:
        return F.max(
            when(col("form").startswith(RULES[rule]), col(count_col)).otherwise(0)
        )

    accent_collisions = count_for_rule("accent_blind", "namesakes") - count_for_rule(
        "case_blind", "namesakes"
    )
    by_term = salted_join(term_keys, counts, "form", hot_keys, "left").groupBy(
        *term_cols
    )
    return by_term.agg(
        *[count_for_rule(rule, "nodes").alias(f"{rule}_nodes") for rule in RULES],
        accent_collisions.alias("accent_twins"),
    )


def _collation_key(text_col: str, rule: str) -> Column:
    return concat(
        lit(RULES[rule]),
        (
            col(text_col)
            if rule == "exact"
            else normalize_name(text_col, rule == "accent_blind")
        ),
    )


def _collation_keys(text_col: str) -> Column:
    return when(
        rtrim(text_col) != "",
        array(*[_collation_key(text_col, rule) for rule in RULES]),
    )
