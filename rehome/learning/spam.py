"""Spam classification for taxonomy terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from rehome.config import SPAM_NAME_BYTES
from rehome.learning.text import HOLDOUT_MODULUS, with_features, with_probability, words
from rehome.plans.categories import (
    count_nodes_per_term,
    passes_spam_filter,
    min_parent_per_term,
)
from rehome.runtime import shuffle_partitions
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import TERM_DATA

# Spam signals, as (column, regex) pairs.
SPAM_PATTERNS = (
    ("description", r"(?i)https?://|<a\s"),
    ("name", r"(?i)https?://|www\.|[\p{L}\p{N}]{3}\.[a-z]{2,}(?:/|\s|\z)"),
    ("name", r"[!$]{2}"),
)


def _prefix_tokens(tokens: Column, prefix: str) -> Column:
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))


def _word_shapes(col_name: str) -> Column:
    """Extract word-shape features (case, digits and symbols), e.g. 'BUY now!!' gives 'AA' and 'aa!!'."""
    shape = col(col_name)
    for pattern, replacement in (
        (r"\p{Lu}", "A"),
        (r"[\p{L}&&[^A]]", "a"),
        (r"\p{N}", "0"),
        (r"(.)\1+", "$1$1"),
    ):
        shape = regexp_replace(shape, pattern, replacement)
    return F.split(shape, r"\s+")


def flag_spam_terms(
    spark: SparkSession, source: Location, threshold: float = 0.5
) -> DataFrame:
    """Predict each term's spam probability from its name, description and usage.

    There are no ground-truth labels, so this uses weak supervision: ``seed_label`` is 1 for a term with
    at least two spam signals, 0 for one with none, and null otherwise. A logistic regression is fitted on
    the 'train' split, using features such as words, word shapes, length and usage, and then scores every
    term, including the ambiguous ones.

    ``is_spam`` is true if the seed label is 1 or the probability exceeds ``threshold``. ``over_length_limit`` is
    the result of the simple length filter, which misses short spam and drops long legitimate names.
    """
    site = Site(spark, source)
    terms = (
        site[TERM_DATA]
        .repartition(shuffle_partitions(spark), "tid")
        .join(count_nodes_per_term(site), "tid", "left")
        .join(min_parent_per_term(site), "tid", "left")
        .withColumn("over_length_limit", ~passes_spam_filter(SPAM_NAME_BYTES))
        .fillna({"name": "", "description": "", "nodes": 0})
    )
    signal_count = sum(
        col(column).rlike(pattern).cast("int") for column, pattern in SPAM_PATTERNS
    )
    metadata_expr = """array('length:' || floor(log2(1 + length(name))), 'nodes:' || floor(log2(1 + nodes)),
                      'place:' || CASE WHEN parent IS NULL THEN 'none' WHEN parent = 0 THEN 'top' ELSE 'below' END)"""
    tokens = concat(
        _prefix_tokens(words("name"), "name"),
        _prefix_tokens(_word_shapes("name"), "shape"),
        _prefix_tokens(words("description"), "description"),
        _prefix_tokens(
            regexp_extract_all(lower("description"), lit("<([a-z]+)")), "tag"
        ),
        expr(metadata_expr),
    )
    split = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN tid % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    dataset = terms.withColumns(
        {
            "label": when(signal_count != 1, least(signal_count, lit(1))),
            "tokens": tokens,
        }
    ).selectExpr(
        "tid",
        "name",
        "nodes",
        "over_length_limit",
        "label",
        f"{split} AS split",
        "tokens",
    )
    predictions = with_probability(
        with_features(dataset), "split = 'train'", "spam_probability", penalty=0.001
    )
    return predictions.selectExpr(
        "tid",
        "name",
        "nodes AS linked_nodes",
        "split",
        "label AS seed_label",
        "spam_probability",
        f"label <=> 1 OR spam_probability > {float(threshold)}D AS is_spam",
        "over_length_limit",
    )
