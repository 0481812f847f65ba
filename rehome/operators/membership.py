"""Join prefilters that drop non-matching rows before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, struct, xxhash64

from rehome.operators.skew import hot_keys, salted_join

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 22

# The false positive rate is about 1% at 4 keys per word and about 50% at 32.
KEYS_PER_WORD, SATURATED = 4, 32

# Keeps range predicates small enough for database pushdown and for data skipping in file readers.
MAX_SPANS = 64


def bloom_prefilter(
    rows: DataFrame, key: str, keys_df: DataFrame, count: int, passing: bool = True
) -> DataFrame:
    """Return all rows whose ``key`` is among the roughly ``count`` keys in ``keys_df``, plus some false positives.

    A size-bounded Bloom filter is built from the keys and broadcast, so ``rows`` is not shuffled.
    An exact join must follow. If there are enough keys to saturate the filter, all rows pass. With
    ``passing=False``, return the rejected rows instead.
    """
    if count > SATURATED * MAX_FILTER_WORDS:
        return rows.filter(lit(passing))
    words = min(MAX_FILTER_WORDS, count // KEYS_PER_WORD + 1)
    word_index, mask = _bloom_word_and_mask(key, words)
    typed_keys = keys_df.select(col(key).cast(rows.schema[key].dataType))
    bloom_filter = typed_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(bloom_filter), might_contain, "left_semi" if passing else "left_anti"
    )


def filter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys_df``, prefiltering to minimize the shuffle. ``keys_df`` is read three times."""
    return (
        bloom_prefilter(rows, key, keys_df, keys_df.count())
        .join(keys_df.select(key), key, "left_semi")
        .select(*rows.columns)
    )


def selective_join(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Null-safe inner join to a materialized ``lookup`` that few rows match, prefiltering to minimize the shuffle."""
    count = lookup.count()
    key_hash = xxhash64(*key).alias("_hash")
    rows = (rows if count else rows.limit(0)).select("*", key_hash)
    lookup = lookup.select("*", key_hash, struct(*key).alias("_sought")).drop(*key)
    joined = salted_join(
        bloom_prefilter(rows, "_hash", lookup, count),
        lookup,
        "_hash",
        hot_keys(rows, "_hash"),
    )
    return joined.filter(struct(*key) == col("_sought")).drop("_hash", "_sought")


def id_spans(ids: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the inclusive bounds of at most ``MAX_SPANS`` disjoint ranges covering all integers in a column."""
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return []
    bucket = expr(
        f"(CAST({key} AS decimal(20, 0)) - {min_id}) div {(max_id - min_id) // MAX_SPANS + 1}"
    )
    return sorted(
        row[1:]
        for row in ids.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )


def _bloom_word_and_mask(key: str, words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(f"pmod(shiftright(xxhash64({key}), 18), {words})"), expr(mask_expr)
