"""Document fingerprinting by consistent weighted sampling (Ioffe, 2010), using built-in Spark functions.

Two fingerprints match at each coordinate with probability equal to the generalised Jaccard similarity of
their weights: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rehome.llm.expressions import bind_once, named_struct, text_or_empty
from rehome.runtime import checkpoint_measured

NUM_SAMPLES = 48

# Each coordinate is stored in 16 bits, so two different samples collide with probability 1/65,536.
HEX_DIGITS = 4

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _uniform_sql(number: int) -> str:
    """Return SQL for one of four independent Uniform(0, 1) values, deterministic for a given term and seed."""
    bits = f"shiftright(xxhash64(_term ^ (_seed | {number // 2 << 30})), {number % 2 * 32}) & {(1 << 32) - 1}L"
    return f"((double({bits}) + 0.5D) * {2.0**-32!r}D)"


# From these, r = -ln(U1 * U2) and c = -ln(U3 * U4) follow Gamma(2, 1), and beta = -ln(U2) / r is uniform; all three
# are independent.
U1, U2, U3, U4 = map(_uniform_sql, range(4))

# A weight is quantised to step t = floor(ln(weight) / r + beta), and its term has rank c / exp(r * (t - beta + 1)).
# The rank depends only on the term and its step, so the minimum rank alone identifies the sample.
STEP = f"rint(ln({U2} / _weight) / ln({U1} * {U2}) - 0.5D)"
LOG_RANK = f"ln(-ln({U3} * {U4}) * {U1}) + ln({U1} * {U2}) * {STEP}"

# The minimum rank is exponentially distributed with the total weight as its rate, so it exceeds this multiple of its
# mean with probability about 1e-13. A lower bound prunes most terms without computing a logarithm: c is at least
# 1 - U3 * U4, and the remaining factor is at least U1 up to step 0, and at least U1 * U2 / weight at any step.
PRUNING_THRESHOLD = 30.0
CANDIDATE_PREDICATE = (
    f"(1D - {U3} * {U4}) * {U1} * if(_weight * {U1} < 1D, _weight, {U2}) <= _ceiling"
)


def fingerprint_texts(
    docs_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each full ``text``, weighting lowercased words by term frequency.

    Null texts and texts with no words share one fingerprint. Rows with duplicate keys, including null keys, are merged
    using each word's maximum count. The ``passthrough`` columns are preserved and must be constant per key. Other
    columns are ignored, and empty input yields empty output.
    """
    words = regexp_extract_all(lower(text_or_empty()), lit(TERM_PATTERN), 0)
    terms_df = docs_df.select(*keys, *passthrough, inline_outer(_term_counts(words)))
    return fingerprint_weights(terms_df, keys, samples, "total", passthrough)


def fingerprint_weights(
    terms_df: DataFrame,
    keys: Sequence[str],
    samples: int = NUM_SAMPLES,
    total: str | None = None,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keys`` and a hex ``fingerprint`` for each group of rows with a ``term`` and real-valued ``weight``.

    Null and non-positive weights are treated as absent, and duplicate terms use their maximum weight. Each coordinate
    is a minimum that is partially aggregated before the shuffle, so groups can be any size. If ``total`` names a column
    holding the group's total weight, pruning skips most logarithms. The rare groups in which pruning may have removed
    a minimum are recomputed without it, so the result is the same.
    """
    if total is None:
        return _weighted_minhash(terms_df, keys, samples, None, passthrough).drop(
            "is_sure"
        )
    minhash_df, metrics = checkpoint_measured(
        _weighted_minhash(terms_df, keys, samples, total, passthrough),
        unsure="count_if(NOT is_sure)",
    )
    exact_df = minhash_df.filter("is_sure")
    retry_keys_df = minhash_df.filter("NOT is_sure").select(
        struct(*keys).alias("_unsure")
    )
    if metrics["unsure"]:
        retry_terms_df = terms_df.join(
            retry_keys_df, struct(*keys) == col("_unsure"), "left_semi"
        )
        exact_df = exact_df.union(
            _weighted_minhash(retry_terms_df, keys, samples, None, passthrough)
        )
    return exact_df.drop("is_sure")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of coordinates at which two fingerprints match."""
    starts = sequence(lit(1), length(left), lit(HEX_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, HEX_DIGITS)
        == substring(right, pos, HEX_DIGITS),
    )
    return array_size(matches) / array_size(starts)


def _weighted_minhash(
    terms_df: DataFrame,
    keys: Sequence[str],
    samples: int,
    total: str | None,
    passthrough: Sequence[str],
) -> DataFrame:
    """Compute weighted MinHash fingerprints, setting ``is_sure`` where pruning cannot have changed any minimum."""
    weight = when(col("weight") > 0, col("weight").cast("double"))
    cutoff = coalesce(try_divide(weight * PRUNING_THRESHOLD, total or weight), lit(1.0))
    prepared_df = terms_df.withColumns(
        {"_term": xxhash64("term"), "_weight": weight, "_ceiling": cutoff}
    )
    prepared_df = prepared_df.withColumn(
        "_seed", explode(sequence(lit(0), lit(samples - 1)))
    )
    # The first sample is never pruned, so no group is dropped. Only this sample holds the passthrough columns.
    payload = when(
        col("_seed") == 0, struct(*passthrough) if passthrough else lit(True)
    ).alias("_carried")
    candidates = prepared_df.filter(f"_seed = 0 OR {CANDIDATE_PREDICATE}").groupBy(
        *keys, "_seed", payload
    )
    minima_df = candidates.agg(
        expr(f"min({LOG_RANK}) AS _least"),
        expr("ln(min(_ceiling / _weight)) AS _pruned"),
    )
    coordinate = lpad(
        F.hex(pmod(xxhash64("_least"), 16**HEX_DIGITS)), HEX_DIGITS, "0"
    ).alias("digits")
    digits = sort_array(collect_list(struct("_seed", coordinate)))["digits"]
    is_exact = expr(
        f"count_if(_least IS NULL OR _least <= _pruned) = {samples} AS is_sure"
    )
    payload_aggs = [
        any_value(col("_carried")[name], True).alias(name) for name in passthrough
    ]
    return minima_df.groupBy(*keys).agg(
        *payload_aggs, lower(array_join(digits, "")).alias("fingerprint"), is_exact
    )


def _term_counts(words: Column) -> Column:
    """Count words by sorting within the row, returning structs of ``term`` (hash), ``weight`` (count) and ``total``."""

    def run_length_encode(terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(run_end: Column, number: Column) -> Column:
                count = run_end - coalesce(get(run_ends, number - 1), lit(-1))
                return named_struct(
                    term=terms[run_end], weight=count, total=size(terms)
                )

            return transform(run_ends, encode_run)

        end_indices = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
        )
        return bind_once(array_compact(end_indices), encode_runs)

    return bind_once(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )
