"""Count tokens without materializing token IDs: tokenize each distinct pre-token once and join the counts back."""

from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    octet_length,
)

from rehome.llm.batches import (
    TextBatch,
    to_list_array,
    bounds_to_segment_ids,
    apply_text_udf,
    broadcast_model,
    to_struct_array,
)
from rehome.llm.expressions import text_or_empty
from rehome.llm.sampling import deterministic_uniform
from rehome.llm.tokenizing import Vocabulary, pre_tokenize
from rehome.runtime import checkpoint

# Maximum number and byte length of broadcast pre-tokens, and the approximate number of documents sampled to pick them.
COMMON_PRE_TOKENS = 250_000
COMMON_BYTES = 48
SAMPLED_DOCUMENTS = 10_000

PARTIAL_COUNT_SCHEMA = (
    "known bigint, rest array<struct<pre_token: binary, frequency: int>>"
)

# Keep batches small, because counting allocates arrays many times the size of the batch.
COUNT_BATCH_BYTES = 1 << 19


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_limit: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    The most frequent pre-tokens would be hot join keys, so their token counts are broadcast for a map-side join.
    All others are counted and joined through a shuffle. The join strategy never affects the result.

    Null text is treated as empty. Duplicate rows and rows with a null ID are each counted independently, other
    columns are ignored, and empty input produces empty output.
    """
    vocabulary = broadcast_model(docs.sparkSession, Vocabulary(tokenizer_path))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    frequent = _with_piece_counts(
        _most_frequent_pre_tokens(texts, broadcast_limit), vocabulary
    ).toArrow()
    count_lookup = dict(
        zip(
            frequent["pre_token"].to_pylist(),
            frequent["pieces"].to_pylist(),
            strict=True,
        )
    )

    partial_counts = checkpoint(
        _compute_partial_counts(texts, count_lookup).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    unmatched = partial_counts.select("row", inline("rest"))
    joined = unmatched.join(
        _with_piece_counts(unmatched.select("pre_token").distinct(), vocabulary),
        "pre_token",
    )
    joined_totals = joined.groupBy("row").agg(
        expr("sum(bigint(frequency) * pieces) AS joined")
    )
    return partial_counts.join(joined_totals, "row", "left").selectExpr(
        "doc_id", "n_bytes", "known + coalesce(joined, 0) AS n_tokens"
    )


def _most_frequent_pre_tokens(texts: DataFrame, limit: int) -> DataFrame:
    sampled = texts.filter(
        deterministic_uniform("doc_id") * texts.count() < SAMPLED_DOCUMENTS
    )
    pre_tokens = _compute_partial_counts(sampled, {}).select(
        explode("rest.pre_token").alias("pre_token")
    )
    repeated = (
        pre_tokens.filter(length("pre_token") <= COMMON_BYTES)
        .groupBy("pre_token")
        .count()
        .filter("count > 1")
    )
    return repeated.orderBy(desc("count"), "pre_token").limit(limit).select("pre_token")


def _compute_partial_counts(
    texts: DataFrame, count_lookup: Mapping[bytes, int]
) -> DataFrame:
    """Return each text's token count from the lookup (``known``) and unmatched pre-token frequencies (``rest``)."""
    # Each worker deserializes a broadcast once, which avoids rebuilding the lookup table for every batch.
    broadcast_lookup = broadcast_model(texts.sparkSession, count_lookup)

    def count_batch(batch: TextBatch) -> pa.Array:
        distinct, occurrences, bounds = pre_tokenize(batch)
        pairs, frequencies = np.unique(
            bounds_to_segment_ids(bounds) << 32 | occurrences, return_counts=True
        )
        row_indices = pairs >> 32
        codes = pairs & 0xFFFFFFFF
        matches = map(
            broadcast_lookup.value.get,
            distinct.to_numpy(zero_copy_only=False),
            repeat(-1),
        )
        token_counts = np.fromiter(matches, np.int32, len(distinct))[codes]
        is_unmatched = token_counts < 0
        unmatched = to_struct_array(
            pre_token=distinct.take(codes[is_unmatched]),
            frequency=frequencies[is_unmatched],
        )
        return to_struct_array(
            known=np.bincount(
                row_indices, frequencies * token_counts.clip(0), len(batch)
            ).astype(np.int64),
            rest=to_list_array(
                unmatched,
                np.searchsorted(row_indices[is_unmatched], np.arange(len(bounds))),
            ),
        )

    counts = apply_text_udf(
        count_batch, PARTIAL_COUNT_SCHEMA, "text", COUNT_BATCH_BYTES
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    return texts.select(
        "doc_id", n_bytes, counts["known"].alias("known"), counts["rest"].alias("rest")
    )


def _with_piece_counts(pre_tokens: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def count_pieces(batch: pa.Array) -> pa.Array:
        return vocabulary.value.count_pieces(batch)

    return pre_tokens.withColumn("pieces", arrow_udf(count_pieces, "int")("pre_token"))
