"""Exact BM25 top-k document retrieval for a set of queries.

Document texts are never shuffled. Each block of queries takes two scans: one to count document frequencies, and one to
compute the top k per partition. Only those counts and the per-partition results are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rehome.llm.batches import broadcast_model, iter_text_batches, to_text_batch
from rehome.llm.max_sketches import (
    TopKDocuments,
    Bm25Scorer,
    TermCounts,
    WeightedQueries,
)
from rehome.operators.sequences import top_per_group
from rehome.runtime import checkpoint, checkpoint_measured

# Target size of each broadcast block of queries, and the bytes that each top-k slot adds to that size.
BLOCK_BYTES, PLACE_BYTES = 4 << 20, 16

# Bytes of text that a task sketches per batch.
SKETCH_BATCH_BYTES = 2 << 20

# The corpus's document and term totals are aggregated with the document frequencies, in two slots after the vocabulary.
NUM_CORPUS_TOTALS = 2


def search(
    docs: DataFrame,
    queries: DataFrame,
    places: int = 20,
    scorer: Bm25Scorer = Bm25Scorer(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``places`` documents for each query ``item_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Repeated query terms count
    once per occurrence. Only positive scores are ranked, with ties broken by ascending id. The result is exact and
    independent of ``block_bytes``.

    A query or document that is null or has no terms matches nothing and is excluded from the document count. Rows with
    a null id are dropped. Duplicate documents are counted and ranked separately, while a duplicate ``item_id`` is
    searched once, using its greatest text. Other columns are ignored, and the output is empty if either input is. Each
    text is loaded in full, regardless of length, into arrays about twenty times its size.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).dropna(subset="doc_id")
    unique_queries, metrics = checkpoint_measured(
        queries.groupBy("item_id")
        .agg(F.max(col("text").cast("binary")).alias("text"))
        .dropna(),
        bytes=f"coalesce(sum(bigint(length(text)) + {places * PLACE_BYTES}), 1)",
    )
    num_blocks = math.ceil(metrics["bytes"] / block_bytes)
    query_blocks = (
        unique_queries.filter(f"pmod(xxhash64(item_id), {num_blocks}) = {block_id}")
        for block_id in range(num_blocks)
    )
    return reduce(
        DataFrame.union,
        (_search_block(texts, block, places, scorer) for block in query_blocks),
    )


def _search_block(
    texts: DataFrame, query_block: DataFrame, places: int, scorer: Bm25Scorer
) -> DataFrame:
    queries = query_block.toArrow()
    spark = texts.sparkSession
    weighted_queries = _compute_query_weights(
        texts, TermCounts(to_text_batch(queries["text"])), scorer
    )
    query_broadcast = broadcast_model(
        spark, (queries["item_id"].combine_chunks(), weighted_queries)
    )
    schema = f"item_id {query_block.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    local_top_k = texts.mapInArrow(
        partial(_partition_top_k, shared=query_broadcast, places=places), schema
    )
    global_top_k = top_per_group(local_top_k, ["item_id"], "score DESC, doc_id", places)
    ranking = checkpoint(
        global_top_k.selectExpr("item_id", "place AS rank", "doc_id", "score")
    )
    query_broadcast.unpersist()
    return ranking


def _compute_query_weights(
    texts: DataFrame, queries: TermCounts, scorer: Bm25Scorer
) -> WeightedQueries:
    """Compute IDF weights over the whole corpus, collecting one count per distinct query term to the driver."""
    vocabulary = broadcast_model(texts.sparkSession, queries.vocabulary)
    partition_counts = texts.select("text").mapInArrow(
        partial(_count_partition_terms, vocabulary=vocabulary),
        "term bigint, count bigint",
    )
    total_counts = (
        partition_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    )
    vocabulary.unpersist()
    counts = np.zeros(len(queries.vocabulary) + NUM_CORPUS_TOTALS, np.int64)
    counts[total_counts["term"].to_numpy()] = total_counts["count"].to_numpy()
    *doc_freqs, num_docs, num_terms = counts.tolist()
    weights = np.array(
        [
            scorer.weight(doc_freq, num_docs) if doc_freq else 0
            for doc_freq in doc_freqs
        ],
        np.int64,
    )
    return WeightedQueries(queries, weights, num_docs, num_terms, scorer)


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary.value) + NUM_CORPUS_TOTALS, np.int64)
    for batch in batches:
        for documents in map(TermCounts, iter_text_batches(batch["text"])):
            doc_freqs = np.append(np.bincount(documents.term), 0)[
                documents.find(vocabulary.value)
            ]
            counts += np.append(
                doc_freqs,
                [np.count_nonzero(documents.lengths), documents.lengths.sum()],
            )
    yield pa.record_batch({"term": np.flatnonzero(counts), "count": counts[counts > 0]})


def _partition_top_k(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, places: int
) -> Iterator[pa.RecordBatch]:
    item_ids, weighted_queries = shared.value
    top_k = TopKDocuments(weighted_queries, places)
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for texts in iter_text_batches(batch["text"], SKETCH_BATCH_BYTES):
            top_k.challenge(doc_ids[: len(texts)], texts)
            doc_ids = doc_ids[len(texts) :]
    filled_slots = np.nonzero(top_k.scores)
    results = {
        "item_id": item_ids.take(filled_slots[0]),
        "doc_id": top_k.doc_ids[filled_slots],
        "score": top_k.scores[filled_slots],
    }
    yield pa.record_batch(results)
