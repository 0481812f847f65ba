"""Detect benchmark contamination in training documents.

Benchmark items are indexed for BM25 and queried with every passage of every document. Each candidate is verified by
measuring the overlap of its question and answer with the passage and its context. Words are case-folded sequences of
letters and digits in any script, so matching ignores changes in punctuation, spacing and case. In scripts written
without spaces, each character is a word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from rehome.llm.batches import (
    ALPHANUMERIC,
    TextBatch,
    WordBatch,
    sizes_to_bounds,
    ngram_hashes,
    bounds_to_segment_ids,
    apply_text_udf,
    broadcast_model,
    iter_text_batches,
)
from rehome.llm.folding import UnicodeNormalizer
from rehome.llm.retrieval import Bm25Index, CollectionStats
from rehome.operators.membership import bloom_prefilter
from rehome.runtime import checkpoint, checkpoint_measured

# Maximum size of item text to index and broadcast at once. Larger benchmarks take one pass per shard.
SHARD_BYTES, BYTES_PER_ITEM = 16 << 20, 200

# Floating-point tolerance for comparing a sum of weights with the threshold.
EPSILON = 1e-9

LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"
LEAK_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        *(
            (name, pa.float64())
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    ]
)


@dataclass(frozen=True)
class LeakConfig:
    """Retrieval settings and overlap thresholds for leak detection.

    Args:
        term_words: N-gram size of index terms. Unigrams would match any passage in the same language.
            A shorter item is indexed as a single term and counts as leaked wherever it appears in full.
        stride: Number of words between passage starts; passages are twice this long. Longer items are indexed in
            sections of this length, so each section fits entirely within some passage.
        threshold: Minimum fraction of a section's own BM25 score required to retrieve it.
        run_words: N-gram size for verification. An item's word matches if it is in an n-gram shared with the document.
        both_parts: An item is leaked if at least this fraction of words matches in both its question and its answer.
        one_part: An item is also leaked if at least this fraction matches in either part.
        min_words: Minimum number of matched words in either case. Shorter items must match in full.
    """

    term_words: int = 3
    stride: int = 64
    threshold: float = 0.2
    run_words: int = 4
    both_parts: float = 0.5
    one_part: float = 0.8
    min_words: int = 10


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The question ends at the last question mark. An item without one is treated as a completion task and split at the
    first space in its second half.
    """
    midpoint = "length(text) div 2"
    last_question_mark = (
        "nullif(length(text) - length(substring_index(text, '?', -1)), 0)"
    )
    pos = f"coalesce({last_question_mark}, nullif(locate(' ', text, int({midpoint}) + 1), 0), length(text))"
    return benchmark_df.selectExpr(
        "item_id",
        f"left(text, {pos}) AS question",
        f"substring(text, {pos} + 1) AS answer",
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakConfig = LeakConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the items (``item_id``, ``question``, ``answer``) found anywhere in ``text``.

    Each leak holds the ``item_id``, the retrieval ``score``, and the question and answer overlap; overlap is null for
    a part with no words. Thresholds are inclusive. Null texts and parts are treated as empty, and items are
    deduplicated. All rows and columns are preserved, except that an existing ``leaks`` column is overwritten. An empty
    benchmark yields no leaks, and empty input yields empty output. Each text is processed in full by one task,
    regardless of length, using arrays about twenty times its size.

    The result does not depend on ``shard_bytes``. With one shard, documents are not shuffled. With several, only each
    shard's hits are checkpointed, and only documents with a hit take part in the join.
    """
    part_cols = [
        coalesce(part, lit("")).cast("binary").alias(part)
        for part in ("question", "answer")
    ]
    items_df, metrics = checkpoint_measured(
        items_df.select(col("item_id").cast("bigint"), *part_cols).distinct(),
        bytes=f"coalesce(sum(length(question) + length(answer) + {BYTES_PER_ITEM}), 1)",
    )
    shards = ceil(metrics["bytes"] / shard_bytes)
    if shards == 1:
        return docs_df.withColumn(
            "leaks",
            sort_array(_leaks_column(docs_df, ItemIndex(items_df.collect(), rule))),
        )

    digest = sha2("text", 256).alias("digest")
    indexes = _iter_shard_indexes(items_df, rule, shards)
    shard_dfs = (
        docs_df.select(
            digest, explode_outer(_leaks_column(docs_df, index)).alias("leak")
        )
        for index in indexes
    )
    hits_df = reduce(
        DataFrame.union, (checkpoint(shard_df.dropna()) for shard_df in shard_dfs)
    )
    leaks_df, metrics = checkpoint_measured(
        hits_df.groupBy("digest").agg(collect_set("leak").alias("all")), rows="count(1)"
    )
    keyed_df = docs_df.select(digest, struct("*").alias("row"))
    clean_df, candidates_df = (
        bloom_prefilter(keyed_df, "digest", leaks_df, metrics["rows"], passing)
        for passing in (False, True)
    )
    annotated_df = clean_df.unionByName(
        candidates_df.join(leaks_df, "digest", "left"), allowMissingColumns=True
    )
    leaks = sort_array(coalesce("all", array()))
    return annotated_df.select(
        col("row").withField("leaks", leaks).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leak, unchanged. Null and empty texts are kept."""
    nested_df = docs_df.select("text", struct("*").alias("row"))
    return (
        find_leaks(nested_df, items_df, rule)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


class ItemIndex:
    """Benchmark items with an inverted index of their sections."""

    def __init__(
        self,
        items: Sequence[Row],
        rule: LeakConfig,
        statistics: CollectionStats | None = None,
    ):
        self._rule = rule
        self._ids = [item.item_id for item in items]
        self._folding = UnicodeNormalizer()
        self._question_words, self._words = _item_words(items)
        sections = [
            (idx, terms)
            for idx, words in enumerate(self._words)
            for terms in _split_sections(words, rule)
        ]
        self._item_of = [idx for idx, _ in sections]
        self._term_sizes = sorted(
            {min(len(words), rule.term_words) for words in self._words} - {0}
        )
        self._index = (
            Bm25Index([terms for _, terms in sections], statistics)
            if sections
            else None
        )

    def leaks(self, texts: TextBatch) -> pa.Array:
        words = WordBatch(self._folding.apply(texts), ALPHANUMERIC)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, start, item_idx, score in (
            self._retrieve(hashes, words.bounds) if self._index else ()
        ):
            item_length = len(self._words[item_idx])
            context_start = max(start - item_length, words.bounds[text_idx])
            context_end = min(
                start + 2 * self._rule.stride + item_length, words.bounds[text_idx + 1]
            )
            if overlap := self._verify(item_idx, hashes[context_start:context_end]):
                leak = (overlap[0], round(score, 6), *overlap[1:])
                best_matches[text_idx][item_idx] = max(
                    leak, best_matches[text_idx].get(item_idx, leak)
                )
        leak_lists = [
            [(self._ids[idx], *leak[1:]) for idx, leak in matches.items()]
            for matches in best_matches
        ]
        return pa.array(leak_lists, pa.list_(LEAK_ARROW_TYPE))

    def _retrieve(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage start, item index, score) for every match that reaches the threshold."""
        rule = self._rule
        passage_bounds = sizes_to_bounds(-(-np.diff(bounds) // rule.stride))
        text_ids = bounds_to_segment_ids(passage_bounds)
        starts = bounds[text_ids] + rule.stride * (
            np.arange(len(text_ids)) - passage_bounds[text_ids]
        )
        ends = np.minimum(starts + 2 * rule.stride, bounds[text_ids + 1])
        max_scores = np.zeros(len(starts))
        term_ranges = []
        for size in self._term_sizes:
            positions, terms = self._index.known(ngram_hashes(words, size))
            lo, hi = np.searchsorted(
                positions, [starts, np.maximum(ends - size + 1, starts)]
            )
            prefix_sums = np.append(0, np.cumsum(self._index.maxima[terms]))
            max_scores += prefix_sums[hi] - prefix_sums[lo]
            term_ranges.append((terms, lo, hi))
        # Vectorised first step of WAND: a passage has no pivot unless its score upper bound reaches the threshold.
        for passage in np.flatnonzero(max_scores >= rule.threshold - 1e-6):
            query = sorted(
                {
                    term
                    for terms, lo, hi in term_ranges
                    for term in terms[lo[passage] : hi[passage]]
                }
            )
            for section, score in self._index.search(query, rule.threshold - EPSILON):
                yield text_ids[passage], starts[passage], self._item_of[section], score

    def _verify(
        self, item_idx: int, context: np.ndarray
    ) -> tuple[int, float | None, float | None] | None:
        """Return (matched word count, question overlap, answer overlap) if the item has leaked, otherwise None."""
        rule, words = self._rule, self._words[item_idx]
        ngram_size = min(rule.run_words, len(words))
        ngram_matches = np.isin(
            ngram_hashes(words, ngram_size), ngram_hashes(context, ngram_size)
        )
        is_matched = np.convolve(ngram_matches, np.ones(ngram_size)) > 0
        parts = np.split(is_matched, [self._question_words[item_idx]])
        overlaps = [float(part.mean()) if len(part) else None for part in parts]
        non_null = [overlap for overlap in overlaps if overlap is not None]
        has_min_words = is_matched.sum() >= min(rule.min_words, len(words))
        if has_min_words and (
            min(non_null) >= (rule.both_parts if len(non_null) > 1 else 1)
            or max(non_null) >= rule.one_part
        ):
            return int(is_matched.sum()), *overlaps
        return None


def _leaks_column(docs_df: DataFrame, index: ItemIndex) -> Column:
    broadcast_index = broadcast_model(docs_df.sparkSession, index)
    return apply_text_udf(
        lambda texts: broadcast_index.value.leaks(texts), LEAKS_SCHEMA, "text"
    )


def _iter_shard_indexes(
    items_df: DataFrame, rule: LeakConfig, shards: int
) -> Iterator[ItemIndex]:
    """Yield one index per shard, each using collection statistics computed over all items."""
    items_df = items_df.withColumn("shard", pmod(xxhash64(*items_df.columns), shards))
    sections_df, metrics = checkpoint_measured(
        items_df.mapInArrow(
            partial(_section_rows, rule=rule), "shard bigint, terms array<bigint>"
        ),
        count="count(1)",
        mean_length="avg(size(terms))",
    )
    counts_df = (
        sections_df.selectExpr("shard", "explode(array_distinct(terms)) AS term")
        .groupBy("shard", "term")
        .count()
    )
    counts_df = checkpoint(
        counts_df.selectExpr(
            "shard", "term", "sum(count) OVER (PARTITION BY term) AS holders"
        )
    )
    for shard in range(shards):
        terms = counts_df.filter(col("shard") == shard).toArrow()
        doc_freqs = terms["holders"].to_numpy()[
            np.argsort(terms["term"].to_numpy().view(np.uint64))
        ]
        statistics = CollectionStats(
            metrics["count"], metrics["mean_length"], doc_freqs
        )
        yield ItemIndex(
            items_df.filter(col("shard") == shard).collect(), rule, statistics
        )


def _section_rows(
    batches: Iterator[pa.RecordBatch], rule: LeakConfig
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"shard": pa.int64(), "terms": pa.list_(pa.int64())})
    for items in map(pa.RecordBatch.to_pylist, batches):
        tokenized = zip(items, _item_words(items)[1], strict=True)
        rows = [
            item | {"terms": terms.view(np.int64)}
            for item, words in tokenized
            for terms in _split_sections(words, rule)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _split_sections(words: np.ndarray, rule: LeakConfig) -> list[np.ndarray]:
    """Return the n-gram hashes of each section of an item. The last section is aligned to the end of the item."""
    starts = (
        [
            *range(0, len(words) - rule.stride, rule.stride),
            max(len(words) - rule.stride, 0),
        ]
        if len(words)
        else []
    )
    return [
        ngram_hashes(
            words[start : start + rule.stride], min(rule.term_words, len(words))
        )
        for start in starts
    ]


def _item_words(items: Sequence[Row | dict]) -> tuple[list[int], list[np.ndarray]]:
    """Return each item's question word count and its concatenated question and answer word hashes."""
    questions, answers = (
        list(_word_hashes([item[part] for item in items]))
        for part in ("question", "answer")
    )
    return list(map(len, questions)), [
        np.concatenate(parts) for parts in zip(questions, answers, strict=True)
    ]


def _word_hashes(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    for batch in map(
        UnicodeNormalizer().apply, iter_text_batches(pa.array(texts, pa.large_binary()))
    ):
        words = WordBatch(batch, ALPHANUMERIC)
        hashes = words.hashes()
        yield from (hashes[start:end] for start, end in pairwise(words.bounds))
