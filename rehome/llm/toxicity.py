"""Toxicity scoring: a conditional random field (CRF) tags toxic words, and their marginals are summed per document."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length

from rehome.llm.batches import (
    ALPHANUMERIC,
    TextBatch,
    WordBatch,
    ngram_hashes,
    bounds_to_segment_ids,
    apply_text_udf,
    broadcast_model,
    iter_text_batches,
    to_struct_array,
)
from rehome.llm.crf import FEATURE_BITS, Chain, SpanTagger, fit_tagger
from rehome.llm.sampling import balanced_sample, deterministic_uniform
from rehome.runtime import checkpoint_measured

MAX_EXAMPLES = 4000
MAX_SAMPLE_BYTES = 12 << 20
MAX_EXAMPLE_BYTES = 3 << 19
BATCH_BYTES = 1 << 16

# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio for a feature to count as a toxicity cue.
CUE_LIFT, CUE_SURPRISE = 25, 11

# Cap each text's contribution to a feature's count so that its topic words are not mistaken for abuse.
MAX_VOTES_PER_TEXT = 3

# Candidate thresholds on the estimated number of toxic words at which a text is classified toxic. Training picks one.
EVIDENCE_THRESHOLDS = (0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)

RESULT_SCHEMA = "score double, spans array<struct<start: bigint, end: bigint>>"

# A fitted model is serialized as this many small rows, each with a feature bitmap and the nonzero weights.
MODEL_CHUNKS = 64
MODEL_SCHEMA = (
    "used binary, weights binary, transitions array<double>, tolerance double"
)


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    tolerance: float = EVIDENCE_THRESHOLDS[0]


def fit_on_spans(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train on span annotations: ``text``, and toxic ``spans`` with ``start`` and ``end`` offsets in code points.

    The sample is limited to ``max_examples`` texts and about ``max_bytes``. Texts over ``max_example_bytes`` are
    excluded so they cannot dominate it. Rows with nulls are dropped and the sample is deduplicated.
    """
    labelled = examples.select("text", col("spans").alias("label"))
    return _fit_on_executor(
        _sample_examples(labelled, max_examples, max_bytes, max_example_bytes),
        _learn_from_spans,
    )


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train on document-level labels: ``labels`` maps a subset of the ``doc_id`` in ``docs`` to ``toxic`` (0 or 1).

    Word labels are inferred first. All words in clean texts are negative, and a word in a toxic text is positive if it
    or its stem is far more frequent in toxic texts. The class-balanced sample is limited to ``max_examples`` texts and
    about ``max_bytes``. Texts over ``max_example_bytes`` are excluded so they cannot dominate it. Rows with nulls are
    dropped and the sample is deduplicated. If either class is missing, the tagger predicts no spans.
    """
    sampled_labels = balanced_sample(
        labels.select("doc_id", (col("toxic") == 1).alias("label")),
        "label",
        max_examples,
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    return _fit_on_executor(
        _sample_examples(examples, max_examples, max_bytes, max_example_bytes),
        _learn_from_labels,
    )


def toxicity_column(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with each text's ``score`` (0 to 1) and toxic ``spans``, as code point offsets.

    A span is a run of words with marginals of at least 0.5. The score is 0.5 when the sum of squared marginals equals
    ``model.tolerance``. Squaring keeps many small probabilities from adding up to a false positive in a long text. A
    text that is null or has no words scores 0. Each text is processed whole by a single task, regardless of length,
    and needs about 30 times its size in memory.
    """
    model_broadcast = broadcast_model(spark, model)
    return apply_text_udf(
        lambda texts: _score_batch(model_broadcast.value, texts), RESULT_SCHEMA, text
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` and ``spans`` from ``toxicity_column``, replacing any existing columns with those names."""
    prediction = toxicity_column(docs.sparkSession, model)
    return docs.withColumns(
        {"score": prediction["score"], "spans": prediction["spans"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores strictly below ``threshold``. Null and empty texts are kept."""
    return docs.filter(toxicity_column(docs.sparkSession, model)["score"] < threshold)


def _sum_evidence(
    marginals: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.bincount(text_ids, marginals**2, num_texts)


def _score_batch(model: ToxicityModel, texts: TextBatch) -> pa.Array:
    words = WordBatch(texts, ALPHANUMERIC)
    chain = Chain.of(words)
    text_ids = bounds_to_segment_ids(words.bounds)
    marginals, _ = model.tagger.marginals(chain)
    scores = 1 - 0.5 ** (
        _sum_evidence(marginals, text_ids, len(texts)) / model.tolerance
    )

    in_span = marginals >= 0.5
    continues_span = np.append(in_span & np.roll(in_span, 1) & chain.continues, False)
    first_words = np.flatnonzero(in_span & ~continues_span[:-1])
    last_words = np.flatnonzero(in_span & ~continues_span[1:])
    rows = text_ids[first_words]
    spans = to_struct_array(
        start=texts.code_points(rows, words.starts[first_words]),
        end=texts.code_points(rows, words.ends[last_words]),
    )
    spans_per_text = pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.bounds).astype(np.int32), spans
    )
    return to_struct_array(score=scores.round(6), spans=spans_per_text)


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int, max_example_bytes: int
) -> DataFrame:
    """Sample binary ``text`` and ``label`` into one partition, in a deterministic order that mixes the labels."""
    eligible = examples.dropna().filter(octet_length("text") <= max_example_bytes)
    checkpointed, stats = checkpoint_measured(
        eligible, rows="count(1)", bytes="coalesce(sum(octet_length(text)), 0)"
    )
    fraction = min(
        max_examples / max(stats["rows"], 1), max_bytes / max(stats["bytes"], 1)
    )
    sampled = (
        checkpointed.filter(deterministic_uniform("text") < fraction)
        .select(col("text").cast("binary"), "label")
        .distinct()
    )
    sort_keys = deterministic_uniform("text"), "label"
    return (
        sampled.orderBy(*sort_keys)
        .limit(max_examples)
        .coalesce(1)
        .sortWithinPartitions(*sort_keys)
    )


def _fit_on_executor(
    sample: DataFrame, train_fn: Callable[[pa.Table], ToxicityModel]
) -> ToxicityModel:
    """Train on an executor and collect only the weights, since training needs 10x the bounded sample's memory."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            model = train_fn(pa.Table.from_batches(non_empty_batches))
            chunks = np.split(model.tagger.weights.astype("<f4"), MODEL_CHUNKS)
            yield pa.record_batch(
                {
                    "used": [np.packbits(chunk != 0).tobytes() for chunk in chunks],
                    "weights": [chunk[chunk != 0].tobytes() for chunk in chunks],
                    "transitions": [model.tagger.transitions.tolist()] * MODEL_CHUNKS,
                    "tolerance": [model.tolerance] * MODEL_CHUNKS,
                }
            )

    rows = sample.mapInArrow(fit_partition, MODEL_SCHEMA).collect()
    if not rows:
        return ToxicityModel(fit_tagger([]))
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    for chunk, row in zip(np.split(weights, MODEL_CHUNKS), rows, strict=True):
        chunk[np.unpackbits(np.frombuffer(row.used, np.uint8)) == 1] = np.frombuffer(
            row.weights, "<f4"
        )
    return ToxicityModel(
        SpanTagger(weights, np.array(rows[0].transitions)), rows[0].tolerance
    )


def _learn_from_spans(sample: pa.Table) -> ToxicityModel:
    spans = iter(sample["label"].to_pylist())
    batches = []
    for texts, words in _training_batches(sample):
        text_ids = bounds_to_segment_ids(words.bounds)
        starts = texts.code_points(text_ids, words.starts)
        ends = texts.code_points(text_ids, words.ends)
        tags = np.zeros(len(starts), bool)
        for word_slice in map(slice, words.bounds, words.bounds[1:]):
            for span in next(spans):
                tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                    ends[word_slice] > span["start"]
                )
        batches.append((Chain.of(words), tags))
    return ToxicityModel(fit_tagger(batches))


def _learn_from_labels(sample: pa.Table) -> ToxicityModel:
    text_labels = np.array(sample["label"].to_pylist(), bool)
    num_texts = len(sample)
    batches = [
        (Chain.of(words), np.diff(words.bounds))
        for _, words in _training_batches(sample)
    ]
    chains, word_counts = zip(*batches, strict=True)
    text_ids = np.repeat(
        np.arange(num_texts, dtype=np.int32), np.concatenate(word_counts)
    )
    tags = _infer_word_labels(chains, text_ids, text_labels[text_ids])
    split_points = np.cumsum([len(chain.continues) for chain in chains])[:-1]
    tagger = fit_tagger(list(zip(chains, np.split(tags, split_points), strict=True)))
    chains_with_ids = zip(chains, np.split(text_ids, split_points), strict=True)
    evidence = sum(
        _sum_evidence(tagger.marginals(chain)[0], ids, num_texts)
        for chain, ids in chains_with_ids
    )
    return ToxicityModel(
        tagger,
        min(
            EVIDENCE_THRESHOLDS,
            key=lambda threshold: ((evidence >= threshold) != text_labels).sum(),
        ),
    )


def _training_batches(sample: pa.Table) -> Iterator[tuple[TextBatch, WordBatch]]:
    for texts in iter_text_batches(sample["text"], BATCH_BYTES):
        yield texts, WordBatch(texts, ALPHANUMERIC)


def _concat_features(chains: Sequence[Chain], feature_index: int) -> np.ndarray:
    return np.concatenate([chain.features[feature_index] for chain in chains])


def _first_context_occurrences(
    words: np.ndarray, in_toxic_text: np.ndarray, step: int = 1 << 16
) -> np.ndarray:
    """Return the first word index of each distinct (centered trigram, label) pair, hashing ``step`` words at a time."""
    words = np.pad(words, 1)
    context_hashes = in_toxic_text.astype(np.uint64)
    for start in range(0, len(context_hashes), step):
        context_hashes[start : start + step] += ngram_hashes(
            words[start : start + step + 2].astype(np.uint64), 3
        )
    order = context_hashes.argsort(kind="stable")
    is_first = np.ones(len(context_hashes), bool)
    context_hashes.sort()
    is_first[1:] = context_hashes[1:] != context_hashes[:-1]
    return order[is_first]


def _infer_word_labels(
    chains: Sequence[Chain], text_ids: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that are in a toxic text and have a feature associated with toxic texts."""
    # Deduplicate by trigram context so that copied passages count only once.
    unique_indices = _first_context_occurrences(
        _concat_features(chains, -1), in_toxic_text
    )
    toxic_indices = unique_indices[in_toxic_text[unique_indices]]
    clean_indices = unique_indices[~in_toxic_text[unique_indices]]
    has_cue = np.zeros(len(in_toxic_text), bool)
    if not (len(toxic_indices) and len(clean_indices)):
        return has_cue
    prior = len(toxic_indices) / len(unique_indices)
    for features in (
        _concat_features(chains, feature_index)
        for feature_index in range(len(chains[0].features))
    ):
        votes = _count_feature_votes(features[toxic_indices], text_ids[toxic_indices])
        candidates = np.flatnonzero(votes > MAX_VOTES_PER_TEXT)
        n_toxic = votes[candidates]
        n_clean = (
            _count_feature_votes(features[clean_indices], text_ids[clean_indices])[
                candidates
            ]
            + 1e-9
        )
        total = n_toxic + n_clean
        log_likelihood_ratio = n_toxic * np.log(
            n_toxic / (total * prior)
        ) + n_clean * np.log(n_clean / (total * (1 - prior)))
        has_cue |= np.isin(
            features,
            candidates[
                (log_likelihood_ratio >= CUE_SURPRISE)
                & (n_toxic / prior >= CUE_LIFT * n_clean / (1 - prior))
            ],
        )
    return has_cue & in_toxic_text


def _count_feature_votes(features: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    pairs, counts = np.unique(
        text_ids.astype(np.int64) << FEATURE_BITS | features, return_counts=True
    )
    return np.bincount(
        pairs & (1 << FEATURE_BITS) - 1,
        np.minimum(counts, MAX_VOTES_PER_TEXT),
        1 << FEATURE_BITS,
    )
