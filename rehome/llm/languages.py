"""Language identification with a byte-level recurrent network, mean-pooled over the letters of each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, substring, when

from rehome.llm.batches import (
    TextBatch,
    sizes_to_bounds,
    bounds_to_segment_ids,
    apply_text_udf,
    to_struct_array,
)
from rehome.llm.gru import PADDING, AdamOptimizer, ByteNetwork
from rehome.llm.sampling import balanced_sample, deterministic_uniform

UNDETERMINED = "und"

LETTER_PATTERN = r"\p{L}"

# Symbols included in pooling: A-Z, a-z and all non-ASCII bytes.
POOLING_MASK = np.array(
    [byte > 127 or bytes([byte]).isalpha() for byte in range(PADDING)] + [False],
    np.float32,
)

# Texts are split into consecutive windows, each with a fresh hidden state, so many can be batched per matrix operation.
WINDOW_BYTES, WINDOWS_AT_ONCE = 128, 768

EXCERPT_CHARACTERS = 400
TRAINING_BYTES = 48
TRAINING_WINDOWS = 96
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork

    def pooled(self, texts: TextBatch) -> np.ndarray:
        """Return each text's language probabilities, averaged over its letter bytes."""
        window_bounds = sizes_to_bounds(-(-np.diff(texts.bounds) // WINDOW_BYTES))
        text_indices = bounds_to_segment_ids(window_bounds)
        starts = texts.bounds[text_indices] + WINDOW_BYTES * (
            np.arange(len(text_indices)) - window_bounds[text_indices]
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + WINDOWS_AT_ONCE)
            symbols = _extract_windows(
                texts, text_indices[batch], starts[batch], WINDOW_BYTES
            )
            probabilities = self.network.probabilities(symbols)
            probabilities *= POOLING_MASK.take(symbols)[:, None]
            np.add.at(sums, text_indices[batch], probabilities.sum(0).T)
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 8000,
    hidden_size: int = 10,
    steps: int = 250,
    seed: int = 0,
    max_characters: int = EXCERPT_CHARACTERS,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows, sampled evenly across languages.

    Each example is an excerpt of at most ``max_characters`` from anywhere in its text, which also bounds the sample's
    size in bytes. Rows with no language or no letters are skipped, and duplicate rows count once. With no examples,
    the model's language list is empty.
    """
    max_offset = greatest(F.length("text") - max_characters, lit(0))
    excerpt = substring(
        "text",
        (deterministic_uniform("text") * max_offset).cast("int") + 1,
        max_characters,
    )
    excerpts = examples.select(col("lang").cast("string"), excerpt.alias("text"))
    sample = balanced_sample(excerpts, "lang", max_examples).filter(
        col("text").rlike(LETTER_PATTERN)
    )
    rows = sorted(
        (lang, bytes(text))
        for lang, text in sample.select("lang", col("text").cast("binary")).collect()
    )

    languages, class_offsets, class_counts = np.unique(
        [lang for lang, _ in rows], return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(hidden_size, len(languages), rng)
    sizes = np.array([len(text) for _, text in rows])
    texts = TextBatch(
        np.frombuffer(b"".join(text for _, text in rows), np.uint8),
        sizes_to_bounds(sizes),
    )
    optimizer = AdamOptimizer(network.weights())
    for step in range(steps if len(languages) > 1 else 0):
        labels = rng.integers(len(languages), size=TRAINING_WINDOWS)
        text_indices = class_offsets[labels] + rng.integers(class_counts[labels])
        starts = texts.bounds[text_indices] + rng.integers(
            np.maximum(sizes[text_indices] - TRAINING_BYTES, 0) + 1
        )
        gradients = network.gradients(
            _extract_windows(texts, text_indices, starts, TRAINING_BYTES), labels
        )
        optimizer.step(gradients, LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each ``text`` as ``lang_pred``, and its pooled probability as ``score``.

    A text that is null or has no letters gets 'und' and 0, as does every text if the model has no languages. Ties are
    broken alphabetically. All rows, including duplicates, are kept with their other columns; existing ``lang_pred`` and
    ``score`` columns are overwritten, and empty input gives empty output. No shuffle is needed. Each text is processed
    in full, regardless of length, in bounded batches of windows.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_batch(texts: TextBatch) -> pa.Array:
        probabilities = model.pooled(texts)
        scores = probabilities.max(1)
        lang_indices = np.where(
            scores > 0, probabilities.argmax(1), len(model.languages)
        )
        return to_struct_array(
            lang=pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
            score=scores.round(5),
        )

    prediction = apply_text_udf(
        predict_batch,
        "lang string, score double",
        when(col("text").rlike(LETTER_PATTERN), col("text")),
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _extract_windows(
    texts: TextBatch, text_indices: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return ``length`` symbols from each start offset, shaped (position, window) and padded past the end of the text."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < texts.bounds[text_indices + 1],
        texts.data.take(positions, mode="clip"),
        np.int64(PADDING),
    )
