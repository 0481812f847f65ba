"""Detect and collapse consecutively repeated word sequences, as produced by looping generators and broken templates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from rehome.llm.batches import (
    NOT_SPACE,
    TextBatch,
    sizes_to_bounds,
    to_list_array,
    bounds_to_segment_ids,
    apply_text_udf,
    to_struct_array,
)
from rehome.llm.numbering import EncodedWords, factorize
from rehome.llm.squares import find_primitive_squares

MIN_REPEATS, MIN_WORDS = 4, 6

RUNS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def find_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least ``min_words`` words
    that repeats its smallest ``period`` at least ``min_repeats`` times. Runs may overlap and nest. The collapsed
    text drops every word in a run after its first period and joins the remaining words with single spaces.

    A null or blank text has no words or runs and collapses to ''. Duplicate rows and rows with a null id are processed
    as usual, other columns are ignored, and empty input gives empty output. No shuffle is needed. Each text is
    searched in full by a single task, using up to 600 bytes per word of its longest repetitive segment.
    """
    with_runs = docs.select(
        "doc_id", _runs_column(min_repeats, min_words).alias("found")
    )
    return with_runs.selectExpr(
        "doc_id", "found.n_words", "found.runs", "string(found.collapsed) AS collapsed"
    )


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Collapse the runs in ``text``, preserving all rows and columns. Texts without runs are unchanged."""
    with_runs = docs.select(
        struct("*").alias("row"), _runs_column(min_repeats, min_words).alias("found")
    )
    text = expr("if(size(found.runs) > 0, string(found.collapsed), row.text)")
    return with_runs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _runs_column(min_repeats: int, min_words: int) -> Column:
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    search = partial(_find_runs_in_batch, min_repeats=min_repeats, min_words=min_words)
    return apply_text_udf(search, RUNS_SCHEMA, col("text").cast("binary"))


def _find_runs_in_batch(
    texts: TextBatch, min_repeats: int, min_words: int
) -> pa.StructArray:
    words = EncodedWords(texts, NOT_SPACE, keep_case=True)
    runs = {}
    for segment_start, segment_end in _iter_candidate_segments(
        words, min_repeats, min_words
    ):
        # A run is emitted again for each word that extends it, so the last value is its full length.
        for start, length, period in find_primitive_squares(
            words.ids[segment_start:segment_end].tolist()
        ):
            if length >= min_repeats * period and length >= min_words:
                runs[segment_start + start, period] = length
    starts, periods, lengths = (
        np.array(sorted((*run, runs[run]) for run in runs), np.int64)
        .reshape(-1, 3)
        .T.copy()
    )

    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=len(words.ids) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_words = to_list_array(
        words.words.filter(keep_mask).cast(pa.binary()),
        sizes_to_bounds(keep_mask)[words.bounds],
    )
    bounds = np.searchsorted(starts, words.bounds)
    run_structs = to_struct_array(
        start=starts - words.bounds[bounds_to_segment_ids(bounds)],
        length=lengths,
        period=periods,
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        runs=to_list_array(run_structs, bounds),
        collapsed=pc.binary_join(kept_words, b" "),
    )


def _iter_candidate_segments(
    words: EncodedWords, min_repeats: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Split the texts at boundaries no run can cross, so that the automaton resets there and stays small.

    Every bigram in a run occurs once per period, except possibly in the last period.
    """
    text_ids = bounds_to_segment_ids(words.bounds)
    vocab_size = len(words.vocabulary)
    bigrams = factorize(
        (text_ids[1:] * vocab_size + words.ids[1:]) * vocab_size + words.ids[:-1]
    )
    is_frequent = (np.bincount(bigrams)[bigrams] >= min_repeats - 1) & (
        text_ids[1:] == text_ids[:-1]
    )
    starts, inclusive_ends = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    long_enough = inclusive_ends - starts + 1 >= min_words
    return zip(
        starts[long_enough].tolist(),
        (inclusive_ends[long_enough] + 1).tolist(),
        strict=True,
    )
