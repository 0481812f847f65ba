"""Pack documents into training sequences in Hilbert curve order, so that each sequence holds related documents."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from rehome.llm.batches import (
    TextBatch,
    sizes_to_bounds,
    bounds_to_segment_ids,
    apply_text_udf,
    splitmix64,
    broadcast_model,
    iter_text_batches,
    to_struct_array,
)
from rehome.llm.tokenizing import TOKENIZE_BATCH_BYTES, Vocabulary
from rehome.operators.sequences import range_bucket_index, compute_range_bounds
from rehome.runtime import checkpoint

# Token counts are hashed into FEATURES features and projected onto a grid with 2 ** GRID_BITS cells per axis.
FEATURES, DIMENSIONS, GRID_BITS = 512, 4, 11

# The remaining sort key bits hold a hash of the id, so a cell with many documents can be split across tasks.
TIEBREAK_BITS = 63 - DIMENSIONS * GRID_BITS

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, concatenate in Hilbert order and split the stream into sequences.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian uint32.
    Sequence ids start at 0, and every sequence but the last is full. The result is independent of partitioning.

    A null or empty text yields only ``end_id``. Documents in the same cell are ordered by id hash. Duplicate rows
    and rows with a null id are packed as usual, other columns are ignored, and empty input gives empty output.
    """
    vocabulary = Vocabulary(tokenizer_path)
    token_dtype = np.dtype(
        "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"
    )
    broadcast_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    projection = np.random.default_rng(seed).normal(size=(FEATURES, DIMENSIONS))
    token_to_feature = (
        splitmix64(np.arange(vocabulary.size, dtype=np.uint64)) % FEATURES
    ).astype(np.int16)

    def encode(texts: TextBatch) -> pa.Array:
        ids, bounds = broadcast_vocabulary.value.ids(texts)
        counts = np.array(
            [
                np.bincount(features, minlength=FEATURES)
                for features in np.split(token_to_feature[ids], bounds[1:-1])
            ]
        )
        ids_with_eos = np.insert(ids.astype(token_dtype), bounds[1:], end_id)
        return to_struct_array(
            cell=hilbert_index(_project_to_grid(counts, projection), GRID_BITS),
            doc_tokens=np.diff(bounds) + 1,
            ids=_to_binary_array(ids_with_eos, bounds + np.arange(len(bounds))),
        )

    text = make_valid_utf8("text")
    encoded = apply_text_udf(
        encode, "cell bigint, doc_tokens bigint, ids binary", text, TOKENIZE_BATCH_BYTES
    )
    sort_key = shiftleft(encoded["cell"], TIEBREAK_BITS) + pmod(
        xxhash64("doc_id"), 1 << TIEBREAK_BITS
    )
    columns = [
        col("doc_id").cast("bigint"),
        sort_key,
        encoded["doc_tokens"],
        encoded["ids"],
    ]
    tokenized = checkpoint(
        docs.select(*columns).toDF("doc_id", "key", "doc_tokens", "ids")
    )
    return _with_positions(tokenized).mapInArrow(
        lambda batches: _split_into_pieces(batches, token_dtype, sequence_length),
        PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` in offset order for each ``sequence_id``. A group holds at most one sequence's tokens."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return pieces.groupBy("sequence_id").agg(concatenated.alias("ids"))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits of all axes now gives the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _project_to_grid(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project the square roots of the relative feature frequencies (a unit vector) and quantize to grid cells."""
    points = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) @ projection
    return (
        ((np.tanh(0.8 * points) + 1) / 2 * ((1 << GRID_BITS) - 1))
        .round()
        .astype(np.int64)
    )


def _with_positions(tokenized: DataFrame) -> DataFrame:
    """Range-partition and sort by key, then add ``position``, the global offset of each document's first token.

    Only the token count of each range is collected to the driver.
    """
    range_bounds = compute_range_bounds(tokenized, "key") or [0]
    bucketed = tokenized.withColumn("range", range_bucket_index("key", range_bounds))
    totals = dict(bucketed.groupBy("range").sum("doc_tokens").collect())
    prefix_sums = accumulate(
        (totals.get(range_id, 0) for range_id in range(len(range_bounds))), initial=0
    )
    range_offset = expr(
        f"array({', '.join(f'{n_tokens}L' for n_tokens in prefix_sums)})[range]"
    )
    window = (
        Window.partitionBy("range")
        .orderBy("key", "doc_id", "ids")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = range_offset + F.sum("doc_tokens").over(window) - col("doc_tokens")
    return bucketed.select("doc_id", position.alias("position"), "ids")


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], token_dtype: np.dtype, seq_len: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for chunk in iter_text_batches(batch["ids"]):
            docs = batch.slice(row_offset, len(chunk))
            bounds = chunk.bounds // token_dtype.itemsize
            row_offset += len(chunk)
            doc_starts = docs["position"].to_numpy()
            sizes = np.diff(bounds)
            doc_piece_bounds = sizes_to_bounds(
                (doc_starts + sizes - 1) // seq_len - doc_starts // seq_len + 1
            )
            doc_indices = bounds_to_segment_ids(doc_piece_bounds)
            sequence_ids = (
                doc_starts[doc_indices] // seq_len
                + np.arange(len(doc_indices))
                - doc_piece_bounds[doc_indices]
            )
            positions = np.maximum(sequence_ids * seq_len, doc_starts[doc_indices])
            starts = positions - doc_starts[doc_indices]
            piece_token_bounds = np.append(bounds[doc_indices] + starts, bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_token_bounds),
                    "doc_tokens": sizes[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": positions % seq_len,
                    "ids": _to_binary_array(
                        chunk.data.view(token_dtype).astype("<u4"), piece_token_bounds
                    ),
                }
            )


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
