"""NumPy byte and word views of Arrow text batches, for vectorized processing without per-word loops."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Per-slice limits that bound a task's memory usage. A text over the byte limit gets its own slice.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 2048

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Alternative lookup tables defining which bytes count as word characters.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Nulls are stored as empty texts."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the texts indexed by ``rows``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[rows]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def to_text_batch(texts: pa.Array | pa.ChunkedArray) -> TextBatch:
    """Convert all texts to a single ``TextBatch``. The caller is responsible for bounding their size."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        if len(texts)
        else np.zeros(1, np.int64)
    )
    return TextBatch(
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_batches(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield the texts in order, in batches of bounded size."""
    full_batch, start = to_text_batch(texts), 0
    data, bounds = full_batch.data, full_batch.bounds
    while start < len(texts):
        end_by_bytes = np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        end = min(max(end_by_bytes, start + 1), start + SLICE_ROWS)
        yield TextBatch(
            data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )
        start = end


def apply_text_udf(
    batch_fn: Callable[[TextBatch], pa.Array],
    result_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to slices of a text column as an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(texts, max_bytes)]
        )

    return arrow_udf(process_batch, result_type)(text)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, which a plain broadcast pickles only by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment boundaries."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive word hashes."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes *= np.uint64(HASH_BASE)
        hashes += words[offset : offset + count]
    return splitmix64(hashes)


class WordBatch:
    """A text batch tokenized into maximal runs of word bytes, with ASCII letters lowercased.

    Word ``i`` spans ``starts[i]:ends[i]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: TextBatch, word_bytes: np.ndarray):
        in_word = word_bytes.take(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

        # Prefix sums of byte * base**position give the polynomial hash of any span in O(1).
        self._sums = np.zeros(len(continues_word), np.uint64)
        np.cumsum(
            _powers(HASH_BASE, len(in_word)) * LOWERCASE_TABLE.take(texts.data),
            out=self._sums[1:],
        )
        self._to_origin = _powers(pow(HASH_BASE, -1, 1 << 64), len(in_word))[
            self.starts
        ]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``prefix_bytes`` bytes if specified."""
        ends = (
            self.ends
            if prefix_bytes is None
            else np.minimum(self.ends, self.starts + prefix_bytes)
        )
        polynomial = (self._sums[ends] - self._sums[self.starts]) * self._to_origin
        return splitmix64(
            polynomial + ((ends - self.starts).astype(np.uint64) << np.uint64(32))
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
