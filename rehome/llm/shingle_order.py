"""Order each text's shingles by corpus-wide frequency and compute its prefix signatures.

Shingles are hashed to tokens, which are partitioned into shards small enough for one task. Tokens are shuffled as
packed binary, with one row per shard and bundle (a group of texts), and only repeated tokens are shuffled back to their
bundle. Hash collisions make texts look more similar than they are, which can cost an extra verification but never
causes a missed match.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from rehome.llm.batches import (
    SLICE_ROWS,
    TextBatch,
    sizes_to_bounds,
    to_list_array,
    bounds_to_segment_ids,
    apply_text_udf,
    iter_text_batches,
    to_text_batch,
)
from rehome.llm.combinations import (
    LEVEL_SHIFT,
    TOP_LEVEL,
    JaccardConfig,
    frequency_level,
)
from rehome.llm.numbering import ShingleSets
from rehome.runtime import shuffle_partitions

# Target shingle occurrences per shard. Counting them takes about 100 MB per task. A bundle holds half as many.
SHINGLES_PER_SHARD = 2_000_000

# A text's index within its bundle must fit in a uint16.
TEXTS_PER_BUNDLE = (1 << 16) - SLICE_ROWS

# Expected sample occurrences of a hot shingle, meaning one that would fill a quarter of a shard on its own.
HOT_SHINGLE_SAMPLE_HITS = 32

# Maximum number of hot shingles to broadcast, at eight bytes each.
MAX_HOT_SHINGLES = 1_000_000

# One row per bundle stores the bundle metadata in ``roster``: document IDs followed by their shingle set sizes.
PACKED_SCHEMA = (
    "shard bigint, bundle bigint, roster binary, holders binary, rests binary"
)

ENTRY_COLUMNS = ("doc_id", "n_shingles", "bucket", "largest_partner")


def signature_entries(
    texts: DataFrame,
    config: JaccardConfig,
    count: int,
    total_shingles: int,
    shard_size: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Return one row per signature (``bucket``) for each text with enough shared shingles to have a possible match.

    ``texts`` must have ``count`` rows, one per ID, and their shingle set sizes must sum to ``total_shingles``.
    """

    def compute_signatures(bundle: pa.Table) -> pa.Table:
        return _compute_bundle_signatures(bundle, config)

    spark = texts.sparkSession
    words = config.shingle_words
    n_shards = max(
        math.ceil(total_shingles / shard_size), 4 * shuffle_partitions(spark)
    )
    hot_shingles = spark.sparkContext.broadcast(
        _find_hot_shingles(texts, words, count, shard_size // 4)
    )
    sharded = texts.mapInArrow(
        partial(
            _partition_shingles,
            words=words,
            size=shard_size // 2,
            shards=n_shards,
            hot=hot_shingles,
        ),
        PACKED_SCHEMA,
    )
    counted = sharded.groupBy("shard").applyInArrow(
        _count_shard, f"{PACKED_SCHEMA}, levels binary"
    )
    non_empty = counted.filter("length(levels) > 0 OR roster IS NOT NULL")
    return non_empty.groupBy("bundle").applyInArrow(
        compute_signatures, ", ".join(f"{name} bigint" for name in ENTRY_COLUMNS)
    )


def _find_hot_shingles(
    texts: DataFrame, words: int, count: int, min_doc_freq: int
) -> np.ndarray:
    """Return sorted hashes of shingles in roughly ``min_doc_freq`` or more texts. They are only used for routing."""

    def hash_shingles(text_batch: TextBatch) -> pa.Array:
        shingle_sets = ShingleSets(text_batch, words)
        return to_list_array(
            pa.array(shingle_sets.hashes().view(np.int64)), shingle_sets.bounds
        )

    if count < min_doc_freq:
        return np.zeros(0, np.uint64)
    sampled = texts.filter(
        f"pmod(xxhash64(doc_id), {max(min_doc_freq // HOT_SHINGLE_SAMPLE_HITS, 1)}) = 0"
    )
    hash_counts = (
        sampled.select(
            explode(apply_text_udf(hash_shingles, "array<bigint>", "text")).alias(
                "hash"
            )
        )
        .groupBy("hash")
        .count()
    )
    hot_shingles = (
        hash_counts.filter(col("count") >= HOT_SHINGLE_SAMPLE_HITS // 2)
        .orderBy(desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    return np.sort(hot_shingles.toArrow()["hash"].to_numpy().view(np.uint64))


def _iter_bundles(
    batches: Iterable[pa.RecordBatch], words: int, size: int
) -> Iterator[Iterator[np.ndarray]]:
    """Yield the document IDs, shingle set sizes and shingle hashes for each bundle of about ``size`` shingles."""
    buffer = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy().copy()
        for text_batch in iter_text_batches(batch["text"]):
            shingle_sets = ShingleSets(text_batch, words)
            buffer.append(
                (doc_ids[: len(text_batch)], shingle_sets.sizes, shingle_sets.hashes())
            )
            doc_ids = doc_ids[len(text_batch) :]
            n_texts, _, n_shingles = (sum(map(len, arrays)) for arrays in zip(*buffer))
            if n_texts >= TEXTS_PER_BUNDLE or n_shingles >= size:
                yield map(np.concatenate, zip(*buffer))
                buffer = []
    if buffer:
        yield map(np.concatenate, zip(*buffer))


def _partition_shingles(
    batches: Iterable[pa.RecordBatch],
    words: int,
    size: int,
    shards: int,
    hot: Broadcast,
) -> Iterator:
    """Hash-partition each bundle's shingles into shards.

    Hot shingles need no counting, so they are routed by bundle to negative shard IDs and stored as indices into ``hot``.
    """
    for doc_ids, sizes, hashes in _iter_bundles(batches, words, size):
        if not len(hashes):
            continue
        shard_ids = (hashes >> np.uint64(32)).view(np.int64) % shards
        low_bits = hashes.astype(np.uint32)
        salt = int(hashes.sum())
        if len(hot.value):
            hot_indices = np.searchsorted(hot.value, hashes).clip(
                max=len(hot.value) - 1
            )
            is_hot = hot.value[hot_indices] == hashes
            shard_ids[is_hot], low_bits[is_hot] = (
                -1 - salt % shards,
                hot_indices[is_hot],
            )
        order, bounds = _group_by_key(shard_ids + shards)
        metadata = [None] * (len(bounds) - 1)
        metadata[salt % len(metadata)] = np.append(doc_ids, sizes).tobytes()
        yield pa.record_batch(
            {
                "shard": shard_ids[order[bounds[:-1]]],
                "bundle": np.full(len(metadata), doc_ids[0]),
                "roster": pa.array(metadata, pa.binary()),
                "holders": _pack_binary(
                    np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order],
                    bounds,
                ),
                "rests": _pack_binary(low_bits[order], bounds),
            }
        )


def _count_shard(rows: pa.Table) -> pa.Table:
    """Keep only the repeated tokens in each row and add their frequency ``levels``."""
    (doc_indices, row_bounds), (low_bits, _) = _unpack_binary(
        rows["holders"], np.uint16
    ), _unpack_binary(rows["rests"], np.uint32)
    levels = np.full(len(low_bits), TOP_LEVEL, np.uint8)
    if rows["shard"][0].as_py() >= 0:
        order, bounds = _group_by_key(low_bits.astype(np.int64))
        levels[order] = np.repeat(frequency_level(np.diff(bounds)), np.diff(bounds))
    is_repeated = levels > 0
    bounds, columns = sizes_to_bounds(is_repeated)[row_bounds], {
        "holders": doc_indices,
        "rests": low_bits,
        "levels": levels,
    }
    filtered_columns = {
        name: _pack_binary(values[is_repeated], bounds)
        for name, values in columns.items()
    }
    return pa.table(
        {name: rows[name] for name in ("shard", "bundle", "roster")} | filtered_columns
    )


def _compute_bundle_signatures(rows: pa.Table, config: JaccardConfig) -> pa.Table:
    doc_ids, sizes = _unpack_binary(rows["roster"], np.int64)[0].reshape(2, -1)
    (levels, row_bounds), (doc_indices, _) = _unpack_binary(
        rows["levels"], np.uint8
    ), _unpack_binary(rows["holders"], np.uint16)
    shard_bits = (rows["shard"].to_numpy().clip(min=0) % (1 << 24) << 32).view(
        np.uint64
    )[bounds_to_segment_ids(row_bounds)]
    tokens = (
        levels.astype(np.uint64) << LEVEL_SHIFT
        | shard_bits
        | _unpack_binary(rows["rests"], np.uint32)[0]
    )
    tokens = tokens[np.argsort(doc_indices, kind="stable")]
    bounds = sizes_to_bounds(np.bincount(doc_indices, minlength=len(sizes)))
    entries = [np.zeros((len(ENTRY_COLUMNS), 0), np.int64)]
    for doc_index in np.flatnonzero(
        np.diff(bounds) >= config.least_overlap(sizes).clip(min=1)
    ):
        signatures = config.signatures(
            tokens[bounds[doc_index] : bounds[doc_index + 1]], int(sizes[doc_index])
        )
        entries.append(
            np.array(
                np.broadcast_arrays(doc_ids[doc_index], sizes[doc_index], *signatures)
            )
        )
    return pa.table(list(np.hstack(entries)), ENTRY_COLUMNS)


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 32-bit keys and the bounds of each group of equal keys in that order."""
    packed_keys = np.sort(keys << 31 | np.arange(len(keys)))
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = np.diff(packed_keys >> 31) > 0
    return packed_keys & (1 << 31) - 1, np.flatnonzero(is_boundary)


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    batch = to_text_batch(column)
    return batch.data.view(dtype), batch.bounds // np.dtype(dtype).itemsize
