"""Shingle set sketches: circulant MinHash (Li and Li, 2022) to generate candidates, and bitmaps to prune them."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rehome.llm.batches import TextBatch, splitmix64, to_struct_array
from rehome.llm.numbering import ShingleSets

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>, bitmap binary"

BITMAP_BITS_PER_SHINGLE = 4
SHINGLES_AT_ONCE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words per shingle)
    is at least ``percent`` / 100. With the default bands, the probability that a pair shares no bucket is 5e-6 at
    similarity 0.75 and 5e-8 at 0.8. Both permutations have length ``2 ** universe_bits``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    universe_bits: int = 21
    seed: int = 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set, splitting on ASCII whitespace. A text with too few words is one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


class CirculantSketcher:
    """Computes a full MinHash signature from only two permutations.

    The first maps shingles to positions. Signature element k is the minimum at those positions of the second,
    circularly shifted by k, so all hash values for one shingle form a contiguous window of the second permutation.
    """

    def __init__(self, similarity: MinHashConfig):
        self.similarity = similarity
        rng = np.random.RandomState(similarity.seed)
        universe_size = 1 << similarity.universe_bits
        self.scatter, self.values = (
            rng.permutation(universe_size).astype(np.int32) for _ in range(2)
        )
        n_hashes = similarity.bands * similarity.band_rows
        self._stretches = sliding_window_view(
            np.resize(self.values, universe_size + n_hashes - 1), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.scatter[
            shingles >> np.uint64(64 - self.similarity.universe_bits)
        ]
        minima = np.full(self._stretches.shape[1], len(self.values), np.int32)
        for start in range(0, len(positions), SHINGLES_AT_ONCE):
            np.minimum(
                minima,
                self._stretches[positions[start : start + SHINGLES_AT_ONCE]].min(0),
                out=minima,
            )
        return minima

    def sketch(self, texts: TextBatch) -> pa.StructArray:
        """Return each text's exact distinct shingle count, SHA-256 digest, LSH bucket per band and bitmap."""
        shingle_sets = ShingleSets(texts, self.similarity.shingle_words)
        hash_sets = np.split(shingle_sets.hashes(), shingle_sets.bounds[1:-1])
        bands = self.similarity.bands
        signatures = np.array(
            [self.signature(shingles) for shingles in hash_sets], np.uint64
        ).reshape(len(hash_sets), bands, -1)
        buckets = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
        for row in range(self.similarity.band_rows):
            buckets = splitmix64(buckets + signatures[:, :, row])
        offsets = bands * np.arange(len(hash_sets) + 1, dtype=np.int32)
        return to_struct_array(
            n_shingles=pa.array(map(len, hash_sets), pa.int64()),
            digest=pa.array(
                [
                    hashlib.sha256(text).digest()
                    for text in np.split(texts.data, texts.bounds[1:-1])
                ]
            ),
            buckets=pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
            bitmap=pa.array(map(_shingle_bitmap, hash_sets), pa.binary()),
        )


def _shingle_bitmap(shingles: np.ndarray) -> bytes:
    """Flip one bit per shingle. Hamming distance between bitmaps is a lower bound on the symmetric difference size."""
    width = max(64, 1 << (BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flips = np.bincount(
        (shingles & np.uint64(width - 1)).view(np.int64), minlength=width
    )
    return np.packbits(flips.astype(np.uint8) & 1, bitorder="little").tobytes()


class BucketMember:
    """A document in an LSH bucket, with its current connected component."""

    def __init__(self, doc_id: int, component: int, size: int, bitmap: bytes):
        self.doc_id = doc_id
        self.component = component
        self.size = size
        self.width = 8 * len(bitmap)
        self._bitmaps = {self.width: int.from_bytes(bitmap, "little")}

    def bitmap(self, width: int) -> int:
        """Return the bitmap XOR-folded to ``width`` bits, for comparison with a narrower bitmap."""
        if width not in self._bitmaps:
            wider = self.bitmap(2 * width)
            self._bitmaps[width] = (wider >> width) ^ (wider & (1 << width) - 1)
        return self._bitmaps[width]


def find_nearest_candidates(
    queries: Sequence[BucketMember],
    candidates: Sequence[BucketMember],
    percent: int,
    count: int,
) -> Iterator[tuple[BucketMember, BucketMember, float]]:
    """Yield each query document's ``count`` nearest candidates that have a smaller id and a different component.

    A pair is pruned only if the set sizes or bitmaps prove that its similarity is below ``percent``.
    """
    by_component = defaultdict(list)
    for candidate in candidates:
        by_component[candidate.component].append(candidate)
    # Two sets meet the threshold iff their symmetric difference is at most this fraction of their summed sizes.
    max_distance = (100 - percent) / (100 + percent) + 1e-12
    for query in queries:
        neighbors = []
        for component, members in by_component.items():
            for candidate in members if component != query.component else ():
                total_size = query.size + candidate.size
                if (
                    candidate.doc_id < query.doc_id
                    and abs(query.size - candidate.size) <= max_distance * total_size
                ):
                    width = min(query.width, candidate.width)
                    distance = (
                        query.bitmap(width) ^ candidate.bitmap(width)
                    ).bit_count() / total_size
                    if distance <= max_distance:
                        neighbors.append((query, candidate, distance))
        yield from nsmallest(
            count, neighbors, key=lambda pair: (pair[2], pair[1].doc_id)
        )
