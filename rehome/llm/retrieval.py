"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from rehome.llm.batches import sizes_to_bounds

K1, B = 1.2, 0.75

POSTINGS_PER_BLOCK = 16

END_OF_POSTINGS = 1 << 62


class CollectionStats(NamedTuple):
    """Collection-wide statistics: entry count, mean entry length, and document frequencies in index term order."""

    entries: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """An inverted index over entries, each of which is an array of term hashes.

    Each weight is a term's BM25 score in an entry, normalized by the entry's score against its own text, so a single
    threshold between 0 and 1 works for both long and short entries. When indexing part of a collection, pass the
    statistics of the full collection.
    """

    def __init__(
        self, entries: Sequence[np.ndarray], statistics: CollectionStats | None = None
    ):
        lengths = np.array([len(entry) for entry in entries])
        self.terms, term_ids = np.unique(np.concatenate(entries), return_inverse=True)
        entry_ids = np.repeat(np.arange(len(entries)), lengths)
        postings, term_freqs = np.unique(term_ids << 32 | entry_ids, return_counts=True)
        terms = postings >> 32
        self.entries = postings & 0xFFFFFFFF
        self.bounds = sizes_to_bounds(np.bincount(terms))

        n_entries, mean_length, doc_freqs = statistics or (
            len(entries),
            lengths.mean(),
            np.diff(self.bounds),
        )
        idf = np.log1p((n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self.entries] / mean_length)
        scores = idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self.weights = scores / np.bincount(self.entries, scores)[self.entries]

        block_starts = np.flatnonzero(
            (np.arange(len(terms)) - self.bounds[terms]) % POSTINGS_PER_BLOCK == 0
        )
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.first_blocks = np.searchsorted(block_starts, self.bounds)
        self.maxima = np.maximum.reduceat(self.weights, self.bounds[:-1])

        # Most corpus terms are not in the index, and a hash-prefix filter rejects them faster than a binary search.
        self._shift = np.uint64(60 - len(self.terms).bit_length())
        self._leading_bits = np.zeros(1 << 64 - int(self._shift), bool)
        self._leading_bits[self.terms >> self._shift] = True

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term IDs of the hashes that are present in the index."""
        positions = np.flatnonzero(
            self._leading_bits.take((hashes >> self._shift).view(np.int64))
        )
        term_ids = np.searchsorted(self.terms, hashes[positions])
        is_match = self.terms.take(term_ids, mode="clip") == hashes[positions]
        return positions[is_match], term_ids[is_match]

    def search(
        self, terms: Sequence[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry_id, score)`` for every entry that scores at least ``threshold`` on the distinct ``terms``."""
        cursors = [_PostingsCursor(self, term) for term in terms]
        while leading := _cursors_up_to_pivot(cursors, threshold):
            pivot = leading[-1].entry
            blocks = [cursor.block_of(pivot) for cursor in leading]
            if sum(block_max for block_max, _ in blocks) < threshold:
                # No entry can qualify until one of these blocks ends or the next cursor's entry is reached.
                next_entry = (
                    cursors[len(leading)].entry
                    if len(leading) < len(cursors)
                    else END_OF_POSTINGS
                )
                target = min(next_entry, *(last_entry + 1 for _, last_entry in blocks))
            elif leading[0].entry == pivot:
                score = sum(cursor.weight() for cursor in leading)
                target = pivot + 1
                if score >= threshold:
                    yield pivot, score
            else:
                target = pivot
            for cursor in leading:
                cursor.advance(target)


class _PostingsCursor:
    """A cursor over one term's postings list."""

    def __init__(self, index: Bm25Index, term: int):
        postings = slice(index.bounds[term], index.bounds[term + 1])
        self._entries = index.entries.data[postings]
        self._weights = index.weights.data[postings]
        self._block_maxima = index.block_maxima.data[index.first_blocks[term] :]
        self._place, self.entry, self.maximum = (
            0,
            self._entries[0],
            float(index.maxima[term]),
        )

    def weight(self) -> float:
        return self._weights[self._place]

    def advance(self, entry_id: int) -> None:
        self._place = bisect_left(self._entries, entry_id, self._place)
        self.entry = (
            self._entries[self._place]
            if self._place < len(self._entries)
            else END_OF_POSTINGS
        )

    def block_of(self, entry_id: int) -> tuple[float, int]:
        """Return the maximum weight and last entry ID of the block that would contain ``entry_id``."""
        position = bisect_left(self._entries, entry_id, self._place)
        if position == len(self._entries):
            return 0.0, END_OF_POSTINGS
        block = position // POSTINGS_PER_BLOCK
        return (
            self._block_maxima[block],
            self._entries[
                min((block + 1) * POSTINGS_PER_BLOCK, len(self._entries)) - 1
            ],
        )


def _cursors_up_to_pivot(
    cursors: list[_PostingsCursor], threshold: float
) -> list[_PostingsCursor]:
    """Sort the cursors in place and return those at or before the first entry whose upper bound meets the threshold."""
    cursors.sort(key=attrgetter("entry"))
    upper_bound = 0.0
    for pivot in cursors:
        upper_bound += pivot.maximum
        if upper_bound >= threshold and pivot.entry != END_OF_POSTINGS:
            return [cursor for cursor in cursors if cursor.entry <= pivot.entry]
    return []
