"""Per-task top-k search: compute score upper bounds from sketches, then rescore the best candidates exactly.

The sketches follow Bruch, Nardini, Ingber and Liberty (2023). Each term is hashed to a few coordinates, and each
coordinate stores the maximum impact of the document's terms that hash to it. The minimum over a term's coordinates is
therefore an upper bound on its true impact, and is usually zero if the document does not contain the term.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rehome.llm.batches import ALPHANUMERIC, TextBatch, bounds_to_segment_ids
from rehome.llm.numbering import EncodedWords, hash_words

# Minimum number of one-byte sketch coordinates per distinct term, which keeps the false positive rate for absent terms
# below 5%. Each term maps to two coordinates, one from each half of its hash.
COORDINATES_PER_TERM, HASH_SHIFTS = 8, (0, 32)

# Quantization step. Impacts are below one million and are rounded up to a multiple of this to fit in a byte.
IMPACT_STEP = math.ceil(1_000_000 / 255)

QUERIES_AT_ONCE, LOOKUPS_AT_ONCE = 256, 4096


@dataclass(frozen=True)
class Bm25Scorer:
    """Fixed-point BM25, so scores and ties are deterministic across machines and summation orders."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )

    def weight(self, holders: int, documents: int) -> int:
        """Return the IDF weight, in thousandths, of a term with document frequency ``holders``."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def norm(self, length: int, documents: int, terms: int) -> int:
        """Return the length normalization factor as a percentage, where an average-length document is 100."""
        return 100 - self.b_percent + self.b_percent * length * documents // terms

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths of the saturation limit."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


class TermCounts:
    """Sparse document-term matrix, sorted by text: ``vocabulary[term[i]]`` occurs ``counts[i]`` times in ``text[i]``."""

    def __init__(self, texts: TextBatch):
        words = EncodedWords(texts, ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        self.lengths = np.diff(words.bounds)
        self.cells, self.counts = np.unique(
            bounds_to_segment_ids(words.bounds) << 32 | words.ids, return_counts=True
        )
        self.text, self.term = self.cells >> 32, self.cells & 0xFFFFFFFF
        self.bounds = np.searchsorted(self.text, np.arange(len(texts) + 1))

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each term, or -1 if it is absent."""
        return (
            pc.index_in(terms, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )


class MaxSketches:
    """Sketches for a batch of documents. Sketches of equal width share a matrix with one row per coordinate."""

    def __init__(self, documents: TermCounts, impacts: np.ndarray):
        hashes = hash_words(documents.vocabulary)[documents.term]
        quantized_impacts = (-(-impacts // IMPACT_STEP)).astype(np.uint8)
        width_bits = np.ceil(
            np.log2(COORDINATES_PER_TERM * np.maximum(np.diff(documents.bounds), 8))
        ).astype(np.int64)
        self._columns = np.argsort(np.argsort(width_bits, kind="stable"))
        self._matrices = []
        for width in np.unique(width_bits):
            is_member = width_bits == width
            matrix = np.zeros((1 << width, is_member.sum()), np.uint8)
            cell_indices = np.flatnonzero(is_member[documents.text])
            columns = (np.cumsum(is_member) - 1)[documents.text[cell_indices]]
            for rows in _coordinates(hashes[cell_indices], len(matrix)):
                np.maximum.at(
                    matrix.reshape(-1),
                    rows * matrix.shape[1] + columns,
                    quantized_impacts[cell_indices],
                )
            self._matrices.append(matrix)

    def upper_bounds(
        self, hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a score upper bound per query and document. ``offsets[q:q + 2]`` delimits the terms of query ``q``."""
        totals = np.zeros((len(offsets) - 1, len(self._columns)), np.int64)
        for batch_start in range(offsets[0], offsets[-1], LOOKUPS_AT_ONCE):
            batch_end = min(batch_start + LOOKUPS_AT_ONCE, offsets[-1])
            quantized_impacts = self._look_up(hashes[batch_start:batch_end])
            batch_offsets = np.clip(offsets, batch_start, batch_end)
            for query in np.flatnonzero(np.diff(batch_offsets)):
                start, end = batch_offsets[query : query + 2]
                totals[query] += np.einsum(
                    "t,td->d",
                    weights[start:end],
                    quantized_impacts[start - batch_start : end - batch_start],
                )
        return totals[:, self._columns] * IMPACT_STEP

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        values_by_matrix = (
            [matrix[rows] for rows in _coordinates(hashes, len(matrix))]
            for matrix in self._matrices
        )
        return np.hstack([np.minimum.reduce(values) for values in values_by_matrix])


def _coordinates(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    return [(hashes.view(np.int64) >> shift) & (width - 1) for shift in HASH_SHIFTS]


@dataclass(frozen=True)
class WeightedQueries:
    """A block of queries, the IDF ``weights`` of their vocabulary, and the corpus's document and term totals."""

    queries: TermCounts
    weights: np.ndarray
    documents: int
    terms: int
    scoring: Bm25Scorer


class TopKDocuments:
    """A task's running top-k documents for each query. Empty slots have a score of 0."""

    def __init__(self, block: WeightedQueries, places: int):
        self._block, queries = block, block.queries
        self._hashes = hash_words(queries.vocabulary)[queries.term]
        self._weights = block.weights[queries.term] * queries.counts
        self.scores, self.doc_ids = np.zeros(
            (2, len(queries.lengths), places), np.int64
        )
        self.rescored = 0

    def challenge(self, doc_ids: np.ndarray, texts: TextBatch) -> None:
        """Update each query's top k with a batch of documents."""
        block = self._block
        queries = self._block.queries
        documents = TermCounts(texts)
        if not len(documents.cells):
            return
        norms = [
            block.scoring.norm(length, block.documents, block.terms)
            for length in documents.lengths.tolist()
        ]
        impacts = block.scoring.impacts(
            documents.counts, np.array(norms)[documents.text]
        )
        sketches = MaxSketches(documents, impacts)
        term_ids = documents.find(queries.vocabulary)[queries.term]

        def compute_exact_scores(query: int, doc_indices: np.ndarray) -> np.ndarray:
            term_slice = slice(*queries.bounds[query : query + 2])
            cell_keys = doc_indices[:, None] << 32 | term_ids[term_slice]
            cell_indices = np.searchsorted(documents.cells, cell_keys).clip(
                max=len(impacts) - 1
            )
            return (
                np.where(
                    documents.cells[cell_indices] == cell_keys, impacts[cell_indices], 0
                )
                @ self._weights[term_slice]
            )

        for batch_start in range(0, len(self.scores), QUERIES_AT_ONCE):
            offsets = queries.bounds[batch_start : batch_start + QUERIES_AT_ONCE + 1]
            for query, upper_bounds in enumerate(
                sketches.upper_bounds(self._hashes, self._weights, offsets), batch_start
            ):
                candidates = np.flatnonzero(upper_bounds >= self._threshold(query))
                candidates = candidates[np.argsort(-upper_bounds[candidates])]
                chunk_size = self.scores.shape[1]
                while len(candidates):
                    chunk = candidates[:chunk_size]
                    candidates = candidates[chunk_size:]
                    chunk_size = 2 * chunk_size
                    self._admit(
                        query, doc_ids[chunk], compute_exact_scores(query, chunk)
                    )
                    candidates = candidates[
                        upper_bounds[candidates] >= self._threshold(query)
                    ]

    def _threshold(self, query: int) -> int:
        """Return the minimum score that can still enter the top k. A tied score enters if its id is smaller."""
        return max(self.scores[query, -1], 1)

    def _admit(self, query: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.rescored += len(scores)
        doc_ids = np.append(self.doc_ids[query], doc_ids)
        scores = np.append(self.scores[query], scores)
        top_indices = np.lexsort((doc_ids, -scores))[: self.scores.shape[1]]
        self.doc_ids[query], self.scores[query] = (
            doc_ids[top_indices],
            scores[top_indices],
        )
