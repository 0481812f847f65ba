"""Dictionary encoding of the words and shingles in a batch of texts. Unlike hashes, the ids are collision-free."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rehome.llm.batches import (
    HASH_BASE,
    LOWERCASE_TABLE,
    NOT_SPACE,
    TextBatch,
    sizes_to_bounds,
    bounds_to_segment_ids,
    splitmix64,
)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer ids, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


class EncodedWords:
    """Dictionary-encoded words (maximal runs of word bytes), with A-Z lowercased unless ``keep_case`` is set.

    Text ``t`` consists of ``words[bounds[t]:bounds[t + 1]]``, and word ``i`` is ``vocabulary[ids[i]]``.
    """

    def __init__(
        self, texts: TextBatch, word_bytes: np.ndarray, keep_case: bool = False
    ):
        content = texts.data.tobytes()
        in_word = np.frombuffer(content.translate(word_bytes.tobytes()), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(starts, texts.bounds)

        separators = bytes(np.flatnonzero(~word_bytes).tolist())
        word_data = content.translate(
            None if keep_case else LOWERCASE_TABLE.tobytes(), separators
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_bounds(ends - starts)),
            pa.py_buffer(word_data),
        ]
        self.words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        encoded = self.words.dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary


class ShingleSets:
    """Each text's distinct shingles of ``size`` words, split on ASCII whitespace. A shorter text is one shingle.

    Text ``t`` has ``sizes[t]`` shingles, stored in ``ids[bounds[t]:bounds[t + 1]]``.
    """

    def __init__(self, texts: TextBatch, size: int):
        words = EncodedWords(texts, NOT_SPACE)
        text_ids = bounds_to_segment_ids(words.bounds)
        word_indices = np.arange(len(words.ids))
        # Zero-pad each text so that a short one still forms a full shingle.
        padded = np.zeros(len(word_indices) + size * len(texts), np.int64)
        positions = word_indices + size * text_ids
        padded[positions] = words.ids + 1
        is_start = (word_indices + size <= words.bounds[text_ids + 1]) | (
            word_indices == words.bounds[text_ids]
        )
        text_ids = text_ids[is_start]
        positions = positions[is_start]

        shingles = np.zeros(len(positions), np.int64)
        base = len(words.vocabulary) + 1
        for offset in range(size):
            if (int(shingles.max(initial=0)) + 1) * base >= 1 << 63:
                shingles = factorize(shingles)
            shingles = shingles * base + padded[positions + offset]
        shingles = factorize(shingles)
        text_shingle_ids = factorize(shingles * len(texts) + text_ids)
        is_first = np.diff(np.maximum.accumulate(text_shingle_ids), prepend=-1) > 0

        self.ids = shingles[is_first]
        self.sizes = np.bincount(text_ids[is_first], minlength=len(texts))
        self.bounds = sizes_to_bounds(self.sizes)
        self._vocabulary = words.vocabulary
        self._padded = padded
        self._places = positions[is_first]
        self._size = size

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in ``ids``. Unlike the ids, the hashes are stable across tasks."""
        word_hashes = np.append(np.uint64(0), hash_words(self._vocabulary))[
            self._padded
        ]
        hashes = np.zeros(len(self._places), np.uint64)
        for offset in range(self._size):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(
                HASH_BASE
            ) + word_hashes[self._places + offset]
        return splitmix64(hashes)

    def overlaps(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Count the shingles that ``text_id`` shares with each text in ``other_ids``, none of which may be empty."""
        in_text = np.zeros(len(self.ids), bool)
        in_text[self.ids[self.bounds[text_id] : self.bounds[text_id + 1]]] = True
        is_shared = in_text[
            self.ids[spans(self.bounds[other_ids], self.sizes[other_ids])]
        ]
        return np.add.reduceat(
            is_shared, sizes_to_bounds(self.sizes[other_ids])[:-1], dtype=np.int64
        )
