"""Prefix filtering with token-combination signatures for set similarity joins (Wang, Xiao, Qin et al., 2016).

Tokens are globally ordered, rarest first, and divided into frequency classes. A rare token is a signature by itself.
A frequent one would generate too many candidates, so tokens of class k are hashed into groups, and any k tokens of one
group form a signature. A candidate that shares none of a group's signatures contains at most k - 1 of its tokens. The
prefix is extended until a candidate sharing no signature would be missing more tokens than the threshold allows, which
guarantees that any two similar sets share a signature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rehome.llm.batches import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    splitmix64,
    to_text_batch,
)
from rehome.llm.numbering import ShingleSets, factorize, spans

# A token's most significant byte stores its frequency level, so sorting puts the rarest tokens first.
LEVEL_SHIFT = np.uint64(56)
TOP_LEVEL = np.uint64(255)

# Combine tokens only if each group of the longest prefix accounts for at most this many missing tokens on average.
CHECKS_PER_GROUP = 4

LINK_COLUMNS = ("doc_id", "partner", "shared", "united", "high", "low")


def frequency_level(frequencies: np.ndarray | tuple[int, ...]) -> np.ndarray:
    """Quantize frequencies to a one-byte log scale, with four levels per doubling."""
    return np.ceil(4 * np.log2(frequencies)).astype(np.uint64)


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and signature settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        percent: Minimum Jaccard similarity for two shingle sets to match, as a percentage.
        class_ends: Maximum document frequency of each class. Shingles in the first class form signatures alone, those
            in the second in pairs, and so on, with a final class above the last bound. These bounds affect how many
            candidates are verified, but never the result.
    """

    shingle_words: int = 5
    percent: int = 75
    class_ends: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or list(self.class_ends) != sorted(self.class_ends)
        ):
            raise ValueError(
                "shingles need a word, percent must lie between 1 and 100, and class_ends must ascend"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size must share with any match."""
        return -(-self.percent * size // 100)

    def signatures(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and, for each, the maximum size of a match that shares no earlier signature.

        ``size`` is the full size of the set; ``tokens`` contains only the tokens that also occur in another set.
        """
        # Larger sets need more groups, so a pair's layout uses its smaller set's size, rounded down to a power of two.
        exponents = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        tokens, layouts = np.sort(tokens), {
            self._layout(1 << exponent) for exponent in exponents
        }
        parts = (
            part for layout in layouts for part in self._combine(tokens, size, *layout)
        )
        hashes, num_missing = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(num_missing, kind="stable")
        hashes, first_idx = np.unique(hashes[order], return_index=True)
        return (
            hashes.view(np.int64),
            (100 + self.percent)
            * (size - num_missing[order][first_idx])
            // self.percent
            - size,
        )

    def _layout(self, size: int) -> tuple[int, int]:
        """Choose class and group counts that limit the number of combinations while letting the prefix fit the set."""
        min_overlap = self.least_overlap(size)
        max_missing = 2 * size * (100 - self.percent) // self.percent
        for num_classes in range(len(self.class_ends) + 1, 1, -1):
            num_groups = min(
                size - min_overlap + 1, (min_overlap - 1) // sum(range(num_classes))
            )
            if num_groups and max_missing <= CHECKS_PER_GROUP * num_groups:
                return num_classes, num_groups
        return 1, 1

    def _combine(
        self, tokens: np.ndarray, size: int, num_classes: int, num_groups: int
    ) -> Iterator[tuple]:
        """Yield prefix signatures, each with the number of tokens a match must lack if it shares no earlier one."""
        arity = 1 + np.searchsorted(
            frequency_level(self.class_ends[: num_classes - 1]), tokens >> LEVEL_SHIFT
        )
        bucket = (splitmix64(tokens) % np.uint64(num_groups)).astype(np.int64)
        group = np.where(arity == 1, 0, arity * num_groups + bucket)
        order = np.argsort(group, kind="stable")
        tokens = tokens[order]
        arity = arity[order]
        group = group[order]
        rank_in_group = np.arange(len(group)) - np.searchsorted(group, group)

        # Select tokens that complete a combination, rarest first. Each raises the lower bound on missing tokens by one.
        positions = np.flatnonzero(rank_in_group >= arity - 1)
        positions = positions[np.argsort(order[positions])][
            : max(len(tokens) - self.least_overlap(size) + 1, 0)
        ]
        hashes = splitmix64(tokens[positions])
        num_missing = size - len(tokens) + np.arange(len(positions))
        for combination_size in range(1, num_classes + 1):
            is_complete = arity[positions] == combination_size
            yield hashes[is_complete], num_missing[is_complete]
            fanout = np.where(is_complete, 0, rank_in_group[positions])
            positions = spans(positions - fanout, fanout)
            hashes = splitmix64(np.repeat(hashes, fanout) + tokens[positions])
            num_missing = np.repeat(num_missing, fanout)


def verify_tile(tile: pa.Table, config: JaccardConfig, all_links: bool) -> pa.Table:
    """Return matching pairs across a tile's two blocks, or within its single block, by exact Jaccard on shingles.

    Unless ``all_links`` is set, pairs already in the same connected component are skipped.
    """
    shingle_sets = ShingleSets(to_text_batch(tile["text"]), config.shingle_words)
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy()
    merged_components, links = components.copy(), []
    for doc_idx, candidates in _iter_candidates(tile, shingle_sets.sizes):
        batch_size = 2
        while len(
            candidates := candidates[
                merged_components[candidates] != merged_components[doc_idx]
            ]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            intersection_sizes = shingle_sets.overlaps(doc_idx, batch)
            union_sizes = (
                shingle_sets.sizes[doc_idx]
                + shingle_sets.sizes[batch]
                - intersection_sizes
            )
            for i in np.flatnonzero(
                100 * intersection_sizes >= config.percent * union_sizes
            ):
                pair = [doc_idx, batch[i]]
                if merged_components[pair[0]] != merged_components[pair[1]]:
                    component_pair = sorted(components[pair], reverse=True)
                    links.append(
                        (
                            *sorted(doc_ids[pair]),
                            intersection_sizes[i],
                            union_sizes[i],
                            *component_pair,
                        )
                    )
                    if not all_links:
                        merged_components[
                            merged_components == merged_components[pair[0]]
                        ] = merged_components[pair[1]]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, len(LINK_COLUMNS)).T.copy()),
        LINK_COLUMNS,
    )


def _iter_candidates(
    tile: pa.Table, sizes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document index with the earlier ones that share a signature and pass both positional filters."""
    signatures = tile["signatures"].combine_chunks()
    blocks = tile["block"].to_numpy()
    bounds = sizes_to_bounds(signatures.value_lengths().to_numpy())
    target_blocks = tile["facing"].to_numpy()
    buckets = factorize(signatures.flatten().field("bucket").to_numpy())
    max_sizes = signatures.flatten().field("largest_partner").to_numpy()
    doc_indices = bounds_to_segment_ids(bounds)
    inverted_index = np.argsort(buckets)
    counts = np.bincount(buckets)
    starts = sizes_to_bounds(counts)
    for doc_idx in range(1, len(sizes)):
        doc_slice = slice(bounds[doc_idx], bounds[doc_idx + 1])
        postings = inverted_index[
            spans(starts[buckets[doc_slice]], counts[buckets[doc_slice]])
        ]
        candidates = doc_indices[postings]
        size_mask = (sizes[doc_idx] <= max_sizes[postings]) & (
            sizes[candidates]
            <= np.repeat(max_sizes[doc_slice], counts[buckets[doc_slice]])
        )
        yield doc_idx, np.flatnonzero(
            np.bincount(
                candidates[
                    size_mask
                    & (candidates < doc_idx)
                    & (blocks[candidates] == target_blocks[doc_idx])
                ]
            )
        )
