"""A linear-chain conditional random field that tags words as outside (0) or inside (1) a span.

The score of a tag sequence is the sum of the feature weights of all inside words, plus a transition weight for each
pair of adjacent inside words. With two tags, this can represent any transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from rehome.llm.batches import WordBatch, splitmix64

FEATURE_BITS = 21

# Byte lengths of the prefixes used as features alongside the full word, so inflected forms can share a weight.
STEM_BYTES = (4, 5, 6, 7, 8)

# Fraction of training words reduced to their first two or more prefix features, to simulate out-of-vocabulary words.
FEATURE_DROPOUT_RATE = 0.15

# Placeholder index for a dropped feature. Its weight stays 0.
MASKED_FEATURE = 0

# Log-odds are clipped to this magnitude so that products of odds stay finite.
MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class Chain:
    """Concatenated word sequences. ``features`` has shape (feature type, word); ``continues`` is False at text starts."""

    features: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> "Chain":
        lengths = words.ends - words.starts
        hashes = [
            splitmix64(words.hashes(size) + np.uint64(2 * size) + (lengths > size))
            for size in STEM_BYTES
        ]
        hashes.append(words.hashes())
        continues = np.ones(len(lengths) + 1, bool)
        continues[words.bounds] = False
        return cls(
            np.array([row >> np.uint64(64 - FEATURE_BITS) for row in hashes], np.int32),
            continues[:-1],
        )

    def partly_unseen(self, rng: np.random.Generator) -> "Chain":
        n_types, n_words = self.features.shape
        n_kept = np.where(
            rng.random(n_words) < FEATURE_DROPOUT_RATE,
            rng.integers(2, n_types, n_words),
            n_types,
        )
        return Chain(
            np.where(
                np.arange(n_types)[:, None] < n_kept, self.features, MASKED_FEATURE
            ),
            self.continues,
        )


@dataclass(frozen=True)
class SpanTagger:
    """CRF parameters: hashed feature ``weights`` and two ``transitions`` (inside bias, inside-to-inside weight)."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the probability that each word, and each adjacent pair, is inside a span."""
        scores = (
            self.weights.take(chain.features).sum(0, dtype=np.float64)
            + self.transitions[0]
        )
        odds = np.exp(scores.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        edge_potentials = np.where(chain.continues, np.exp(self.transitions[1]), 1.0)
        forward = _forward_messages(odds, edge_potentials)
        backward = _forward_messages(odds[::-1], np.roll(edge_potentials, -1)[::-1])[
            ::-1
        ]
        inside_odds = forward * backward / odds
        pair_scores = forward[:-1] * backward[1:] * edge_potentials[1:]
        return inside_odds / (1 + inside_odds), pair_scores / (
            1 + forward[:-1] + backward[1:] + pair_scores
        )


def fit_tagger(
    batches: Sequence[tuple[Chain, np.ndarray]],
    epochs: int = 3,
    min_steps: int = 150,
    learning_rate: float = 0.7,
) -> SpanTagger:
    """Fit a tagger by maximising conditional likelihood with AdaGrad. With no positive tags, it predicts no spans."""
    tagger = SpanTagger(np.zeros(1 << FEATURE_BITS, np.float32), np.array([-7.0, 0.0]))
    if not any(tags.any() for _, tags in batches):
        tagger.transitions[0] = -MAX_LOG_ODDS
        return tagger
    weight_sq_grads = np.ones_like(tagger.weights)
    transition_sq_grads = np.ones(2)
    weight_sq_grads[MASKED_FEATURE], rng = np.inf, np.random.default_rng(0)
    for chain, tags in islice(cycle(batches), max(min_steps, epochs * len(batches))):
        chain = chain.partly_unseen(rng)
        inside_probs, pair_probs = tagger.marginals(chain)
        residuals = tags - inside_probs
        feature_ids, inverse = np.unique(chain.features.ravel(), return_inverse=True)
        gradient = np.bincount(inverse, np.tile(residuals, len(chain.features)))
        weight_sq_grads[feature_ids] += gradient**2
        tagger.weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(weight_sq_grads[feature_ids])
        )

        gradient = np.array(
            [
                residuals.sum(),
                ((tags[:-1] & tags[1:]) - pair_probs)[chain.continues[1:]].sum(),
            ]
        )
        transition_sq_grads += gradient**2
        tagger.transitions[:] += (
            learning_rate / 4 * gradient / np.sqrt(transition_sq_grads)
        )
    return tagger


def _forward_messages(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Compute the forward odds of the inside tag: m[t] = odds[t] * (potentials[t] * m[t-1] + 1) / (m[t-1] + 1).

    An edge potential of 1 makes a word independent of the previous one, which encodes a boundary between texts.
    """
    return _solve_recurrence(odds * potentials, odds, np.ones_like(odds))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve m[t] = (a[t] * m[t-1] + b[t]) / (c[t] * m[t-1] + 1) from m = 0 with a vectorised prefix scan.

    Two consecutive steps compose into one step of the same form, so the chain is halved until one step remains.
    """
    if len(a) <= 1:
        return b
    a0 = a[:-1:2]
    b0 = b[:-1:2]
    c0 = c[:-1:2]
    a1 = a[1::2]
    b1 = b[1::2]
    c1 = c[1::2]
    scale = 1 / (c1 * b0 + 1)
    result = np.empty_like(a)
    result[0] = b[0]
    result[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    previous = result[1:-1:2]
    result[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return result
