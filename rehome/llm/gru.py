"""A bidirectional GRU that labels every byte of a window, implemented in NumPy.

The cells are gated recurrent units (Cho et al., 2014). They use the softsign activation, x / (1 + |x|), which is six
times as fast as tanh.
"""

from dataclasses import dataclass

import numpy as np

# The token that pads a window past the end of its text. Its update gate is saturated, so the hidden state is unchanged.
PADDING, SHUT = 256, 1e12

KEEP, RESET, CANDIDATE = range(3)


@dataclass
class ByteNetwork:
    """Bidirectional GRU weights. Axis 0 is the direction, and axis 1 of the recurrent weights is the gate."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        embedding = init_normal(0.2, 2, 3, PADDING + 1, hidden_size)
        embedding[:, KEEP] += np.linspace(-1, 2, hidden_size, dtype=np.float32)
        embedding[:, KEEP, PADDING] = SHUT
        scale = hidden_size**-0.5
        recurrent = init_normal(scale, 2, 3, hidden_size, hidden_size)
        readout = init_normal(scale, 2, n_classes, hidden_size)
        return cls(embedding, recurrent, readout, np.zeros(n_classes, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.recurrent, self.readout, self.bias]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window) for tokens of shape (position, window)."""
        return self._label(self._read(0, tokens), self._read(1, tokens[::-1]))

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
        sequences = (tokens, tokens[::-1])
        tapes = ([], [])
        states = [
            self._read(direction, sequences[direction], tapes[direction])
            for direction in range(2)
        ]
        grad_logits = self._label(*states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        loss_mask = tokens != PADDING
        grad_logits *= loss_mask[:, None] / max(loss_mask.sum(), 1)

        grad_embedding, grad_recurrent, grad_readout, _ = map(
            np.zeros_like, self.weights()
        )
        for direction, grad in enumerate((grad_logits, grad_logits[::-1])):
            grad_readout[direction] = (grad @ states[direction][1:]).sum(0)
            grad_outputs = grad.transpose(0, 2, 1) @ self.readout[direction]
            grad_inputs, grad_proj = self._read_back(
                direction, states[direction], tapes[direction], grad_outputs
            )
            hidden_size = grad_inputs.shape[-1]
            prev_states = states[direction][:-1].reshape(-1, hidden_size)
            grad_recurrent[direction] = prev_states.T @ grad_proj.reshape(
                3, -1, hidden_size
            )
            flat_indices = (
                sequences[direction].reshape(-1, 1) * hidden_size
                + np.arange(hidden_size)
            ).ravel()
            for gate in range(3):
                sums = np.bincount(
                    flat_indices, grad_inputs[gate].ravel(), (PADDING + 1) * hidden_size
                )
                grad_embedding[direction, gate, :PADDING] = sums.reshape(
                    -1, hidden_size
                )[:PADDING]
        return [grad_embedding, grad_recurrent, grad_readout, grad_logits.sum((0, 2))]

    def _label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = self.readout[0] @ forward[1:].transpose(0, 2, 1) + self.bias[:, None]
        scores += (self.readout[1] @ backward[1:].transpose(0, 2, 1))[::-1]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def _read(
        self, direction: int, tokens: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the initial and per-token hidden states. ``tape`` records the activations for backpropagation."""
        embedding = self.embedding[direction]
        recurrent = self.recurrent[direction]
        states = np.empty(
            (len(tokens) + 1, tokens.shape[1], recurrent.shape[-1]), recurrent.dtype
        )
        states[0] = 0
        for step, step_tokens in enumerate(tokens):
            gates = embedding.take(step_tokens, axis=1)
            hidden_proj = states[step] @ recurrent
            gates[:CANDIDATE] += hidden_proj[:CANDIDATE]
            _activate_in_place(gates[:CANDIDATE])
            gates[:CANDIDATE] += 1
            gates[:CANDIDATE] *= 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[CANDIDATE]
            _activate_in_place(candidate)
            state = np.subtract(states[step], candidate, out=states[step + 1])
            state *= update
            state += candidate
            if tape is not None:
                tape.append((update, reset, candidate, hidden_proj[CANDIDATE]))
        return states

    def _read_back(
        self, direction: int, states: np.ndarray, tape: list, grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to each step's gate inputs and hidden-state projections."""
        grad_inputs, grad_proj = np.empty(
            (2, 3, *grad_outputs.shape), grad_outputs.dtype
        )
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
        grad_next = 0
        for step in reversed(range(len(tape))):
            update, reset, candidate, candidate_proj = tape[step]
            grad_state = grad_outputs[step] + grad_next
            grad_candidate = grad_state * (1 - update) * (1 - np.abs(candidate)) ** 2
            grad_proj[KEEP, step] = (
                grad_state * (states[step] - candidate) * _gate_derivative(update)
            )
            grad_proj[RESET, step] = (
                grad_candidate * candidate_proj * _gate_derivative(reset)
            )
            grad_proj[CANDIDATE, step] = grad_candidate * reset
            grad_inputs[CANDIDATE, step] = grad_candidate
            grad_next = grad_state * update + (grad_proj[:, step] @ recurrent_t).sum(0)
        grad_inputs[:CANDIDATE] = grad_proj[:CANDIDATE]
        return grad_inputs, grad_proj


class AdamOptimizer:
    """Gradient descent with running estimates of each gradient's first and second moments (Kingma and Ba, 2015)."""

    def __init__(self, weights: list[np.ndarray]):
        self._slots = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (weight, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)


def _activate_in_place(values: np.ndarray) -> None:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
