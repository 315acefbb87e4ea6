"""NumPy implementation of a gated recurrent unit (GRU) network with a class-factored softmax, run within one task.

A document is a sequence of symbols terminated by ``END_SYMBOL``, which is also the input at its first step. The next
symbol's probability is P(class) * P(symbol | class), so each step normalizes over a few dozen outputs instead of
the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from tillstream.llm.batches import lengths_to_offsets

END_SYMBOL = 0

# Maximum batch size (sequences processed in parallel) and the target minimum number of updates per stream.
_LANES = 256
_MIN_UPDATES = 64
_SCORING_TOKENS = 8192
_ADAM_DECAYS = (0.9, 0.99)


class _Weights(NamedTuple):
    """Views of a flat vector. ``inputs`` and ``recurrent`` feed the update gate, reset gate and candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation. Each has the state's shape, (hidden, batch)."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    change: np.ndarray


@dataclass(frozen=True)
class Gru:
    """GRU network. Class ``c`` spans from ``class_starts[c]`` to the next start. Outputs are symbols, then classes."""

    hidden: int
    class_starts: np.ndarray
    vector: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, hidden: int, classes: int, seed: int = 0
    ) -> Gru:
        """Initialize an untrained network that predicts unigram frequencies. Frequent symbols get small classes."""
        smoothed = counts + 1.0
        mass = np.sqrt(smoothed)
        class_starts = np.unique(
            (np.cumsum(mass) - mass) * classes // mass.sum(), return_index=True
        )[1]
        placeholder = cls(hidden, np.append(class_starts, len(counts)), np.zeros(0))
        network = replace(
            placeholder,
            vector=np.zeros(sum(map(prod, placeholder._shapes())), np.float32),
        )
        weights = network._views(network.vector)
        rng = np.random.default_rng(seed)
        weights.inputs[:] = rng.normal(0, 0.1, weights.inputs.shape)
        # Spread the update gate biases so that initial memory timescales range from about 100 steps down to one.
        weights.inputs[:, :hidden] += np.linspace(-2, 1, hidden)
        weights.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(hidden), weights.recurrent.shape
        )
        weights.biases[:] = np.log(
            np.append(smoothed, np.add.reduceat(smoothed, class_starts))
            / smoothed.sum()
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each document, carrying its hidden state across windows."""
        weights = self._views(self.vector)
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _LANES):
            docs = longest_first[batch_start : batch_start + _LANES]
            position = 0
            state = np.zeros((self.hidden, len(docs)), np.float32)
            while len(docs := docs[lengths[docs] > position]):
                steps = np.arange(
                    position,
                    min(position + _SCORING_TOKENS // len(docs), lengths[docs[0]]),
                )[:, None]
                indices = np.minimum(offsets[docs] + steps, offsets[docs + 1] - 1)
                states, _ = self._unroll(
                    weights, inputs[indices], state[:, : len(docs)]
                )
                order = self._order(symbols[indices])
                log_probs = np.zeros(indices.size, states.dtype)
                for rows, _, _, exp_logits, target_indices in self._predict(
                    weights, states, symbols[indices], order
                ):
                    log_probs[rows] += np.log(
                        np.maximum(
                            exp_logits.take(target_indices) / exp_logits.sum(axis=0),
                            np.finfo(np.float32).tiny,
                        )
                    )
                totals[docs] += np.bincount(
                    order % len(docs), log_probs * (steps < lengths[docs]).take(order)
                )
                state = states[-1]
                position = position + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one (steps, batch) window and return the mean loss gradient and the final state."""
        weights = self._views(self.vector)
        flat_grad = np.zeros_like(self.vector)
        grads = self._views(flat_grad)
        states, caches = self._unroll(weights, inputs, state)
        order = self._order(targets)
        d_sorted_states = np.zeros((inputs.size, self.hidden), flat_grad.dtype)
        for rows, outputs, row_states, d_logits, target_indices in self._predict(
            weights, states, targets, order
        ):
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[target_indices] -= 1
            grads.outputs[outputs] = d_logits @ row_states
            grads.biases[outputs] = d_logits.sum(axis=1)
            d_sorted_states[rows] += d_logits.T @ weights.outputs[outputs]

        inverse_order = np.empty(inputs.shape, order.dtype)
        inverse_order.put(order, np.arange(inputs.size))
        d_states = np.ascontiguousarray(d_sorted_states.take(inverse_order, axis=0).mT)
        d_input_proj = np.empty((*inputs.shape, 3 * self.hidden), flat_grad.dtype)
        d_hidden_proj = np.empty((3 * self.hidden, inputs.shape[1]), flat_grad.dtype)
        d_update, d_reset, d_candidate_proj = np.split(d_hidden_proj, 3)
        d_next = 0
        for t, (prev_state, update, reset, gated_proj, candidate, delta) in reversed(
            list(enumerate(caches))
        ):
            d_state = d_states[t] + d_next
            d_candidate = d_state * update
            d_carry = d_state - d_candidate
            d_preactivation = d_candidate - d_candidate * candidate * candidate
            np.multiply(d_preactivation, reset, out=d_candidate_proj)
            np.multiply(d_carry, delta, out=d_update)
            np.multiply(d_preactivation - d_candidate_proj, gated_proj, out=d_reset)
            d_hidden_proj[: 2 * self.hidden] *= 2
            grads.recurrent[:] += d_hidden_proj @ prev_state.T
            d_next = d_carry + weights.recurrent.T @ d_hidden_proj
            d_next[:, inputs[t] == END_SYMBOL] = 0
            d_candidate_proj[:] = d_preactivation
            d_input_proj[t] = d_hidden_proj.T
        order = self._order(inputs)
        group_starts = np.flatnonzero(np.diff(inputs.take(order), prepend=-1))
        sorted_input_grads = d_input_proj.reshape(inputs.size, -1).take(order, axis=0)
        grads.inputs[inputs.take(order[group_starts])] = np.add.reduceat(
            sorted_input_grads, group_starts
        )
        return flat_grad / inputs.size, states[-1]

    def _shapes(self) -> list[tuple[int, ...]]:
        n_symbols = self.class_starts[-1]
        n_outputs = n_symbols + len(self.class_starts) - 1
        return [
            (n_symbols, 3 * self.hidden),
            (3 * self.hidden, self.hidden),
            (n_outputs, self.hidden),
            (n_outputs,),
        ]

    def _views(self, vector: np.ndarray) -> _Weights:
        parts = np.split(
            vector, lengths_to_offsets(list(map(prod, self._shapes())))[1:-1]
        )
        return _Weights(*map(np.reshape, parts, self._shapes()))

    def _unroll(
        self, weights: _Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[_StepCache]]:
        input_proj = np.ascontiguousarray(weights.inputs.take(inputs, axis=0).mT)
        states = np.empty((len(inputs), *state.shape), input_proj.dtype)
        caches = []
        hidden = self.hidden
        is_doc_start = inputs == END_SYMBOL
        for t, has_doc_start in enumerate(is_doc_start.any(axis=1)):
            if has_doc_start:
                state = state.copy()
                state[:, is_doc_start[t]] = 0
            gates = input_proj[t, : 2 * hidden]
            candidate = input_proj[t, 2 * hidden :]
            hidden_proj = weights.recurrent @ state
            # Compute the sigmoid via tanh, which is faster and cannot overflow.
            gates += hidden_proj[: 2 * hidden]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:hidden], gates[hidden:]
            gated_proj = reset * hidden_proj[2 * hidden :]
            np.tanh(candidate + gated_proj, out=candidate)
            delta = update * (candidate - state)
            caches.append(
                _StepCache(state, update, reset, gated_proj, candidate, delta)
            )
            state = np.add(state, delta, out=states[t])
        return states, caches

    def _order(self, symbols: np.ndarray) -> np.ndarray:
        """Return the flat indices that sort ``symbols``, downcast first since 16-bit integers sort in linear time."""
        return np.argsort(
            symbols.astype(np.min_scalar_type(self.class_starts[-1])),
            axis=None,
            kind="stable",
        )

    def _predict(
        self,
        weights: _Weights,
        states: np.ndarray,
        targets: np.ndarray,
        order: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the class softmax, then each within-class softmax. ``order`` sorts steps so each class is one slice.

        Each item is (row slice, output slice, hidden states, exponentiated logits, flat indices of the target logits).
        """
        states, targets = states.mT.reshape(-1, self.hidden).take(
            order, axis=0
        ), targets.take(order)
        starts = self.class_starts
        offsets = np.searchsorted(targets, starts)

        def softmax(rows: slice, outputs: slice, labels: np.ndarray) -> tuple:
            logits = weights.outputs[outputs] @ states[rows].T
            logits += weights.biases[outputs, None]
            logits -= logits.max(axis=0)
            return (
                rows,
                outputs,
                states[rows],
                np.exp(logits, out=logits),
                labels * len(labels) + np.arange(len(labels)),
            )

        yield softmax(
            slice(None),
            slice(starts[-1], None),
            np.repeat(np.arange(len(starts) - 1), np.diff(offsets)),
        )
        for (row_start, row_end), (class_start, class_end) in zip(
            pairwise(offsets), pairwise(starts)
        ):
            if row_end > row_start and class_end - class_start > 1:
                yield softmax(
                    slice(row_start, row_end),
                    slice(class_start, class_end),
                    targets[row_start:row_end] - class_start,
                )


class Trainer:
    """Trains a copy of a network with Adam, truncating backpropagation through time to ``window`` steps."""

    def __init__(self, network: Gru, window: int, learning_rate: float):
        self.network = replace(network, vector=network.vector.copy())
        self.window = window
        self.learning_rate = learning_rate
        self.mean = np.zeros_like(network.vector)
        self.square = np.zeros_like(network.vector)
        self.updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train one pass over concatenated documents, split into equal-length sequences. The last one wraps around."""
        batch_size = int(
            np.clip(len(symbols) // (self.window * _MIN_UPDATES), 1, _LANES)
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.ascontiguousarray(np.resize(seq, shape).T)
            for seq in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            grad, state = self.network.gradient(inputs[steps], targets[steps], state)
            self._update(grad)

    def _update(self, grad: np.ndarray) -> None:
        self.updates += 1
        beta1, beta2 = _ADAM_DECAYS
        self.mean += (1 - beta1) * (grad - self.mean)
        self.square += (1 - beta2) * (grad * grad - self.square)
        step_size = (
            self.learning_rate
            * (1 - beta2**self.updates) ** 0.5
            / (1 - beta1**self.updates)
        )
        self.network.vector[:] -= step_size * self.mean / (np.sqrt(self.square) + 1e-6)
