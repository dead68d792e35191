"""A NumPy GRU language model with a class-factored softmax.

See Cho et al., *Learning Phrase Representations*, 2014, and Goodman, *Classes for Fast Maximum Entropy Training*,
2001. There are ``width`` classes of ``width`` symbols, and P(symbol) = P(class) P(symbol | class), so each prediction
needs only two small softmaxes. Sequences are processed in batches; arrays have shape (step, unit, sequence).
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-document symbol. It is also the input before a document's first symbol, where it resets the hidden state.
END = 0
BPTT_WINDOW = 16

_BATCH_SEQUENCES = 512
_MIN_UPDATES = 128
# For logits up to this magnitude, the exponentials and their sums fit in float32.
_MAX_SAFE_LOGIT = 80
# Stored as an array to avoid converting a Python scalar at every step of a long document.
_HALF = np.array(0.5, np.float32)


class _ForwardCache(NamedTuple):
    """Activations cached by the forward pass over one window.

    ``seen`` stacks each step's input embedding, the previous hidden state and a constant 1 for the bias. ``gates``
    stacks the update gate, the reset gate, the candidate state, and the candidate's reset-gated hidden term. ``after``
    holds each step's new hidden state, also followed by a constant 1.
    """

    continues: np.ndarray
    seen: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class _Prediction(NamedTuple):
    """Output-layer results for one window, with positions sorted by target class.

    ``odds`` holds the exponentiated logits, with shape (class or within-class softmax, choice, position).
    """

    order: np.ndarray
    spans: list[slice]
    states: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    right: np.ndarray
    log_likelihoods: np.ndarray


class GruNetwork:
    """A GRU whose weights are all views into the flat ``parameters`` vector, which is optimised and averaged as a whole.

    The last column of each weight matrix is its bias. ``gate_weights`` computes all gates in one matrix product;
    ``output_weights`` holds one within-class softmax per class, followed by the softmax over classes.
    """

    def __init__(
        self, hidden_size: int, width: int, parameters: np.ndarray | None = None
    ):
        self.hidden, self.width = hidden_size, width
        shapes = [
            (width**2, hidden_size),
            (4 * hidden_size, 2 * hidden_size + 1),
            (width + 1, width, hidden_size + 1),
        ]
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        self.parameters = (
            np.zeros(end_offsets[-1], np.float32)
            if parameters is None
            else np.array(parameters, np.float32)
        )
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, end_offsets[:-1]), shapes)
        )
        self.embedding, self.gate_weights, self.output_weights = views
        # Mask the weights so that one candidate term depends only on the input and the other only on the hidden state.
        self._wiring = np.ones_like(self.gate_weights)
        self._wiring[2 * hidden_size : 3 * hidden_size, hidden_size:-1] = self._wiring[
            3 * hidden_size :, :hidden_size
        ] = 0

    def __reduce__(self) -> tuple:
        return GruNetwork, (self.hidden, self.width, self.parameters)

    @staticmethod
    def untrained(
        hidden_size: int, frequencies: np.ndarray, seed: int = 0
    ) -> GruNetwork:
        """Initialize a network that predicts the unigram distribution of ``frequencies``, which must be positive."""
        network = GruNetwork(hidden_size, math.isqrt(len(frequencies)))
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.gate_weights[:, :-1]):
            weights[:] = rng.normal(0, hidden_size**-0.5, weights.shape)
        # Set the update-gate biases so that the units' initial time scales range from two symbols to about fifty.
        network.gate_weights[:hidden_size, -1] = np.linspace(0, 2, hidden_size)
        freqs_by_class = frequencies.reshape(network.width, network.width)
        output_freqs = np.vstack([freqs_by_class, freqs_by_class.sum(axis=1)])
        network.output_weights[..., -1] = np.log(
            output_freqs / output_freqs.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(
        self, symbols: np.ndarray, lengths: np.ndarray, window: int = BPTT_WINDOW
    ) -> np.ndarray:
        """Return the natural log-probability of each document concatenated in ``symbols``.

        The hidden state is carried across windows, so the window length does not affect the result. Windows grow as
        fewer documents remain in the batch.
        """
        doc_starts = np.cumsum(lengths) - lengths
        totals = np.zeros(len(lengths))
        inputs = np.roll(symbols, 1)
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _BATCH_SEQUENCES):
            docs = longest_first[batch_start : batch_start + _BATCH_SEQUENCES]
            steps_done = 0
            state = np.zeros((self.hidden, len(docs)), np.float32)
            while len(docs := docs[lengths[docs] > steps_done]):
                steps = np.arange(
                    steps_done,
                    min(
                        steps_done + window * (_BATCH_SEQUENCES // len(docs)),
                        lengths[docs[0]],
                    ),
                )[:, None]
                positions = doc_starts[docs] + np.minimum(steps, lengths[docs] - 1)
                states = self._forward(inputs[positions], state[:, : len(docs)]).after
                log_probs = self._predict(states, symbols[positions]).log_likelihoods
                totals[docs] += log_probs.sum(
                    axis=0, where=steps < lengths[docs], dtype=np.float64
                )
                state = states[-1, :-1]
                steps_done = steps_done + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood, truncated at ``state``, and the final state."""
        cache = self._forward(inputs, state)
        grads = GruNetwork(self.hidden, self.width)
        d_outputs = self._output_backward(self._predict(cache.after, targets), grads)
        self._recurrent_backward(
            inputs, cache, d_outputs.reshape(-1, *inputs.shape).swapaxes(0, 1), grads
        )
        return grads.parameters, cache.after[-1, :-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        (num_steps, batch_size), hidden_size = inputs.shape, self.hidden
        gate_inputs, outputs = (
            np.empty((num_steps, num_rows + 1, batch_size), np.float32)
            for num_rows in (2 * hidden_size, hidden_size)
        )
        gate_inputs[:, :hidden_size] = self.embedding.take(inputs, axis=0).mT
        gate_inputs[:, -1] = outputs[:, -1] = 1
        gates = np.empty((num_steps, 4, hidden_size, batch_size), np.float32)
        carry_masks = (inputs != END).astype(np.float32)
        weights = self.gate_weights * self._wiring
        for step_input, step_gates, new_state, carry_mask in zip(
            gate_inputs, gates, outputs[:, :-1], carry_masks
        ):
            prev_state = np.multiply(state, carry_mask, out=step_input[hidden_size:-1])
            np.matmul(weights, step_input, out=step_gates.reshape(-1, batch_size))
            sigmoid_gates = step_gates[:2]
            candidate = step_gates[2]
            state_term = step_gates[3]
            # Compute sigmoid(2x) = (tanh(x) + 1) / 2 in place.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= _HALF
            sigmoid_gates += _HALF
            state_term *= step_gates[1]
            candidate += state_term
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=new_state)
            state *= step_gates[0]
            state += candidate
        return _ForwardCache(carry_masks, gate_inputs, gates, outputs)

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> _Prediction:
        order = np.argsort(targets.ravel(), kind="stable")
        symbols = targets.ravel()[order].astype(np.intp)
        classes = symbols // self.width
        class_spans = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(classes, np.arange(self.width + 1)).tolist()
            )
        ]
        states = states.mT.reshape(len(order), -1).take(order, axis=0)

        logits = np.empty((2, self.width, len(order)), np.float32)
        np.matmul(self.output_weights[-1], states.T, out=logits[0])
        for weights, span in zip(self.output_weights, class_spans):
            np.matmul(weights, states[span].T, out=logits[1, :, span])
        # Hidden states lie in [-1, 1], so the L1 norm of the weights bounds the logits.
        if np.abs(self.output_weights).sum(axis=-1).max() > _MAX_SAFE_LOGIT:
            logits -= logits.max(axis=1, keepdims=True)
        target_indices = np.stack(
            [classes, symbols - (classes - 1) * self.width]
        ) * len(order) + np.arange(len(order))
        target_logits = logits.take(target_indices)
        exp_logits = np.exp(logits, out=logits)
        normalizers = np.ones((1, self.width), np.float32) @ exp_logits
        log_probs = np.empty(len(order), np.float32)
        log_probs[order] = (target_logits - np.log(normalizers[:, 0])).sum(axis=0)
        return _Prediction(
            order,
            class_spans,
            states,
            exp_logits,
            normalizers,
            target_indices,
            log_probs.reshape(targets.shape),
        )

    def _output_backward(
        self, prediction: _Prediction, grads: GruNetwork
    ) -> np.ndarray:
        """Write both softmaxes' gradients to ``grads`` and return the hidden-state gradients, one column per position."""
        d_logits = prediction.odds
        states = prediction.states
        d_logits *= 1 / prediction.totals
        d_logits.ravel()[prediction.right] -= 1
        np.matmul(d_logits[0], states, out=grads.output_weights[-1])
        transposed_weights = self.output_weights[..., :-1].mT
        d_states = np.empty((self.hidden, len(states)), np.float32)
        for weights, grad, span in zip(
            transposed_weights, grads.output_weights, prediction.spans
        ):
            np.matmul(d_logits[1, :, span], states[span], out=grad)
            np.matmul(weights, d_logits[1, :, span], out=d_states[:, span])
        d_states += transposed_weights[-1] @ d_logits[0]
        inverse_order = np.empty_like(prediction.order)
        inverse_order[prediction.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=1)

    def _recurrent_backward(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_outputs: np.ndarray,
        grads: GruNetwork,
    ) -> None:
        """Backpropagate through one window, writing the gate and embedding gradients to ``grads``."""
        (num_steps, batch_size), hidden_size = inputs.shape, self.hidden
        scaled_mask = (
            self._wiring * np.repeat(np.float32([2, 2, 1, 1]), hidden_size)[:, None]
        )
        transposed_weights = (self.gate_weights * scaled_mask).T[:-1].copy()
        d_gates = np.empty((4 * hidden_size, batch_size), np.float32)
        d_state = np.zeros((hidden_size, batch_size), np.float32)
        d_update, d_reset, d_input_term, d_state_term = d_gates.reshape(
            4, hidden_size, batch_size
        )
        d_embeddings = np.empty((hidden_size, num_steps, batch_size), np.float32)
        for step in reversed(range(num_steps)):
            update, reset, candidate, state_term = cache.gates[step]
            d_candidate = d_state + d_outputs[step]
            np.multiply(d_candidate, update, out=d_state)
            d_candidate -= d_state
            np.multiply(d_candidate, cache.after[step, :-1] - candidate, out=d_update)
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_input_term)
            np.multiply(d_input_term, reset, out=d_state_term)
            np.multiply(d_input_term - d_state_term, state_term, out=d_reset)
            grads.gate_weights += d_gates @ cache.seen[step].T
            d_step_input = transposed_weights @ d_gates
            d_embeddings[:, step] = d_step_input[:hidden_size]
            d_state += d_step_input[hidden_size:]
            d_state *= cache.continues[step]
        grads.gate_weights *= scaled_mask
        symbols = inputs.ravel().astype(np.intp)
        for grad, d_unit in zip(grads.embedding.T, d_embeddings):
            np.add.at(grad, symbols, d_unit.ravel())


class Trainer:
    """Trains a copy of a network with Adam, using backpropagation through time (BPTT) truncated to one window."""

    def __init__(self, network: GruNetwork, learning_rate: float):
        self.network = GruNetwork(network.hidden, network.width, network.parameters)
        self._rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.parameters)), np.float32)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into sequences that keep their state across windows."""
        batch_size = min(
            max(len(symbols) // (BPTT_WINDOW * _MIN_UPDATES), 1), _BATCH_SEQUENCES
        )
        shape = batch_size, math.ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, len(targets), BPTT_WINDOW):
            window = slice(start, start + BPTT_WINDOW)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient / (BPTT_WINDOW * batch_size))

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(math.sqrt(np.square(gradient).sum()), 1)
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient) - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.network.parameters -= (
            step_size * self._mean / (np.sqrt(self._square) + 1e-6)
        )
