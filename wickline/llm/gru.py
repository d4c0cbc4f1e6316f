"""A GRU language model with a class-factored softmax and truncated backpropagation through time.

Texts are packed into a batch of sequences and processed one window of time steps at a time. The batch is the last
axis of arrays. The hidden state carries over between windows and is reset at the end of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wickline.llm.adam import Adam

END = 0

_MAX_BATCH_SIZE = 512
_MIN_BATCH_SIZE = 16
_MIN_UPDATES = 150


class Shape(NamedTuple):
    """Network dimensions.

    The first `n_words` symbols form `word_classes` classes of `class_size`. Each remaining symbol has its own class.
    """

    hidden: int = 16
    word_classes: int = 16
    class_size: int = 16
    spelling_classes: int = 16
    window: int = 16

    @property
    def n_words(self) -> int:
        return self.word_classes * self.class_size

    @property
    def class_of(self) -> np.ndarray:
        """The class id of each symbol."""
        sizes = [self.class_size] * self.word_classes + [1] * self.spelling_classes
        return np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """Shapes of the embedding, recurrent, class output and word output matrices. Outputs include a bias column."""
        gate_dim = 3 * self.hidden
        n_classes = self.word_classes + self.spelling_classes
        output_shapes = [(n_classes, self.hidden + 1), (self.n_words, self.hidden + 1)]
        return [
            (gate_dim, self.n_words + self.spelling_classes),
            (gate_dim, self.hidden),
            *output_shapes,
        ]


class _Activations(NamedTuple):
    """Forward-pass activations for each time step of a window.

    `carried` is a mask that is 0 where the state is reset. `before` and `after` are the previous and new hidden
    states, and `recalled` is the recurrent term of the candidate state. `gates` stacks the update gate, the reset
    gate and the candidate state.
    """

    carried: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A GRU whose parameter matrices are views into one flat `weights` vector."""

    def __init__(self, shape: Shape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights
        self._class_of = shape.class_of
        parts = np.split(
            weights, np.cumsum([rows * columns for rows, columns in shape.matrices])
        )
        self.embedding, self.recurrence, self.to_class, self.to_word = map(
            np.reshape, parts, shape.matrices
        )

    @classmethod
    def untrained(cls, shape: Shape, frequencies: np.ndarray) -> Network:
        """Create a network that predicts the unigram distribution given by `frequencies`, regardless of context."""
        network = cls(
            shape,
            np.zeros(
                sum(rows * columns for rows, columns in shape.matrices), np.float32
            ),
        )
        rng = np.random.default_rng(0)
        for matrix in (network.embedding, network.recurrence):
            matrix[:] = rng.normal(0, 0.2, matrix.shape)
        # Bias the update gates so that the units' initial timescales range from about 2 to about 100 words.
        network.embedding[: shape.hidden] -= np.linspace(0, 2.3, shape.hidden)[:, None]
        frequencies = np.maximum(frequencies / frequencies.sum(), 1e-30)
        network.to_class[:, -1] = np.log(np.bincount(shape.class_of, frequencies))
        network.to_word[:, -1] = np.log(frequencies[: shape.n_words])
        return network

    def log_likelihoods(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text in a symbol stream where every text ends with `END`."""
        text_starts = np.append(0, np.flatnonzero(stream == END)[:-1] + 1)
        # Pack whole texts into sequences, sorted longest first so that the active ones are always a prefix of the batch.
        seq_starts = text_starts[
            np.diff(text_starts * _MAX_BATCH_SIZE // len(stream), prepend=-1) > 0
        ]
        lengths = np.diff(seq_starts, append=len(stream))
        seq_starts, lengths = seq_starts[order := np.argsort(-lengths)], lengths[order]
        log_probs = np.zeros(len(stream), self.weights.dtype)
        state = np.zeros((self.shape.hidden, len(seq_starts)), np.float32)
        for step in range(0, lengths[0], self.shape.window):
            n_active = np.count_nonzero(lengths > step)
            steps = step + np.arange(self.shape.window)[:, None]
            positions = np.minimum(seq_starts[:n_active] + steps, len(stream) - 1)
            is_valid = steps < lengths[:n_active]
            activations = self._recur(stream[positions - 1], state[:, :n_active])
            window_log_probs = np.zeros(positions.size, self.weights.dtype)
            for _, _, token_indices, _, layer_log_probs in self._layers(
                _states_with_bias(activations), stream[positions].ravel()
            ):
                window_log_probs[token_indices] += layer_log_probs
            log_probs[positions[is_valid]], state = (
                window_log_probs[is_valid.ravel()],
                activations.after[-1],
            )
        return np.add.reduceat(log_probs, text_starts, dtype=np.float64)

    def learn(self, stream: np.ndarray, optimiser: Adam, rate: float) -> None:
        """Train for one epoch, updating the weights after each window. Gradients are truncated at window boundaries."""
        batch_size = np.clip(
            len(stream) // (self.shape.window * _MIN_UPDATES),
            _MIN_BATCH_SIZE,
            _MAX_BATCH_SIZE,
        )
        seq_len = -(-len(stream) // batch_size)
        state = np.zeros((self.shape.hidden, batch_size), np.float32)
        for step in range(0, seq_len, self.shape.window):
            positions = (
                seq_len * np.arange(batch_size)
                + np.arange(step, min(step + self.shape.window, seq_len))[:, None]
            )
            inputs = stream.take(positions - 1, mode="wrap")
            targets = stream.take(positions, mode="wrap")
            gradient, state = self.gradient(inputs, targets, state)
            optimiser.step(gradient / positions.size, rate)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log likelihood, and the final hidden state."""
        grads = Network(self.shape, np.zeros_like(self.weights))
        hidden = self.shape.hidden
        activations = self._recur(inputs, state)
        outputs = _states_with_bias(activations)
        grad_output = np.zeros_like(outputs)
        for name, rows, token_indices, grad_logits, _ in self._layers(
            outputs, targets.ravel()
        ):
            getattr(grads, name)[rows] = grad_logits @ outputs[token_indices]
            grad_output[token_indices] += grad_logits.T @ getattr(self, name)[rows]
        grad_state = (
            grad_output[:, :hidden]
            .reshape(*inputs.shape, hidden)
            .transpose(0, 2, 1)
            .copy()
        )

        grad_input = np.empty((3 * hidden, *inputs.shape), self.weights.dtype)
        grad_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = activations.gates[step].reshape(3, hidden, -1)
            grad_total = grad_state[step] + grad_next
            grad_gated = grad_total * update
            grad_candidate = grad_gated * (1 - candidate * candidate)
            grad_recurrent = grad_candidate * reset
            grad_update = (
                2 * grad_gated * (1 - update) * (candidate - activations.before[step])
            )
            grad_reset = 2 * grad_recurrent * (1 - reset) * activations.recalled[step]
            grad_projection = np.concatenate([grad_update, grad_reset, grad_recurrent])
            grad_input[: 2 * hidden, step], grad_input[2 * hidden :, step] = (
                grad_projection[: 2 * hidden],
                grad_candidate,
            )
            grads.recurrence += grad_projection @ activations.before[step].T
            grad_next = (
                grad_total - grad_gated + self.recurrence.T @ grad_projection
            ) * activations.carried[step]
        symbols = inputs.ravel().astype(np.intp)
        for row, values in zip(grads.embedding, grad_input):
            row[:] = np.bincount(symbols, values.ravel(), len(row))
        return grads.weights, activations.after[-1]

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> _Activations:
        hidden = self.shape.hidden
        dtype = self.weights.dtype
        buffers = (
            np.empty((len(inputs), n_blocks * hidden, inputs.shape[1]), dtype)
            for n_blocks in (1, 1, 3, 1)
        )
        activations = _Activations((inputs != END).astype(dtype), *buffers)
        for symbols, state_mask, prev_state, recurrent, gates, next_state in zip(
            inputs.astype(np.intp), *activations
        ):
            projection = self.recurrence @ np.multiply(
                state, state_mask, out=prev_state
            )
            self.embedding.take(symbols, axis=1, out=gates, mode="clip")
            sigmoid_gates, candidate, recurrent[:] = (
                gates[: 2 * hidden],
                gates[2 * hidden :],
                projection[2 * hidden :],
            )
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            np.multiply(
                np.tanh(sigmoid_gates + projection[: 2 * hidden]) + 1,
                0.5,
                out=sigmoid_gates,
            )
            np.tanh(candidate + sigmoid_gates[hidden:] * recurrent, out=candidate)
            state = np.add(
                prev_state,
                sigmoid_gates[:hidden] * (candidate - prev_state),
                out=next_state,
            )
        return activations

    def _layers(self, outputs: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Evaluate the softmax over classes, then each word class's softmax on only the tokens in that class.

        Yields (matrix name, matrix rows, token indices, logit gradients, log probabilities) for each softmax.
        """
        classes = self._class_of[targets]
        size = self.shape.class_size
        yield "to_class", slice(None), slice(None), *_softmax(
            self.to_class @ outputs.T, classes
        )
        indices_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))
        )
        for class_id, indices in enumerate(indices_by_class[: self.shape.word_classes]):
            if len(indices):
                rows = slice(class_id * size, (class_id + 1) * size)
                yield "to_word", rows, indices, *_softmax(
                    self.to_word[rows] @ outputs[indices].T, targets[indices] % size
                )


def _states_with_bias(activations: _Activations) -> np.ndarray:
    """Return one row per token in a window: its hidden state followed by a 1 for the bias."""
    steps, hidden, batch_size = activations.after.shape
    outputs = np.ones((steps, batch_size, hidden + 1), activations.after.dtype)
    outputs[..., :hidden] = activations.after.transpose(0, 2, 1)
    return outputs.reshape(steps * batch_size, -1)


def _softmax(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's cross-entropy gradient and target log probability. Overwrites `logits`."""
    target_index = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_index]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits /= sum_exp
    logits[target_index] -= 1
    return logits, target_logits - np.log(sum_exp)
