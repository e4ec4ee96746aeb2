"""A NumPy GRU language model over symbols, with a class-factored softmax.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``. A prediction costs two small
softmaxes, over the classes and over one class's members, instead of one over all symbols.
Hidden states have shape (hidden, batch). Each sequence in a batch is also called a lane.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lakepub.llm.arrays import run_length_encode

# Approximate number of hidden states passed to the output layer at once during scoring.
SCORING_WINDOW = 6000

# Maximum batch size, chosen so that the arrays for one time step fit in the CPU cache.
MAX_LANES = 512

_MAX_LOGIT = 80


@dataclass(frozen=True)
class Architecture:
    """The layer dimensions of a network."""

    classes: int = 64
    class_size: int = 32
    embedding: int = 16
    hidden: int = 16

    @property
    def symbols(self) -> int:
        """The vocabulary size, which is also the id of the start-of-sequence symbol."""
        return self.classes * self.class_size

    def shapes(self) -> list[tuple[int, ...]]:
        """Return each weight array's shape. An extra trailing column holds the layer's bias."""
        return [
            (self.symbols + 1, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


class Network:
    """Forward and backward passes of a GRU whose layers are views of one flat ``weights`` array."""

    def __init__(self, size: Architecture, weights: np.ndarray):
        self.size, self.weights = size, weights
        ends = np.cumsum([math.prod(shape) for shape in size.shapes()])
        layers = map(np.reshape, np.split(weights, ends[:-1]), size.shapes())
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = layers

    @classmethod
    def untrained(cls, size: Architecture, masses: np.ndarray, seed: int) -> Network:
        """Initialize a network to predict the unigram distribution proportional to ``masses``."""
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, size.hidden**-0.5, sum(map(math.prod, size.shapes())))
        network = cls(size, weights.astype(np.float32))
        masses = masses.reshape(size.classes, size.class_size)
        network.to_class[:], network.to_member[:] = 0, 0
        network.to_class[:, -1] = np.log(masses.sum(axis=1) / masses.sum())
        network.to_member[:, :, -1] = np.log(masses / masses.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each sequence. Sequences must be non-empty.

        Sequences are batched longest first, and hidden state carries over between windows.
        """
        length_order = np.argsort(-np.diff(offsets), kind="stable")
        cell = _GRUCell(self)
        output_layer = _OutputLayer(self)
        totals = np.zeros(len(length_order))
        for batch_start in range(0, len(length_order), MAX_LANES):
            batch = length_order[batch_start : batch_start + MAX_LANES]
            starts = offsets[batch]
            lengths = offsets[batch + 1] - offsets[batch]
            state = np.zeros((self.size.hidden, len(batch)), self.weights.dtype)
            window_start = 0
            while num_active := np.count_nonzero(lengths > window_start):
                window_end = min(
                    window_start + max(SCORING_WINDOW // num_active, 1), lengths[0]
                )
                steps = np.arange(window_start, window_end)[:, None]
                state = state[:, :num_active]
                positions = starts[:num_active] + np.minimum(
                    steps, lengths[:num_active] - 1
                )
                states = np.ones((*positions.shape, self.size.hidden + 1), state.dtype)
                for step, inputs in enumerate(
                    np.where(steps, symbols[positions - 1], self.size.symbols)
                ):
                    state = cell.advance(state, inputs)[0]
                    states[step, :, :-1] = state.T
                log_probs = output_layer.log_probabilities(
                    states, symbols[positions]
                ).reshape(positions.shape)
                totals[batch[:num_active]] += (
                    log_probs * (steps < lengths[:num_active])
                ).sum(0, float)
                window_start = window_end
        return totals

    def inputs_for(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Shift ``symbols`` right by one, beginning each sequence with the start symbol."""
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self.size.symbols
        return inputs

    def backpropagate(
        self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final state and the gradient of the summed loss for a (steps, batch) window.

        The gradient is truncated at the start of the window. Hidden state is reset at the start
        of each sequence. Negative targets mark padding.
        """
        cell = _GRUCell(self)
        gradient = Network(self.size, np.zeros_like(self.weights))
        carry_mask = (inputs != self.size.symbols).astype(state.dtype)
        states = np.ones((*inputs.shape, self.size.hidden + 1), state.dtype)
        caches = []
        for step, symbols in enumerate(inputs):
            state, *cache = cell.advance(state * carry_mask[step], symbols)
            states[step, :, :-1] = state.T
            caches.append(cache)

        grad_outputs = _OutputLayer(self).errors(states, targets, gradient)
        grad_matrix = np.zeros_like(cell.matrix)
        grad_state = 0
        grad_embedding = np.empty((self.size.embedding, *inputs.shape))
        for step in reversed(range(len(inputs))):
            grad_state = grad_state + np.ascontiguousarray(grad_outputs[step, :, :-1].T)
            grad_state, grad_embedding[:, step] = cell.retreat(
                grad_state, *caches[step], grad_matrix
            )
            grad_state *= carry_mask[step]
        gradient.from_input[:], gradient.from_state[:] = cell.parts_of(grad_matrix)
        input_ids = inputs.ravel().astype(np.intp)
        for column, token_grads in zip(gradient.embedding.T, grad_embedding):
            column[:] = np.bincount(input_ids, token_grads.ravel(), len(column))
        return state, gradient.weights


class _GRUCell:
    """A GRU cell that computes each step with one product of ``matrix`` and [embedding, 1, state].

    The four row blocks of ``matrix`` produce the candidate's recurrent term, the update gate, the
    reset gate, and the candidate's input term.
    """

    def __init__(self, network: Network):
        self.hidden = network.size.hidden
        self.embedding = network.embedding
        shape = 4 * self.hidden, network.size.embedding + 1 + self.hidden
        self.matrix = np.zeros(shape, network.weights.dtype)
        input_weights, recurrent_weights = self.parts_of(self.matrix)
        input_weights[:], recurrent_weights[:] = network.from_input, network.from_state

    def parts_of(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the input weights and the recurrent weights in ``matrix``."""
        hidden = self.hidden
        return matrix[hidden:, :-hidden], matrix[:-hidden, -hidden:]

    def advance(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run one forward step and return the next state, the inputs and the activations."""
        hidden = self.hidden
        inputs = np.empty((self.matrix.shape[1], len(symbols)), state.dtype)
        inputs[: -hidden - 1] = self.embedding.take(symbols, axis=0).T
        inputs[-hidden - 1], inputs[-hidden:] = 1, state
        activations = self.matrix @ inputs
        gates = activations[hidden:-hidden]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        recurrent, update, reset, candidate = activations.reshape(4, hidden, -1)
        candidate += reset * recurrent
        np.tanh(candidate, out=candidate)
        return candidate + update * (state - candidate), inputs, activations

    def retreat(
        self,
        grad_state: np.ndarray,
        inputs: np.ndarray,
        activations: np.ndarray,
        grad_matrix: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward step and return the gradients of the previous state and the embedding.

        Accumulates the weight gradient into ``grad_matrix``.
        """
        hidden = self.hidden
        grad_preactivations = np.empty_like(activations)
        recurrent, update, reset, candidate = activations.reshape(4, hidden, -1)
        grad_recurrent, grad_update, grad_reset, grad_candidate = (
            grad_preactivations.reshape(4, hidden, -1)
        )
        grad_carry = grad_state * update
        grad_tanh = grad_state - grad_carry
        np.multiply(grad_tanh, 1 - candidate * candidate, out=grad_candidate)
        np.multiply(grad_tanh * update, inputs[-hidden:] - candidate, out=grad_update)
        np.multiply(grad_candidate, reset, out=grad_recurrent)
        np.multiply(grad_recurrent * recurrent, 1 - reset, out=grad_reset)
        grad_matrix += grad_preactivations @ inputs.T
        grad_inputs = self.matrix.T @ grad_preactivations
        return grad_carry + grad_inputs[-hidden:], grad_inputs[: -hidden - 1]


class _OutputLayer:
    """Class and member softmaxes over (steps, batch, hidden + 1) states ending in a constant 1."""

    def __init__(self, network: Network):
        self.class_size = network.size.class_size
        self.to_class, self.to_member = map(
            _stabilize_softmax_weights, (network.to_class, network.to_member)
        )

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of each target."""
        states, (classes, members) = _flatten_states(states), np.divmod(
            targets.ravel(), self.class_size
        )
        log_probs = np.empty(len(states), states.dtype)
        for rows in _chunk_slices(len(states)):
            log_probs[rows] = _target_log_probs(
                states[rows] @ self.to_class, classes[rows]
            )
        order, _, _, logits = self._member_logits(states, classes)
        log_probs[order] += _target_log_probs(logits, members[order])
        return log_probs

    def errors(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network
    ) -> np.ndarray:
        """Return the state gradients and write both softmaxes' weight gradients to ``gradient``."""
        shape = states.shape
        states = _flatten_states(states)
        loss_mask = targets.ravel() >= 0
        classes, members = np.divmod(targets.ravel() * loss_mask, self.class_size)
        order, class_slices, sorted_states, logits = self._member_logits(
            states, classes
        )
        grad_logits = _softmax_gradient(logits, members[order], loss_mask[order])
        grad_states = np.empty_like(states)
        for class_id, rows in class_slices:
            np.matmul(
                grad_logits[rows].T,
                sorted_states[rows],
                out=gradient.to_member[class_id],
            )
            np.matmul(
                grad_logits[rows], self.to_member[class_id].T, out=grad_states[rows]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        grad_states = grad_states.take(inverse_order, axis=0)
        for rows in _chunk_slices(len(states)):
            grad_logits = _softmax_gradient(
                states[rows] @ self.to_class, classes[rows], loss_mask[rows]
            )
            gradient.to_class += grad_logits.T @ states[rows]
            grad_states[rows] += grad_logits @ self.to_class.T
        return grad_states.reshape(shape)

    def _member_logits(self, states: np.ndarray, classes: np.ndarray) -> tuple:
        """Sort by class and return the order, per-class slices, sorted states and member logits."""
        order = np.argsort(
            classes.astype(np.min_scalar_type(len(self.to_member))), kind="stable"
        )
        class_ids, counts = run_length_encode(classes[order])
        ends = np.cumsum(counts).tolist()
        class_slices = list(zip(class_ids.tolist(), map(slice, [0, *ends], ends)))
        sorted_states = states.take(order, axis=0)
        logits = np.empty((len(order), self.class_size), states.dtype)
        for class_id, rows in class_slices:
            np.matmul(sorted_states[rows], self.to_member[class_id], out=logits[rows])
        return order, class_slices, sorted_states, logits


def _stabilize_softmax_weights(weights: np.ndarray) -> np.ndarray:
    """Transpose softmax weights and shift the bias so states in [-1, 1] cannot overflow float32."""
    max_logits = np.abs(weights[..., :-1]).sum(axis=-1) + weights[..., -1]
    shifted = weights.swapaxes(-1, -2).copy()
    shifted[..., -1, :] -= np.maximum(
        max_logits.max(axis=-1, keepdims=True) - _MAX_LOGIT, 0
    )
    return shifted


def _flatten_states(states: np.ndarray) -> np.ndarray:
    return states.reshape(-1, states.shape[-1])


def _chunk_slices(num_rows: int) -> list[slice]:
    return [slice(start, start + MAX_LANES) for start in range(0, num_rows, MAX_LANES)]


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Exponentiate ``logits`` in place and return the row sums (the softmax denominators)."""
    return np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)


def _target_log_probs(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    target_logits = logits.take(np.arange(0, logits.size, logits.shape[1]) + targets)
    return target_logits - np.log(_exponentiate(logits))


def _softmax_gradient(
    logits: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
) -> np.ndarray:
    """Overwrite ``logits`` in place with the gradient of the cross-entropy loss."""
    logits *= (loss_mask / _exponentiate(logits))[:, None]
    logits.ravel()[np.arange(0, logits.size, logits.shape[1]) + targets] -= loss_mask
    return logits


class Trainer:
    """Train a network in place using truncated backpropagation through time and RMSProp."""

    # Small inputs use a smaller batch size so that they still yield about this many updates.
    WANTED_UPDATES = 64

    def __init__(self, network: Network, window: int, learning_rate: float):
        self.network = network
        self.window = window
        self.learning_rate = learning_rate
        self._mean_square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the concatenated sequences, batched as equal-length streams."""
        network = self.network
        batch_size = min(
            math.ceil(len(symbols) / (self.window * self.WANTED_UPDATES)), MAX_LANES
        )
        padding = (0, -len(symbols) % batch_size)
        inputs = (
            np.pad(network.inputs_for(symbols, offsets), padding)
            .reshape(batch_size, -1)
            .T.copy()
        )
        targets = (
            np.pad(symbols, padding, constant_values=-1)
            .reshape(batch_size, -1)
            .T.copy()
        )
        state = np.zeros((network.size.hidden, batch_size), network.weights.dtype)
        for window_start in range(0, len(inputs), self.window):
            steps = slice(window_start, window_start + self.window)
            state, gradient = network.backpropagate(
                state, inputs[steps], targets[steps]
            )
            self._updates += 1
            self._mean_square += (gradient * gradient - self._mean_square) / min(
                self._updates, 50
            )
            # An epsilon of 1 prevents large updates to weights that rarely receive a gradient.
            network.weights -= (
                self.learning_rate * gradient / (np.sqrt(self._mean_square) + 1)
            )
