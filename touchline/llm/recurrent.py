"""A bidirectional gated recurrent unit (GRU) layer with backpropagation through time, and the Adam optimizer.

Inputs are symbols (bytes, or the distinct words of a batch), each with an embedding. The input projection of each
symbol is precomputed, so a time step costs one table lookup and one small matrix product for thousands of sequences.
The reset and update gates use hard sigmoids, which are ten times faster than smooth sigmoids.
"""

import numpy as np

from touchline.llm.arrays import row_sums

Weights = dict[str, np.ndarray]

PADDING = 0
# The gates are stacked in the order reset, update, candidate.
_CANDIDATE_GATE = 2
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) * scale).astype(np.float32)


def init_layer(rng: np.random.Generator, input_size: int, hidden_size: int) -> Weights:
    """Initialize the weights, with direction and gate as the leading axes. Reset and update biases start at 0.5."""
    bias = np.zeros((2, 3, 1, hidden_size), np.float32)
    bias[:, :_CANDIDATE_GATE] = 0.5
    slope = np.array([0.25, 0.25, 1], np.float32)[:, None, None]
    return {
        "input": random_weights(rng, input_size**-0.5, 2, 3, input_size, hidden_size)
        * slope,
        "recurrent": random_weights(
            rng, hidden_size**-0.5, 2, 3, hidden_size, hidden_size
        )
        * slope,
        "gate_bias": bias,
    }


def build_gate_table(weights: Weights, embeddings: np.ndarray) -> np.ndarray:
    """Precompute each symbol's input to each gate. ``PADDING`` closes the update gate, leaving the state unchanged."""
    table = embeddings @ weights["input"]
    table += weights["gate_bias"]
    table[:, :_CANDIDATE_GATE, PADDING], table[:, _CANDIDATE_GATE, PADDING] = -1e4, 0
    return table


def pad_sequences(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: int
) -> np.ndarray:
    """Gather slices of ``symbols`` into a padded matrix indexed by time step and sequence."""
    step = np.arange(steps)[:, None]
    return np.where(
        step < lengths, symbols.take(starts + step, mode="clip"), PADDING
    ).astype(np.intp)


class ForwardPass:
    """A forward pass over a batch of sequences. ``states`` is indexed by direction, time step, sequence and unit.

    ``initial_states`` has the same shape as ``exits`` and defaults to zeros for both directions.
    The reset and update gates are clipped below at ``gate_floor``. With a positive floor the state is updated at every
    step, so ``PADDING`` only preserves a zero state.
    """

    def __init__(
        self,
        weights: Weights,
        table: np.ndarray,
        sequences: np.ndarray,
        initial_states: np.ndarray | None = None,
        *,
        gate_floor: float = 0,
        training: bool = False,
    ):
        self._weights = weights
        self._sequences = sequences
        self._gate_floor = gate_floor
        self._tapes: tuple[list, list] = ([], [])
        self.states = np.empty((2, *sequences.shape, table.shape[-1]), table.dtype)
        for direction, order in enumerate(_DIRECTION_SLICES):
            state = (
                np.zeros_like(self.states[0, 0])
                if initial_states is None
                else initial_states[direction]
            )
            for symbols, new_state in zip(
                sequences[order], self.states[direction, order]
            ):
                gates = table[direction].take(symbols, axis=1, mode="clip")
                hidden_proj = state @ weights["recurrent"][direction]
                sigmoid_gates = gates[:_CANDIDATE_GATE]
                sigmoid_gates += hidden_proj[:_CANDIDATE_GATE]
                np.minimum(
                    np.maximum(sigmoid_gates, gate_floor, out=sigmoid_gates),
                    1,
                    out=sigmoid_gates,
                )
                reset, update, candidate = gates
                candidate += reset * hidden_proj[_CANDIDATE_GATE]
                np.tanh(candidate, out=candidate)
                if training:
                    self._tapes[direction].append(
                        (state, gates, hidden_proj[_CANDIDATE_GATE])
                    )
                np.subtract(candidate, state, out=new_state)
                new_state *= update
                new_state += state
                state = new_state

    @property
    def exits(self) -> np.ndarray:
        """Final hidden state for each direction and sequence."""
        return np.stack([self.states[0, -1], self.states[1, 0]])

    def gradients(
        self, embeddings: np.ndarray, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_states`` and return the loss gradients with respect to the weights and the embeddings."""
        hidden_size = d_states.shape[-1]
        d_gates = np.empty((*self._sequences.shape, 2, 3, hidden_size), d_states.dtype)
        d_recurrent = np.zeros_like(self._weights["recurrent"])
        for direction, order in enumerate(_DIRECTION_SLICES):
            recurrent_transposed = self._weights["recurrent"][direction].transpose(
                0, 2, 1
            )
            steps = list(
                zip(
                    self._tapes[direction],
                    d_states[direction, order],
                    d_gates[order, :, direction],
                )
            )
            d_state = 0
            for (state, gates, hidden_proj), d_output, d_input in reversed(steps):
                reset, update, candidate = gates
                d_state = d_state + d_output
                d_candidate = d_state * update * (1 - candidate * candidate)
                d_step = np.stack(
                    [
                        d_candidate * hidden_proj,
                        d_state * (candidate - state),
                        d_candidate,
                    ]
                )
                d_step[:_CANDIDATE_GATE] *= (
                    gates[:_CANDIDATE_GATE] > self._gate_floor
                ) & (gates[:_CANDIDATE_GATE] < 1)
                d_input[...] = d_step.transpose(1, 0, 2)
                d_step[_CANDIDATE_GATE] *= reset
                d_recurrent[direction] += state.T @ d_step
                d_state = d_state * (1 - update) + (d_step @ recurrent_transposed).sum(
                    axis=0
                )
        d_table = sum_by_index(
            d_gates.reshape(-1, 6 * hidden_size),
            self._sequences.ravel(),
            len(embeddings),
        )
        d_table = np.ascontiguousarray(
            d_table.reshape(-1, 2, 3, hidden_size).transpose(1, 2, 0, 3)
        )
        d_table[:, :, PADDING] = 0
        d_weights = {
            "input": embeddings.T @ d_table,
            "recurrent": d_recurrent,
            "gate_bias": d_table.sum(2, keepdims=True),
        }
        return d_weights, (d_table @ self._weights["input"].transpose(0, 1, 3, 2)).sum(
            axis=(0, 1)
        )


def sum_by_index(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows that share an index (scatter-add), which gives the gradient of a table lookup."""
    order = np.argsort(index, kind="stable")
    return row_sums(rows[order], np.searchsorted(index[order], np.arange(size + 1)))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs


class Adam:
    """Adam optimizer that updates weights in place. The learning rate decays linearly to zero over ``steps`` updates."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._step = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def update(self, gradients: Weights) -> None:
        learning_rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._step)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._step) / denominator
            )
