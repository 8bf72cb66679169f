"""A GRU layer over symbol sequences, with backpropagation through time and an Adam optimiser.

Arrays are time-major, with shape (step, batch, hidden). ``input_weights`` holds each symbol's embeddings for the
update gate, reset gate and candidate state; ``recurrent_weights`` holds the matching hidden-to-hidden matrices.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def init_normal_weights(
    rng: np.random.Generator, scale: float, *shape: int
) -> np.ndarray:
    """Draw initial weights from a zero-mean normal distribution with standard deviation ``scale``."""
    return (rng.standard_normal(shape) * scale).astype(np.float32)


def forward(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    state: np.ndarray | None = None,
    restart_symbol: int | None = None,
    tape: list | None = None,
) -> np.ndarray:
    """Return all hidden states. ``restart_symbol`` resets the state; ``tape`` records activations for ``backward``."""
    states = np.empty(
        (*symbols.shape, recurrent_weights.shape[1]), recurrent_weights.dtype
    )
    state = np.zeros_like(states[0]) if state is None else state
    restart_mask = symbols == (-1 if restart_symbol is None else restart_symbol)
    for step, has_restart in enumerate(restart_mask.any(axis=1).tolist()):
        if has_restart:
            state = state.copy()
            state[restart_mask[step]] = 0
        activations = input_weights.take(symbols[step], axis=1)
        hidden_proj = state @ recurrent_weights
        gates, candidate = activations[:2], activations[2]
        # Compute sigmoid(2x) via tanh, which is faster.
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        hidden_proj[2] *= gates[1]
        candidate += hidden_proj[2]
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= gates[0]
        if tape is not None:
            tape.append((state, activations, hidden_proj[2], delta, restart_mask[step]))
        state = np.add(state, delta, out=states[step])
    return states


def backward(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    tape: list,
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input and recurrent weight gradients given ``d_states``, truncated at the first step."""
    hidden_size = recurrent_weights.shape[1]
    d_input_proj = np.empty((3, *d_states.shape), recurrent_weights.dtype)
    d_recurrent = np.zeros_like(recurrent_weights)
    recurrent_t = recurrent_weights.transpose(0, 2, 1).copy()
    d_carry = 0
    for step in reversed(range(len(tape))):
        (
            prev_state,
            (update_gate, reset_gate, candidate),
            gated_hidden,
            delta,
            restart_mask,
        ) = tape[step]
        d_state = d_states[step] + d_carry
        d_candidate = d_state * update_gate
        d_carry = d_state - d_candidate
        d_candidate *= 1 - candidate * candidate
        d_hidden_proj = np.empty((3, *prev_state.shape), recurrent_weights.dtype)
        np.multiply(d_carry, delta, out=d_hidden_proj[0])
        np.multiply(d_candidate, reset_gate, out=d_hidden_proj[2])
        np.multiply(d_candidate - d_hidden_proj[2], gated_hidden, out=d_hidden_proj[1])
        d_hidden_proj[:2] *= 2
        d_input_proj[:2, step], d_input_proj[2, step] = d_hidden_proj[:2], d_candidate
        d_recurrent += prev_state.T @ d_hidden_proj
        for grad in d_hidden_proj @ recurrent_t:
            d_carry += grad
        d_carry[restart_mask] = 0
    flat_indices = (
        symbols.reshape(-1, 1).astype(np.intp) * hidden_size + np.arange(hidden_size)
    ).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, grad.ravel(), input_weights[0].size)
            for grad in d_input_proj
        ]
    )
    return (
        d_inputs.reshape(input_weights.shape).astype(input_weights.dtype),
        d_recurrent,
    )


def softmax(
    weight_matrix: np.ndarray, bias: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Apply a linear layer and softmax to each row of ``states``, returning shape (class, row)."""
    scores = weight_matrix @ states.T
    scores += bias[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.steps = weights, 0
        self.moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
