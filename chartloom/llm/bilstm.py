"""A bidirectional LSTM over batches of equal-length symbol windows.

Symbol arrays have shape (position, window). Gate activations are piecewise linear and the cell
state is clipped, which avoids computing exponentials and keeps the state bounded on windows longer
than those seen in training. Both directions run in one loop: per-step arrays have shape
(gate, direction, window, unit), with gates ordered as input, forget, output and cell candidate.
"""

from collections.abc import Iterator

import numpy as np

from chartloom.llm.crf import compute_crf_gradients
from chartloom.llm.learning import Weights

_GATE_LOWER_BOUNDS = np.array([0, 0, 0, -1], np.float32)[:, None, None, None]
# Surrogate gradient for saturated gates, so that they can recover during training.
_GRADIENT_LEAK = 0.05


def init_weights(
    n_symbols: int, n_units: int, n_tags: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, biasing input and output gates to 0.5 and forget gates to 0.8."""
    gate_bias = np.array([0.5, 0.8, 0.5, 0])[:, None, None, None]
    weights = {
        "input": gate_bias + rng.normal(0, 0.25, (4, 2, n_symbols, n_units)),
        "recurrent": rng.normal(0, 0.05, (4, 2, n_units, n_units)),
        "output": rng.normal(0, 0.5, (2, n_units, n_tags)),
        "prior": np.zeros(n_tags),
        "transitions": 2 * (np.eye(n_tags) - 1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _get_input_indices(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return indices into a gate's two stacked embedding tables, as (step, direction, window)."""
    symbols = symbols.astype(np.intp)
    return np.stack([symbols, symbols[::-1] + weights["input"].shape[2]], axis=1)


def _iter_forward_steps(
    weights: Weights, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the gate activations, cell state and hidden state at each time step."""
    n_units = weights["input"].shape[-1]
    embeddings = weights["input"].reshape(4, -1, n_units)
    cell = hidden = np.zeros((2, symbols.shape[1], n_units), embeddings.dtype)
    # NumPy compares against full arrays much faster than against scalars.
    upper_bounds = np.ones((4, *cell.shape), cell.dtype)
    lower_bounds = upper_bounds * _GATE_LOWER_BOUNDS
    for indices in _get_input_indices(weights, symbols):
        gates = hidden @ weights["recurrent"]
        gates += embeddings.take(indices, axis=1)
        np.maximum(np.minimum(gates, upper_bounds, out=gates), lower_bounds, out=gates)
        cell = gates[1] * cell
        cell += gates[0] * gates[3]
        np.maximum(
            np.minimum(cell, upper_bounds[3], out=cell), lower_bounds[3], out=cell
        )
        hidden = gates[2] * cell
        yield gates, cell, hidden


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Compute emission scores with shape (position, window, tag)."""
    scores = np.tile(weights["prior"], (*symbols.shape, 1))
    for step, (_, _, hidden) in enumerate(_iter_forward_steps(weights, symbols)):
        forward, backward = hidden @ weights["output"]
        scores[step] += forward
        scores[-1 - step] += backward
    return scores


def compute_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray, leak=_GRADIENT_LEAK
) -> Weights:
    """Compute gradients of the tags' negative log-likelihood by backpropagation through time."""
    gates, cells, hidden = map(np.stack, zip(*_iter_forward_steps(weights, symbols)))
    direction_scores = hidden @ weights["output"]
    scores = direction_scores[:, 0] + direction_scores[::-1, 1] + weights["prior"]
    score_grad, transition_grad = compute_crf_gradients(
        scores, weights["transitions"], tags
    )
    direction_score_grad = np.stack([score_grad, score_grad[::-1]], axis=1)
    output_grad = direction_score_grad @ weights["output"].mT

    gate_grad = np.where((gates > _GATE_LOWER_BOUNDS) & (gates < 1), 1, leak).astype(
        gates.dtype
    )
    cell_slope = np.where(np.abs(cells) < 1, 1, leak).astype(gates.dtype)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    gate_grad *= np.stack([gates[:, 3], prev_cells, cells, gates[:, 0]], axis=1)
    next_hidden_grad = next_cell_grad = 0
    for step in reversed(range(len(symbols))):
        hidden_grad = output_grad[step] + next_hidden_grad
        cell_grad = (hidden_grad * gates[step, 2] + next_cell_grad) * cell_slope[step]
        gate_grad[step] *= np.stack([cell_grad, cell_grad, hidden_grad, cell_grad])
        next_hidden_grad = (gate_grad[step] @ weights["recurrent"].mT).sum(axis=0)
        next_cell_grad = cell_grad * gates[step, 1]

    input_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    one_hot = np.eye(weights["input"].shape[2], dtype=gates.dtype)[input_symbols]
    return {
        "input": (one_hot.mT[:, None] @ gate_grad).sum(axis=0),
        "recurrent": (hidden.mT[:-1, None] @ gate_grad[1:]).sum(axis=0),
        "output": (hidden.mT @ direction_score_grad).sum(axis=0),
        "prior": score_grad.sum(axis=(0, 1)),
        "transitions": transition_grad,
    }
