"""A linear-chain conditional random field over batches of equal-length windows.

Emission scores have shape (position, window, tag).
"""

from itertools import pairwise

import numpy as np

from chartloom.llm.learning import softmax


def compute_crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the tags' negative log-likelihood by the forward-backward algorithm."""
    emission_probs = softmax(emissions)
    exp_transitions = np.exp(transitions)
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    for position in range(1, len(emission_probs)):
        forward[position] *= forward[position - 1] @ exp_transitions
        forward[position] /= forward[position].sum(axis=-1, keepdims=True)
        message = (emission_probs[-position] * backward[-position]) @ exp_transitions.T
        backward[-position - 1] = message / message.sum(axis=-1, keepdims=True)
    marginals = forward * backward
    marginals /= marginals.sum(axis=-1, keepdims=True)
    n_tags = len(exp_transitions)
    left = forward[:-1].reshape(-1, n_tags)
    right = (emission_probs * backward)[1:].reshape(-1, n_tags)
    expected_counts = exp_transitions * (
        (left / (left @ exp_transitions * right).sum(axis=-1, keepdims=True)).T @ right
    )
    observed_counts = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    )
    return marginals - np.eye(n_tags, dtype=emission_probs.dtype)[
        tags
    ], expected_counts - observed_counts.reshape(n_tags, n_tags)


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window, with shape (position, window)."""
    best_scores = emissions.transpose(0, 2, 1).copy()
    for previous, current in pairwise(best_scores):
        current += (previous[:, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty(emissions.shape[:2], np.uint8)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for position in reversed(range(len(best_scores) - 1)):
        transition_scores = transitions.take(tags[position + 1], axis=1)
        tags[position] = (best_scores[position] + transition_scores).argmax(axis=0)
    return tags
