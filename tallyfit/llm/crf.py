"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Sequences are processed in batches: tokens are stored in flat arrays, and ``offsets`` marks where
each sequence starts. Every sequence is implicitly padded with an outside tag at both ends. A
feature template is an array with one feature index per token.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
# A span cannot start with an inside tag.
TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class LinearChainCRF:
    """Model parameters: ``weights[feature, tag]`` and ``transitions[tag, next tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, templates: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        return sum(self.weights.take(features, axis=0) for features in templates)


def fit(
    templates: list[np.ndarray],
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.5,
    n_epochs: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch Adam."""
    feature_ids, features = np.unique(np.stack(templates), return_inverse=True)
    offsets = np.unique(offsets)
    prev_tags = np.roll(tags, 1)
    prev_tags[offsets[:-1]] = OUTSIDE
    transition_counts = np.zeros((3, 3))
    np.add.at(transition_counts, (prev_tags, tags), 1)
    np.add.at(transition_counts, (tags[offsets[1:] - 1], OUTSIDE), 1)

    # The last three rows of the parameters are the transitions.
    parameters, first_moment, second_moment = np.zeros((3, len(feature_ids) + 3, 3))
    for step in range(1, n_epochs + 1):
        model = LinearChainCRF(parameters[:-3], parameters[-3:] + TRANSITION_MASK)
        errors, expected_counts = compute_marginals(
            model.emissions(features), model.transitions, offsets
        )
        errors[np.arange(len(tags)), tags] -= 1
        tag_gradients = [
            sum(np.bincount(f, e, len(feature_ids)) for f in features)
            for e in errors.T.copy()
        ]
        gradient = (
            np.vstack(
                [np.transpose(tag_gradients), expected_counts - transition_counts]
            )
            + l2_penalty * parameters
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = (
            0.3 * (1 - step / (n_epochs + 1)) * np.sqrt(1 - 0.9**step) / (1 - 0.8**step)
        )
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 0.01)
    weights = np.zeros((n_features, 3), np.float32)
    weights[feature_ids] = parameters[:-3]
    return LinearChainCRF(weights, parameters[-3:] + TRANSITION_MASK)


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token tag probabilities and expected transition counts, using forward-backward."""
    steps = _indices_by_timestep(offsets[:-1], np.diff(offsets))
    last_indices = np.unique(offsets)[1:] - 1
    exp_emissions = np.exp(emissions - emissions[:, [OUTSIDE]])
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    backward = np.empty_like(exp_emissions)
    prev_forward = np.tile(np.eye(3)[OUTSIDE], (len(exp_emissions), 1))
    for step, idx in enumerate(steps):
        if step:
            prev_forward[idx] = forward[idx - 1]
        forward[idx] = _normalise_rows(
            prev_forward[idx] @ exp_transitions * exp_emissions[idx]
        )
    backward[last_indices] = exp_transitions[:, OUTSIDE]
    for idx in steps[:0:-1]:
        backward[idx - 1] = _normalise_rows(
            backward[idx] * exp_emissions[idx] @ exp_transitions.T
        )
    weighted_backward = backward * exp_emissions
    weighted_backward /= (prev_forward @ exp_transitions * weighted_backward) @ np.ones(
        (3, 1)
    )
    probabilities = prev_forward @ exp_transitions * weighted_backward
    expected_counts = prev_forward.T @ weighted_backward * exp_transitions
    expected_counts[:, OUTSIDE] += probabilities[last_indices].sum(axis=0)
    return probabilities, expected_counts


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags of every sequence. Ties go to the lower tag.

    The search is pruned to segments where a span could outscore all-outside tags. This does not
    affect the result and skips nearly all ordinary prose.
    """
    tags = np.full(len(emissions), OUTSIDE)
    candidates = np.flatnonzero(_find_span_candidates(emissions, transitions))
    if not len(candidates):
        return tags
    starts = np.flatnonzero(
        (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
    )
    sizes = np.diff(starts, append=len(candidates))
    steps = _indices_by_timestep(starts, sizes)

    best_scores = emissions[candidates].astype(np.float64)
    backpointers = np.zeros(best_scores.shape, np.int8)
    best_scores[steps[0]] += transitions[OUTSIDE]
    for idx in steps[1:]:
        path_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    best_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in steps[:0:-1]:
        best_tags[idx - 1] = backpointers[idx, best_tags[idx]]
    tags[candidates] = best_tags
    return tags


def _find_span_candidates(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag tokens in any segment whose upper-bound span score could beat all-outside tags."""
    outside_score = transitions[OUTSIDE, OUTSIDE]
    max_inner_score = transitions[BEGIN:, BEGIN:].max()
    boundary_gain = (
        transitions[OUTSIDE, BEGIN:].max()
        + transitions[BEGIN:, OUTSIDE].max()
        - outside_score
        - max_inner_score
    )
    gains = (
        np.maximum(emissions[:, BEGIN], emissions[:, INSIDE]) - emissions[:, OUTSIDE]
    )
    prefix_sums = np.concatenate(
        [[0], np.cumsum(gains + (max_inner_score - outside_score), dtype=np.float64)]
    )
    suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
    return suffix_max - np.minimum.accumulate(prefix_sums[:-1]) + boundary_gain > -0.01


def _indices_by_timestep(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, omitting sequences that have already ended."""
    order = np.argsort(-sizes, kind="stable")
    starts, active_counts = starts[order], len(sizes) - np.bincount(sizes).cumsum()[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
