"""A linear-chain conditional random field over the three BIO tags (Lafferty et al., 2001).

Chains are concatenated into flat arrays, and each time step is vectorised across all chains.
Long chains are split into blocks that are decoded in parallel, without changing the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# A categorical feature: (value for each token, cardinality).
Feature = tuple[np.ndarray, int]

BLOCK_TOKENS = 512

# An INSIDE tag cannot start a chain or follow an OUTSIDE tag.
_IMPOSSIBLE_SCORE = -1e4
_START_CONSTRAINTS = np.array([0, 0, _IMPOSSIBLE_SCORE], np.float32)
_TRANSITION_CONSTRAINTS = np.array(
    [_START_CONSTRAINTS, [0, 0, 0], [0, 0, 0]], np.float32
)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission weights per feature value and tag, and ``transitions[from, to]``."""

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[Feature],
        is_chain_start: np.ndarray,
        tags: np.ndarray,
        *,
        num_epochs: int = 50,
        learning_rate: float = 0.2,
        l2_penalty: float = 0.3,
    ) -> "ChainModel":
        """Maximise the L2-regularised conditional likelihood of ``tags`` using Adam."""
        weights = [
            np.zeros((cardinality, len(TAGS)), np.float32)
            for _, cardinality in features
        ]
        model = cls(weights, np.zeros((len(TAGS), len(TAGS)), np.float32))
        parameters = [*weights, model.transitions]
        first_moments, second_moments = (
            [np.zeros(p.shape) for p in parameters] for _ in range(2)
        )
        for epoch in range(1, num_epochs + 1):
            gradients = model.gradients(features, is_chain_start, tags)
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                gradient += l2_penalty * parameter
                m += 0.2 * (gradient - m)
                v += 0.1 * (gradient**2 - v)
                scale = np.sqrt(v / (1 - 0.9**epoch)) + 0.1
                parameter -= (
                    learning_rate
                    * (1 - epoch / (num_epochs + 1))
                    * m
                    / (1 - 0.8**epoch)
                    / scale
                )
        return model

    def scores(self, features: Sequence[Feature]) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(
            table.take(values, axis=0)
            for table, (values, _) in zip(self.weights, features)
        )

    def decode(
        self,
        features: Sequence[Feature],
        is_chain_start: np.ndarray,
        block_size: int = BLOCK_TOKENS,
    ) -> np.ndarray:
        """Return the most likely tag sequence for each chain, using the Viterbi algorithm."""
        scores = self.scores(features)
        transitions = self.transitions + _TRANSITION_CONSTRAINTS
        scores[is_chain_start] += _START_CONSTRAINTS
        starts = np.flatnonzero(is_chain_start)
        lengths = np.diff(starts, append=len(scores))
        is_block_start = (
            np.arange(len(scores)) - starts.repeat(lengths)
        ) % block_size == 0
        if (in_long_chain := (lengths > block_size).repeat(lengths)).any():
            start_masks = is_chain_start[in_long_chain], is_block_start[in_long_chain]
            scores[in_long_chain] = _resolve_block_boundaries(
                scores[in_long_chain], transitions, *start_masks
            )
        steps = _positions_by_step(is_block_start)
        tags = _viterbi_forward(scores, transitions, steps).argmax(axis=1)
        for idx in reversed(steps):
            tags[idx - 1] = (
                scores.take(idx - 1, axis=0) + transitions.T[tags[idx]]
            ).argmax(axis=1)
        return tags

    def gradients(
        self, features: Sequence[Feature], is_chain_start: np.ndarray, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Return expected minus observed counts for each weight table and for the transitions."""
        scores = self.scores(features).astype(np.float64)
        scores[is_chain_start] += _START_CONSTRAINTS
        emissions = _normalise_rows(np.exp(scores - scores[:, :1]))
        exp_transitions = np.exp(
            (self.transitions + _TRANSITION_CONSTRAINTS).astype(np.float64)
        )
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        steps = _positions_by_step(is_chain_start)
        for idx in steps:
            forward[idx] = _normalise_rows(
                (forward[idx - 1] @ exp_transitions) * emissions[idx]
            )
        for idx in reversed(steps):
            backward[idx - 1] = _normalise_rows(
                (backward[idx] * emissions[idx]) @ exp_transitions.T
            )

        observed = np.eye(len(TAGS))[tags]
        residuals = np.ascontiguousarray(
            (_normalise_rows(forward * backward) - observed).T
        )
        weight_gradients = [
            np.column_stack(
                [np.bincount(values, column, cardinality) for column in residuals]
            )
            for values, cardinality in features
        ]
        non_start_idx = np.flatnonzero(~is_chain_start)
        left = forward[non_start_idx - 1]
        right = (emissions * backward)[non_start_idx]
        right /= np.einsum("ij,ij->i", left @ exp_transitions, right)[:, None]
        return [
            *weight_gradients,
            exp_transitions * (left.T @ right)
            - observed[non_start_idx - 1].T @ observed[non_start_idx],
        ]


def _viterbi_forward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> np.ndarray:
    """Add the best incoming path score to each token's score for each tag, in place."""
    for idx in steps:
        prev_scores = scores.take(idx - 1, axis=0)[..., None]
        path_scores = [prev_scores[..., tag, :] + transitions[tag] for tag in TAGS]
        scores[idx] += np.maximum(
            np.maximum(path_scores[OUTSIDE], path_scores[BEGIN]), path_scores[INSIDE]
        )
    return scores


def _resolve_block_boundaries(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_chain_start: np.ndarray,
    is_block_start: np.ndarray,
) -> np.ndarray:
    """Adjust scores so that decoding blocks independently gives the best tags for the full chains.

    Each block is summarised by its best path score for every (preceding tag, final tag) pair.
    Running Viterbi over these summaries gives the boundary tags, which are then enforced.
    """
    first_idx = np.flatnonzero(is_block_start)
    last_idx = np.append(first_idx[1:], len(scores)) - 1
    is_continuation = ~is_chain_start[first_idx]
    scores_by_entry_tag = np.repeat(scores[:, None, :], len(TAGS), axis=1)
    scores_by_entry_tag[first_idx[is_continuation]] += transitions
    block_scores = _viterbi_forward(
        scores_by_entry_tag, transitions, _positions_by_step(is_block_start)
    )[last_idx].astype(np.float64)

    best_scores = block_scores[:, OUTSIDE].copy()
    steps = _positions_by_step(~is_continuation)
    for idx in steps:
        best_scores[idx] = (best_scores[idx - 1, :, None] + block_scores[idx]).max(
            axis=1
        )
    boundary_tags = best_scores.argmax(axis=1)
    for idx in reversed(steps):
        boundary_tags[idx - 1] = (
            best_scores[idx - 1] + block_scores[idx, :, boundary_tags[idx]]
        ).argmax(axis=1)
    scores[first_idx[is_continuation]] += transitions[
        np.roll(boundary_tags, 1)[is_continuation]
    ]
    scores[last_idx] += np.where(boundary_tags[:, None] == TAGS, 0, -np.inf)
    return scores


def _positions_by_step(is_chain_start: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step across all chains, starting at each chain's second token."""
    starts = np.flatnonzero(is_chain_start)
    lengths = np.diff(starts, append=len(is_chain_start))
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))[1:-1]
    return [
        sorted_starts[:count] + step
        for step, count in enumerate(active_counts.tolist(), 1)
    ]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(len(TAGS)))[:, None]
