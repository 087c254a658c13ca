"""Batched forward-backward algorithm for variable-length linear chains."""

import functools

import numpy as np

from tablewarden.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Weights can't overflow or underflow a double within this many steps.
_STEPS_PER_RESCALING = 8


class SequenceBatch:
    """A batch of concatenated sequences with the given lengths.

    Elements are arranged in time-major order, longest sequence first, so each time step is one
    contiguous slice. The backward pass is computed as a forward pass over the reversed sequences,
    and both passes run in the same loop.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        steps = parent_indices(batch_sizes)
        sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
        self._places = (
            offsets[sequence_ids] + steps,
            offsets[sequence_ids + 1] - 1 - steps,
        )
        self._step_edges = lengths_to_offsets(batch_sizes).tolist()
        self.followers = self._places[0][steps > 0]
        """Indices of all elements except the first of each sequence."""

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute per-element label probabilities from emission and transition log-scores."""
        emissions, forward, backward = self._messages(scores, np.exp(transitions))
        return _normalize_rows(forward * emissions * backward)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `marginals` and the expected transition count for each label pair."""
        transition_weights = np.exp(transitions)
        emissions, forward, backward = self._messages(scores, transition_weights)
        prev_weights = (forward * emissions)[self.followers - 1]
        next_weights = (emissions * backward)[self.followers]
        next_weights /= (prev_weights @ transition_weights * next_weights).sum(
            axis=1, keepdims=True
        )
        return (
            _normalize_rows(forward * emissions * backward),
            prev_weights.T @ next_weights * transition_weights,
        )

    def _messages(
        self, scores: np.ndarray, transition_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return unnormalized emissions and forward and backward messages per element and label."""
        emissions = np.exp(
            scores - functools.reduce(np.maximum, scores.T)[:, None], dtype=np.float64
        )
        packed_emissions = np.hstack(
            [emissions.take(indices, axis=0) for indices in self._places]
        )
        block_transitions = np.block(
            [
                [transition_weights, 0 * transition_weights],
                [0 * transition_weights, transition_weights.T],
            ]
        )
        direction_sum_matrix = np.kron(np.eye(2), np.ones_like(transition_weights))
        messages = np.ones_like(packed_emissions)
        offsets = self._step_edges
        for step, (prev_start, start, end) in enumerate(
            zip(offsets, offsets[1:], offsets[2:])
        ):
            prev_rows = slice(prev_start, prev_start + end - start)
            step_messages = (messages[prev_rows] * packed_emissions[prev_rows]).dot(
                block_transitions, messages[start:end]
            )
            if step % _STEPS_PER_RESCALING == 0:
                step_messages /= step_messages.dot(direction_sum_matrix)
        unpack_indices = np.empty((2, len(packed_emissions)), np.int64)
        for direction, indices in enumerate(self._places):
            unpack_indices[direction, indices] = (
                2 * np.arange(len(packed_emissions)) + direction
            )
        return emissions, *messages.reshape(-1, len(transition_weights)).take(
            unpack_indices, axis=0
        )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.dot(np.ones((weights.shape[1], 1)))
