"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets, concat_ranges


class Posterior:
    """Posterior label distribution for a batch of word sequences.

    Sequence `i` is `word_ids[offsets[i] : offsets[i + 1]]`. `emissions[word, label]` and
    `transitions[label, next_label]` are log-potentials. Sequences are packed in time-major order, longest first,
    so each time step of the forward or backward pass is one matrix product over the active sequences.
    """

    def __init__(
        self,
        emissions: np.ndarray,
        transitions: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        lengths = np.diff(offsets)
        num_labels = len(transitions)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(active_counts)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._bounds = offsets
        self._places = step_offsets[concat_ranges(0, lengths)] + np.repeat(
            ranks, lengths
        )
        packed_ids = np.empty_like(word_ids)
        packed_ids[self._places] = word_ids
        exp_emissions = np.exp(
            emissions - emissions.max(axis=1, keepdims=True), dtype=np.float32
        ).take(packed_ids, axis=0)
        self._moves = exp_transitions = np.exp(
            transitions - transitions.max(), dtype=np.float32
        )
        ones = np.ones((num_labels, num_labels), np.float32)
        steps = list(zip(step_offsets.tolist(), step_offsets[1:].tolist()))

        self._forward = forward = exp_emissions.copy()
        for (prev_start, _), (start, end) in zip(steps, steps[1:]):
            current = forward[start:end]
            current *= forward[prev_start : prev_start + end - start].dot(
                exp_transitions
            )
            current /= current.dot(ones)

        backward = np.ones_like(exp_emissions)
        exp_transitions_t = exp_transitions.T.copy()
        for (prev_start, _), (start, end) in zip(steps[-2::-1], steps[::-1]):
            message = (backward[start:end] * exp_emissions[start:end]).dot(
                exp_transitions_t
            )
            np.divide(
                message,
                message.dot(ones),
                out=backward[prev_start : prev_start + end - start],
            )

        backward *= forward
        backward /= backward.dot(ones)
        self.marginals = backward.take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each (label, next label) transition."""
        next_positions = np.setdiff1d(np.arange(len(self._places)), self._bounds)
        prev_forward = self._forward[self._places[next_positions - 1]]
        return self._moves * (
            prev_forward.T
            @ (self.marginals[next_positions] / (prev_forward @ self._moves))
        )
