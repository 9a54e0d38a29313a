"""Viterbi decoding of long sequences with a penalty for each label transition."""

from __future__ import annotations

import numpy as np

_LANE_LENGTH = 64


def decode_spans(
    scores: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of each span on the Viterbi path.

    ``scores[label, position]`` is ``-inf`` for disallowed labels; every position must allow at least one.
    ``penalties[position]`` is the cost of starting a new span there; a penalty of 0 always starts one.
    """
    n_positions = scores.shape[1]
    relative_scores = _forward_pass(scores, penalties)
    backpointers = np.zeros(scores.shape, np.int32)
    backpointers[:, 1:] = (relative_scores[:, :-1] <= -penalties[1:]) * np.arange(
        1, n_positions, dtype=np.int32
    )
    np.maximum.accumulate(backpointers, axis=1, out=backpointers)
    starts, labels = [], []
    start = n_positions
    while start > 0:
        label = relative_scores[:, start - 1].argmax()
        start = backpointers[label, start - 1]
        starts.append(start)
        labels.append(label)
    return np.array(starts[::-1], np.intp), np.array(labels[::-1], np.intp)


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Compute the best path score for each label and position, relative to the maximum at that position.

    The sequence is split into vectorized lanes, each starting from a guessed state. A lane is recomputed
    until its initial state matches the previous lane's final state, so the result is exact. No path trails
    the best by more than one penalty, so the initial state's effect fades quickly and two passes usually suffice.
    """
    n_labels, n_positions = scores.shape
    padding = -n_positions % _LANE_LENGTH
    n_lanes = (n_positions + padding) // _LANE_LENGTH
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_labels, n_lanes, _LANE_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    transitions = (
        -np.pad(penalties, (0, padding))
        .reshape(n_lanes, _LANE_LENGTH)
        .T.astype(scores.dtype, order="C")
    )
    relative_scores = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = initial_states.take(stale_lanes, axis=1)
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, transition in zip(
            lane_scores, transitions.take(stale_lanes, axis=1)
        ):
            step_scores += np.maximum(state, transition)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (relative_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, stale_lanes] = relative_scores[-1][:, stale_lanes - 1]
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, n_positions + padding)[
        :, :n_positions
    ]
