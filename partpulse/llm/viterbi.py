"""Exact batched Viterbi decoding with a constant penalty for switching states."""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 64


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best state path for each sequence, run-length encoded.

    ``scores`` is an integer array of shape (states, steps). Sequence ``i`` starts at step ``bounds[i]``.
    The result is a tuple of each run's sequence index, each run's state, and the run boundaries.
    """
    gaps = _score_gaps(scores, bounds, penalty)
    switch_masks = [row.tobytes() for row in gaps == -penalty]
    runs = []
    for sequence_id in reversed(range(len(bounds) - 1)):
        start = int(bounds[sequence_id])
        end = int(bounds[sequence_id + 1])
        while end > start:
            state = gaps[:, end - 1].argmax()
            end = max(switch_masks[state].rfind(1, start, end) + 1, start)
            runs.append((sequence_id, state, end))
    sequence_ids, states, starts = np.array(runs[::-1], np.int64).reshape(-1, 3).T
    return sequence_ids, states, np.append(starts, bounds[-1])


def _score_gaps(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Compute each state's best path score relative to the overall best at each step, clipped at ``-penalty``.

    Steps are split into blocks that run in parallel from speculative initial values. A block is recomputed if the
    previous block's final values differ from those it started with. The effect of the initial values fades quickly,
    so this converges in a few passes (Maleki et al., 2014).
    """
    num_states, num_steps = scores.shape
    num_blocks = num_steps // _BLOCK_SIZE + 1
    padded = np.pad(scores, ((0, 0), (0, num_blocks * _BLOCK_SIZE - num_steps)))
    scores_by_step = np.ascontiguousarray(
        padded.reshape(num_states, num_blocks, _BLOCK_SIZE).transpose(2, 0, 1)
    )
    carry_mask = np.ones(num_blocks * _BLOCK_SIZE, scores.dtype)
    carry_mask[bounds] = 0
    carry_mask = carry_mask.reshape(num_blocks, _BLOCK_SIZE).T

    gaps = np.empty_like(scores_by_step)
    initial_gaps = np.zeros((num_states, num_blocks), scores.dtype)
    pending = np.arange(num_blocks)
    while pending.size:
        current = initial_gaps[:, pending]
        block_gaps = scores_by_step.take(pending, axis=2)
        for step_gaps, step_mask in zip(
            block_gaps, carry_mask[:, pending], strict=True
        ):
            step_gaps += current * step_mask
            current = np.maximum(
                step_gaps - step_gaps.max(axis=0), -penalty, out=step_gaps
            )
        gaps[:, :, pending] = block_gaps
        pending = (
            np.flatnonzero((initial_gaps[:, 1:] != gaps[-1, :, :-1]).any(axis=0)) + 1
        )
        initial_gaps[:, 1:] = gaps[-1, :, :-1]
    return gaps.transpose(1, 2, 0).reshape(num_states, -1)[:, :num_steps]
