"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

A labelling's score sums the unary scores of the steps labelled 1, plus ``coupling`` per pair of equal adjacent labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_RIDGE = 1e-4
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class ChainCrf:
    """A CRF whose ``weights`` map a step's features to its unary score; ``coupling`` scores equal adjacent labels.

    All methods take one row of ``features`` per step, where sequence ``i`` begins at row ``offsets[i]``.
    """

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> ChainCrf:
        """Maximise the conditional likelihood of the binary ``labels``, with a small ridge (L2) penalty."""
        num_steps = max(len(labels), 1)
        is_last = np.isin(np.arange(len(labels)) + 1, offsets)
        left_indices = np.flatnonzero(~is_last)
        observed = np.append(
            labels @ features, np.sum(labels[left_indices] == labels[left_indices + 1])
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            unary_scores = features @ parameters[:-1]
            coupling = parameters[-1]
            forward, backward = _forward_backward(unary_scores, coupling, offsets)
            left_logits = forward[left_indices]
            right_logits = backward[left_indices + 1]
            same_label_probs = _logistic(
                coupling
                + np.logaddexp(0, left_logits + right_logits)
                - np.logaddexp(left_logits, right_logits)
            )
            expected = np.append(
                _logistic(forward + backward - unary_scores) @ features,
                same_label_probs.sum(),
            )
            log_partition = np.logaddexp(forward, np.where(is_last, 0, coupling)).sum()
            loss = (
                log_partition - observed @ parameters
            ) / num_steps + _RIDGE / 2 * parameters @ parameters
            return loss, (expected - observed) / num_steps + _RIDGE * parameters

        optimum = _minimise(loss_and_gradient, np.zeros(len(observed)))
        return cls(optimum[:-1], float(optimum[-1]))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each step."""
        unary_scores = (features * self.weights).sum(axis=1)
        forward, backward = _forward_backward(unary_scores, self.coupling, offsets)
        return _logistic(forward + backward - unary_scores)


def _forward_backward(
    unary_scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of each step's label given the prefix ending at it, and given the suffix starting at it."""

    def compute_message(logits: np.ndarray) -> np.ndarray:
        return np.logaddexp(logits + coupling, 0) - np.logaddexp(logits, coupling)

    forward = unary_scores.copy()
    backward = unary_scores.copy()
    starts, ends = offsets[:-1], offsets[1:]
    for step in range(1, np.diff(offsets).max(initial=0)):
        is_active = ends - starts > step
        starts, ends = starts[is_active], ends[is_active]
        forward[starts + step] += compute_message(forward[starts + step - 1])
        backward[ends - step - 1] += compute_message(backward[ends - step])
    return forward, backward


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run BFGS to convergence on a strictly convex ``objective`` that returns its value and gradient."""
    identity = np.eye(len(point))
    inverse_hessian = identity * 10
    value, gradient = objective(point)
    while -gradient @ (step := -inverse_hessian @ gradient) > _TOLERANCE:
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
    return point
