"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spinney.llm.batches import ranges

TRAINING_STEPS = 40
LEARNING_RATE = 0.5
# L2 regularization strength, relative to the total log-likelihood of all sequences.
SHRINKAGE = 0.05


class TimeMajorBatch:
    """Time-major token layout: the first token of every sequence, then the second, and so on.

    Sequences are sorted by descending length, so those that continue are always a prefix of each time
    step. ``order`` maps each time-major position to the original token index.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = (np.cumsum(lengths) - lengths)[longest_first]
        self.order = starts[ranges(0, batch_sizes)] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self._bounds = np.cumsum([0, *batch_sizes]).tolist()

    def links(self) -> Iterator[tuple[slice, slice]]:
        """For each time step, yield slices of the tokens that have a successor and of those successors."""
        for prev_start, start, stop in zip(
            self._bounds, self._bounds[1:], self._bounds[2:]
        ):
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


@dataclass(frozen=True)
class Chain:
    """A linear-chain CRF with (feature, label) emission ``weights`` and (label, label) ``transitions``.

    Tokens are passed as a (template, token) matrix of feature indices, along with the sequence ``lengths``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, shape: tuple
    ) -> "Chain":
        """Maximize the L2-regularized conditional likelihood with RMSProp. ``shape`` is the weight shape."""
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        batch = TimeMajorBatch(lengths)
        squared_grads = [1.0, 1.0]
        features = features[:, batch.order]
        labels = labels[batch.order]
        for _ in range(TRAINING_STEPS):
            grads = model.gradient(features, batch, labels)
            for i, parameters in enumerate((model.weights, model.transitions)):
                grad = grads[i] - 2 * SHRINKAGE * parameters
                squared_grads[i] = 0.9 * squared_grads[i] + np.square(grad)
                parameters += LEARNING_RATE * grad / np.sqrt(squared_grads[i] + 1)
        return model

    def gradient(
        self, features: np.ndarray, batch: TimeMajorBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the log-likelihood gradients for the weights and transitions, given time-major tokens.

        Each gradient is the observed counts minus the expected counts from forward-backward.
        """
        scores = self._scores(features).astype(float)
        exp_transitions = np.exp(self.transitions, dtype=float)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        transition_grad = np.zeros_like(exp_transitions)
        step_pairs = list(batch.links())
        for prev, curr in step_pairs:
            forward[curr] = _normalize_rows(
                forward[prev] @ exp_transitions * emissions[curr]
            )
        for prev, curr in reversed(step_pairs):
            weighted_backward = emissions[curr] * backward[curr]
            message = weighted_backward @ exp_transitions.T
            normalizer = (forward[prev] * message).sum(axis=1, keepdims=True)
            transition_grad -= (
                (forward[prev] / normalizer).T @ weighted_backward * exp_transitions
            )
            np.add.at(transition_grad, (labels[prev], labels[curr]), 1)
            backward[prev] = _normalize_rows(message)
        residuals = (
            labels[:, None] == np.arange(len(exp_transitions))
        ) - _normalize_rows(forward * backward)
        label_residuals = np.tile(residuals.T, len(features))
        weight_grads = [
            np.bincount(features.ravel(), residual, len(self.weights))
            for residual in label_residuals
        ]
        return np.column_stack(weight_grads), transition_grad

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties go to the lower label."""
        batch = TimeMajorBatch(lengths)
        step_pairs = list(batch.links())
        path_scores = np.ascontiguousarray(
            self._scores(features.take(batch.order, axis=1)).T
        )
        for prev, curr in step_pairs:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        for prev, curr in reversed(step_pairs):
            path_scores[:, prev] += self.transitions.take(
                path_scores[:, curr].argmax(axis=0), axis=1
            )
        labels = np.empty(len(batch.order), np.int64)
        labels[batch.order] = path_scores.argmax(axis=0)
        return labels

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
