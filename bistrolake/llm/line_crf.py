"""A linear-chain conditional random field (CRF) that labels lines as boilerplate (0) or content (1)."""

from typing import NamedTuple

import numpy as np

from bistrolake.llm.batches import concat_ranges
from bistrolake.llm.fitting import minimise


class LineModel(NamedTuple):
    """A binary CRF for labelling lines.

    ``weights`` score content against boilerplate from a line's features, and ``transitions[a, b]`` scores the
    transition from label a to b. Methods take the concatenated feature rows of multiple texts, with ``lengths`` giving
    the number of lines in each text.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the content lines in each text's most likely label sequence. Ties resolve to content."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        start_flags = (concat_ranges(lengths) == 0).tolist()
        # With two labels, only track the score difference between the best paths ending in content and in boilerplate.
        margins, margin = [], 0.0
        for emission, is_start in zip((features @ self.weights).tolist(), start_flags):
            margin = (
                emission
                if is_start
                else emission + max(t01, margin + t11) - max(t00, margin + t10)
            )
            margins.append(margin)
        labels, transition_delta = [], 0.0
        for margin, is_start in zip(reversed(margins), reversed(start_flags)):
            labels.append(margin + transition_delta >= 0)
            transition_delta = (
                0.0 if is_start else t11 - t01 if labels[-1] else t10 - t00
            )
        return np.array(labels[::-1], bool)

    def log_loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood of ``labels`` and its gradient using the forward-backward algorithm.

        The gradient is with respect to the weights, followed by the flattened transitions.
        """
        position = concat_ranges(lengths)
        last_lines = np.cumsum(lengths)[lengths > 0] - 1
        steps = np.split(
            np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
        )[1:]
        scores = np.outer(features @ self.weights, [0, 1])
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for lines in steps:
            forward[lines] += np.logaddexp.reduce(
                forward[lines - 1, :, None] + self.transitions, axis=1
            )
        for lines in reversed(steps):
            backward[lines - 1] = np.logaddexp.reduce(
                self.transitions + (scores[lines] + backward[lines])[:, None], 2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        to_idx = np.flatnonzero(position)
        suffix = scores[to_idx] + backward[to_idx] - log_z[to_idx, None]
        expected_counts = (
            np.exp(forward[to_idx - 1, :, None] + self.transitions + suffix[:, None])
            .sum(axis=0)
            .ravel()
        )
        observed_counts = np.bincount(
            2 * labels[to_idx - 1] + labels[to_idx], minlength=4
        )
        content_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        loss = (
            log_z[last_lines].sum()
            - scores[:, 1] @ labels
            - self.transitions.ravel() @ observed_counts
        )
        return loss, np.concatenate(
            [(content_probs - labels) @ features, expected_counts - observed_counts]
        )

    def fitted(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "LineModel":
        """Return the maximum a posteriori model for the labelled lines, with a Gaussian prior centred on this model."""
        prior = np.concatenate([self.weights, self.transitions.ravel()])

        def unpack_model(params: np.ndarray) -> LineModel:
            return LineModel(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack_model(params).log_loss(
                features, lengths, labels.astype(np.int64)
            )
            return loss + penalty / 2 * np.sum(
                (params - prior) ** 2
            ), gradient + penalty * (params - prior)

        return unpack_model(minimise(objective, prior)) if len(labels) else self
