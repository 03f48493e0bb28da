"""A linear-chain conditional random field (CRF) with the states good and bad, trained on chain-level labels.

With two states, a potential or a message is a scalar: the log-odds of good. A line's unary potential is linear in
the features of the current, previous and next lines. The transition matrix reduces to a single weight, the cost of
switching state between neighbours. A weight vector holds the three groups of feature weights, a bias and that cost.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wavetally.llm.texts import offsets_to_segment_ids

# Prior means, where the weights stay without labels: lines tend to be good and to share their neighbours' state.
_PRIOR_BIAS = 2.0
_PRIOR_SWITCH_COST = 1.0

# Precisions of the Gaussian prior. A line's own features are regularised less than its neighbours' or the switch cost.
_CURRENT_LINE_PRECISION = 0.05
_NEIGHBOUR_PRECISION = 0.5
_SWITCH_PRECISION = 2.0

# Assumed fraction of incorrect labels, which limits the influence of any single label on the weights.
_LABEL_NOISE = 0.005

_LOSS_TOLERANCE = 1e-4
_MIN_STEP_SIZE = 1e-6


def _compute_message(belief: np.ndarray, coupling: float) -> np.ndarray:
    """Compute the message from a line with this belief to its neighbour, marginalising out the sender's state."""
    return 2 * np.arctanh(coupling * np.tanh(belief / 2))


class InferenceResult(NamedTuple):
    """The result of forward-backward inference."""

    coupling: float  # correlation between neighbours implied by the transitions alone
    forward: np.ndarray  # each line's log-odds, given that line and the preceding ones
    backward: np.ndarray  # each line's log-odds, given that line and the following ones
    marginals: np.ndarray  # each line's probability of being good
    scores: (
        np.ndarray
    )  # each chain's length-weighted mean marginal; 0 for an empty chain


class ChainBatch:
    """A batch of concatenated chains of lines. Message passing is vectorised across the chains."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray, offsets: np.ndarray):
        self.features = features
        self.count = len(offsets) - 1
        self.owners = offsets_to_segment_ids(offsets)
        self.shares = lengths / self._totals(lengths)[self.owners]
        lines = np.arange(len(features))
        first_lines = offsets[self.owners]
        last_lines = offsets[self.owners + 1] - 1
        self.neighbourhood = (
            lines,
            np.maximum(lines - 1, first_lines),
            np.minimum(lines + 1, last_lines),
        )
        # Group lines by position: the second lines of all chains, then the third lines, and so on.
        positions = lines - first_lines
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def _totals(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, line_values, self.count)

    def infer(self, weights: np.ndarray) -> InferenceResult:
        """Run forward-backward inference."""
        groups = zip(weights[:-2].reshape(3, -1), self.neighbourhood, strict=True)
        potentials = weights[-2] + sum(
            np.einsum("lf,f->l", self.features, group)[lines] for group, lines in groups
        )
        coupling = np.clip(np.tanh(weights[-1] / 2), -1 + 1e-12, 1 - 1e-12)
        forward = potentials.copy()
        backward = potentials.copy()
        for lines in self.steps:
            forward[lines] += _compute_message(forward[lines - 1], coupling)
        for lines in reversed(self.steps):
            backward[lines - 1] += _compute_message(backward[lines], coupling)
        marginals = (1 + np.tanh((forward + backward - potentials) / 2)) / 2
        return InferenceResult(
            coupling,
            forward,
            backward,
            marginals,
            np.minimum(self._totals(self.shares * marginals), 1.0),
        )

    def score_gradients(self, inference: InferenceResult) -> np.ndarray:
        """Compute the Jacobian of the chain scores with respect to the weights by backpropagation."""
        coupling = inference.coupling
        marginals = inference.marginals
        direct_grad = self.shares * marginals * (1 - marginals)
        tanh_beliefs = np.tanh(np.stack([inference.forward, inference.backward]) / 2)
        denom = 1 - (coupling * tanh_beliefs) ** 2
        belief_grad = coupling * (1 - tanh_beliefs**2) / denom
        cost_grad = tanh_beliefs * (1 - coupling**2) / denom

        # Gradient of the score with respect to each line's outgoing forward and backward messages.
        message_grad = np.zeros_like(tanh_beliefs)
        forward_grad, backward_grad = message_grad
        for lines in reversed(self.steps):
            forward_grad[lines - 1] = (
                direct_grad[lines] + forward_grad[lines] * belief_grad[0, lines]
            )
        for lines in self.steps:
            backward_grad[lines] = (
                direct_grad[lines - 1]
                + backward_grad[lines - 1] * belief_grad[1, lines - 1]
            )
        potential_grad = direct_grad + (message_grad * belief_grad).sum(axis=0)

        columns = []
        for lines in self.neighbourhood:
            line_grad = np.bincount(lines, potential_grad, len(lines))
            columns += [
                self._totals(line_grad * feature) for feature in self.features.T
            ]
        return np.column_stack(
            [
                *columns,
                self._totals(potential_grad),
                self._totals((message_grad * cost_grad).sum(axis=0)),
            ]
        )


def fit_weights(chains: ChainBatch, labels: np.ndarray) -> np.ndarray:
    """Fit maximum a posteriori weights, treating a chain's score as the probability that its label is 1.

    Line states are latent. Fisher scoring runs until the loss converges.
    """
    num_features = chains.features.shape[1]
    prior = np.concatenate(
        [np.zeros(3 * num_features), [_PRIOR_BIAS, _PRIOR_SWITCH_COST]]
    )
    precisions = np.repeat(
        [
            _CURRENT_LINE_PRECISION,
            _NEIGHBOUR_PRECISION,
            _CURRENT_LINE_PRECISION,
            _SWITCH_PRECISION,
        ],
        [num_features, 2 * num_features, 1, 1],
    )

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, InferenceResult]:
        inference = chains.infer(weights)
        probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * inference.scores
        neg_log_likelihood = -np.log(np.where(labels == 1, probs, 1 - probs)).sum()
        return (
            neg_log_likelihood + precisions @ (weights - prior) ** 2 / 2,
            probs,
            inference,
        )

    weights = prior
    loss, probs, inference = evaluate(weights)
    while True:
        jacobian = (1 - 2 * _LABEL_NOISE) * chains.score_gradients(inference)
        weighted_jacobian = jacobian.T / (probs * (1 - probs))
        gradient = weighted_jacobian @ (probs - labels) + precisions * (weights - prior)
        step = np.linalg.solve(
            weighted_jacobian @ jacobian + np.diag(precisions), gradient
        )
        while (trial := evaluate(weights - step))[0] > loss and np.abs(
            step
        ).max() > _MIN_STEP_SIZE:
            step /= 2
        if not loss - trial[0] > _LOSS_TOLERANCE * loss:
            return weights
        weights, (loss, probs, inference) = weights - step, trial
