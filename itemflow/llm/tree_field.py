"""A tree-structured conditional random field labelling nodes as content (1) or not (0), by exact sum-product inference.

A node's log-potential is linear in its features. Each parent-child edge has a 2 x 2 potential table, selected by the
child's kind. Messages are log-odds, and message passing is vectorised over all nodes at one depth across many trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from itemflow.llm.learning import minimize_with_adam, sigmoid

_TRAINING_STEPS = 400
_RIDGE = 1e-3


class Forest(NamedTuple):
    """A batch of trees: per-node ``parent``, ``kind`` and ``features``, plus node indices by depth, roots first."""

    parent: np.ndarray
    kind: np.ndarray
    features: np.ndarray
    levels: Sequence[np.ndarray]


@dataclass(frozen=True, eq=False)
class TreeField:
    """Tree CRF log-potentials: one weight per feature, and ``edge_weights[child kind, parent state, child state]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        feature_count: int,
        kind_count: int,
    ) -> "TreeField":
        """Maximise the likelihood of the given states, one batch per step. Without batches all weights are zero."""
        weight_count = feature_count + 4 * kind_count
        batch_iter = cycle(batches)

        def build_model(weights: np.ndarray) -> TreeField:
            return cls(
                weights[:feature_count],
                weights[feature_count:].reshape(kind_count, 2, 2),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            forest, states = next(batch_iter)
            return (
                build_model(weights)._expected_less_observed(forest, states)
                / len(forest.levels[0])
                + _RIDGE * weights
            )

        return build_model(
            minimize_with_adam(
                compute_gradient,
                weight_count,
                _TRAINING_STEPS if batches else 0,
                rate=0.2,
            )
        )

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of being content, given the features of its whole tree."""
        return self._sum_product(forest)[0]

    def _sum_product(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and each node's content probability conditioned on each parent state."""
        roots, *child_levels = forest.levels
        upward = (
            forest.features @ self.node_weights.astype(forest.features.dtype)
        ).astype(float)
        conditionals = np.zeros((len(upward), 2))
        for nodes in reversed(child_levels):
            potentials = self.edge_weights[forest.kind[nodes]]
            non_content_score = potentials[:, :, 0]
            content_score = potentials[:, :, 1] + upward[nodes, None]
            message = np.logaddexp(non_content_score, content_score)
            conditionals[nodes] = np.exp(content_score - message)
            np.add.at(upward, forest.parent[nodes], message[:, 1] - message[:, 0])
        marginals = np.zeros(len(upward))
        marginals[roots] = sigmoid(upward[roots])
        for nodes in child_levels:
            # The downward message is the parent's belief excluding this child's upward message.
            p_parent = marginals[forest.parent[nodes]]
            marginals[nodes] = (1 - p_parent) * conditionals[
                nodes, 0
            ] + p_parent * conditionals[nodes, 1]
        return marginals, conditionals

    def _expected_less_observed(self, forest: Forest, states: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood."""
        marginals, conditionals = self._sum_product(forest)
        p_parent = marginals[forest.parent]
        pairwise = np.column_stack([1 - p_parent, p_parent])[:, :, None] * np.stack(
            [1 - conditionals, conditionals], axis=2
        )
        pairwise[np.arange(len(states)), states[forest.parent], states] -= 1
        pairwise[forest.levels[0]] = 0
        edge_grads = [
            np.bincount(forest.kind, cell, len(self.edge_weights))
            for cell in pairwise.reshape(-1, 4).T
        ]
        residuals = (marginals - states).astype(forest.features.dtype)
        return np.concatenate(
            [residuals @ forest.features, np.column_stack(edge_grads).ravel()]
        )
