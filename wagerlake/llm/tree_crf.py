"""A conditional random field on trees, with exact inference by sum-product message passing.

Each non-root node has a table of log potentials indexed by (parent state, node state), computed
as the sum of one learned table per feature. All trees in a batch are processed together, level by
level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wagerlake.llm.training import minimise


class Forest:
    """A batch of trees stored consecutively, with nodes indexed in document order."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        """Group nodes by depth. A root has depth 0 and is its own parent."""
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )
        self.tree = np.cumsum(depths == 0) - 1

    def __len__(self) -> int:
        return len(self.parents)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        subtree_sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(subtree_sums, self.parents[level], subtree_sums[level])
        return subtree_sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        path_max = values.copy()
        for level in self.levels:
            path_max[level] = np.maximum(path_max[level], path_max[self.parents[level]])
        return path_max


def edge_marginals(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Compute the joint parent-child state probabilities for each edge, with roots in state 0.

    The upward pass sends each parent the log score of the child's subtree for every parent state.
    The downward pass multiplies the child's conditional by the parent's marginal to get the joint.
    """
    messages = np.zeros(log_potentials.shape[:2])
    marginals = np.zeros(log_potentials.shape)
    for level in reversed(forest.levels):
        scores = log_potentials[level] + messages[level, None, :]
        max_scores = scores.max(axis=2, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        normaliser = exp_scores.sum(axis=2, keepdims=True)
        marginals[level] = exp_scores / normaliser
        np.add.at(
            messages, forest.parents[level], (max_scores + np.log(normaliser))[:, :, 0]
        )
    marginals[forest.roots, 0, 0] = 1
    for level in forest.levels:
        marginals[level] *= marginals[forest.parents[level]].sum(axis=1)[:, :, None]
    return marginals


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one table of log potentials per hashed feature."""

    weights: np.ndarray

    def edge_marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Compute edge marginals. ``features`` holds a hash slot per (feature type, node)."""
        return edge_marginals(forest, sum(self.weights[slots] for slots in features))

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray, np.ndarray]],
        num_slots: int,
        num_states: int,
        steps: int,
        ridge: float = 0.01,
    ) -> "TreeModel":
        """Fit by regularised maximum likelihood on batches of (forest, features, labels)."""
        model = cls(np.zeros((num_slots, num_states, num_states), np.float32))

        def compute_gradients(step: int) -> list[np.ndarray]:
            forest, features, labels = batches[step % len(batches)]
            residuals = model.edge_marginals(forest, features)
            residuals[np.arange(len(forest)), labels[forest.parents], labels] -= 1
            state_pair_grads = [
                np.bincount(
                    features.ravel(), np.tile(pair_residuals, len(features)), num_slots
                )
                for pair_residuals in residuals.reshape(len(forest), -1).T
            ]
            gradient = np.stack(state_pair_grads, axis=1).reshape(model.weights.shape)
            return [gradient / len(forest.roots) + ridge * model.weights]

        minimise([model.weights], compute_gradients, steps, rate=0.1)
        return model
