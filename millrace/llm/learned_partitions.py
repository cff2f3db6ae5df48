"""Learned space partitioning (Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020):
split a sample's k-NN graph into balanced partitions, then train a classifier to predict the partition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBORS = 10
_SMOOTHING_STEPS = 40
_REFINEMENTS = 30
_IMBALANCE = 0.1

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.004

# Clipping threshold for normalized inputs, so that a single outlier cannot dominate the gradients.
_MAX_INPUT = 20


@dataclass(frozen=True)
class Router:
    """A single-hidden-layer classifier that predicts which partitions contain a vector's neighbors."""

    center: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    def activations(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized inputs and hidden activations, each with a bias column, and the partition logits."""
        inputs = _add_bias_column(
            ((vectors - self.center) / self.scale).clip(-_MAX_INPUT, _MAX_INPUT)
        )
        hidden_out = _add_bias_column(np.maximum(inputs @ self.hidden, 0))
        return inputs, hidden_out, hidden_out @ self.output

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, ordered by descending probability."""
        return np.argsort(-self.activations(vectors)[2], axis=1, kind="stable")


def fit_router(sample: np.ndarray, halvings: int) -> Router:
    """Fit a router with ``2 ** halvings`` partitions, using soft labels averaged over each point and its neighbors."""
    rng = np.random.default_rng(0)
    num_parts = 1 << halvings
    center = np.median(sample, axis=0)
    scale = float(np.median(np.abs(sample - center).mean(axis=1))) or 1.0
    hidden_weights = rng.normal(
        0, sample.shape[1] ** -0.5, (sample.shape[1] + 1, _HIDDEN_UNITS)
    )
    router = Router(
        center, scale, hidden_weights, np.zeros((_HIDDEN_UNITS + 1, num_parts))
    )
    neighbors = build_knn_graph(router.activations(sample)[0])
    labels = partition_graph(neighbors, halvings, rng)
    targets = (
        sum(np.eye(num_parts)[labels[column]] for column in neighbors.T)
        / neighbors.shape[1]
    )
    _train(router, sample, targets, rng)
    return router


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbors, including the point itself."""
    points, k = points.astype(np.float32), min(_GRAPH_NEIGHBORS, len(points) - 1)
    sq_norms = (points**2).sum(axis=1)
    neighbors = np.empty((len(points), k + 1), np.int64)
    for start in range(0, len(points), _BATCH_SIZE):
        batch_slice = slice(start, start + _BATCH_SIZE)
        neighbors[batch_slice] = np.argpartition(
            sq_norms - 2 * points[batch_slice] @ points.T, k, axis=1
        )[:, : k + 1]
    return neighbors


def partition_graph(
    neighbors: np.ndarray, halvings: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, keeping partition sizes balanced and the edge cut small.

    Spectral bisection produces equal-sized partitions. Refinement then moves nodes to the partition they share the
    most edges with, highest gain first, as long as every partition stays within 10% of the mean size.
    """
    num_nodes = len(neighbors)
    num_parts = 1 << halvings
    edges = np.array(
        [np.repeat(np.arange(num_nodes), neighbors.shape[1]), neighbors.ravel()]
    )
    edges = np.hstack([edges, edges[::-1]])
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(halvings):
        fiedler = _approximate_fiedler_vectors(
            edges[:, labels[edges[0]] == labels[edges[1]]], labels, rng
        )
        labels = 2 * labels + (
            2 * _rank_within_groups(labels, fiedler) >= np.bincount(labels)[labels]
        )
    src, dst = edges[:, edges[0] != edges[1]]
    for _ in range(_REFINEMENTS):
        edge_counts = np.bincount(
            src * num_parts + labels[dst], minlength=num_nodes * num_parts
        ).reshape(num_nodes, num_parts)
        gain = edge_counts.max(axis=1) - edge_counts[np.arange(num_nodes), labels]
        # Consider only a random half of the nodes per iteration, otherwise adjacent nodes would keep swapping.
        candidates = np.flatnonzero((gain > 0) & (rng.random(num_nodes) < 0.5))
        old = labels[candidates]
        new = edge_counts[candidates].argmax(axis=1)
        excess = np.bincount(labels, minlength=num_parts) - num_nodes / num_parts
        can_enter = (
            excess[new] + _rank_within_groups(new, -gain[candidates]) + 1
            <= _IMBALANCE * num_nodes / num_parts
        )
        can_leave = (
            _rank_within_groups(old, -gain[candidates]) + 1 - excess[old]
            <= _IMBALANCE * num_nodes / num_parts
        )
        labels[candidates] = np.where(can_enter & can_leave, new, old)
    return labels


def _approximate_fiedler_vectors(
    edges: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the Fiedler vectors of all partitions at once using power iteration."""
    fiedler = rng.normal(size=len(labels))
    degrees = np.bincount(edges[0], minlength=len(labels))
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (fiedler + np.bincount(edges[0], fiedler[edges[1]], len(labels))) / (
            degrees + 1
        )
        fiedler -= np.bincount(labels, fiedler)[labels] / np.bincount(labels)[labels]
    return fiedler


def _rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort([values, groups])
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def _train(
    router: Router, sample: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize cross-entropy with Adam, updating the weights in place. The learning rate decays to zero."""
    layers = router.hidden, router.output
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(sample), size=min(_BATCH_SIZE, len(sample)))
        inputs, hidden_out, logits = router.activations(sample[batch_idx])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch_idx]
        gradients = (
            inputs.T @ (error @ router.output.T * (hidden_out > 0))[:, :-1],
            hidden_out.T @ error,
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])
