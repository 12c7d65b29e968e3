"""Brute-force reference implementations for checking the library's results."""

from __future__ import annotations

import numpy as np


def area_under_roc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((margins > 0).mean() + (margins == 0).mean() / 2)


def best_k_means_cost(vectors: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the lowest sum of squared distances across converged runs with k-means++ initialization."""
    costs = []
    for seed in range(n_runs):
        rng = np.random.default_rng(seed)
        centroids = vectors[[rng.integers(len(vectors))]]
        while len(centroids) < k:
            weights = _squared_distances(vectors, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    vectors[rng.choice(len(vectors), p=weights / weights.sum())],
                ]
            )
        prev_assignments, assignments = None, _squared_distances(
            vectors, centroids
        ).argmin(axis=1)
        while not np.array_equal(prev_assignments, assignments):
            centroids = np.array(
                [
                    vectors[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )
            prev_assignments, assignments = assignments, _squared_distances(
                vectors, centroids
            ).argmin(axis=1)
        costs.append(_squared_distances(vectors, centroids).min(axis=1).sum())
    return float(min(costs))


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
