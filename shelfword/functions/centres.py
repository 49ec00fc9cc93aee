"""K-means centroid initialization from a few hundred weighted points."""

import numpy as np

# Number of initializations, candidates sampled per centroid, and Lloyd iterations per run.
ATTEMPTS, TRIES, MOVES = 4, 8, 15


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return up to ``k`` centroids from the lowest-cost of several weighted greedy k-means++ runs.

    Centroids are represented as convex combinations of the points, so all distances can be derived
    from one small Gram matrix.
    """
    points, weights = points[weights > 0], weights[weights > 0]
    if len(points) <= k:
        return points
    gram = points @ points.T
    rng = np.random.default_rng(seed % 2**64)
    initializations = (_init_centroids(gram, weights, k, rng) for _ in range(ATTEMPTS))
    runs = [_refine_centroids(gram, weights, init) for init in initializations]
    return min(runs, key=lambda run: run[0])[1] @ points


def _init_centroids(
    gram: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    squared_norms = gram.diagonal()
    squared_distances = np.maximum(squared_norms + squared_norms[:, None] - 2 * gram, 0)
    centroid_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    costs = weights * squared_distances[centroid_indices[0]]
    while len(centroid_indices) < k and costs.any():
        candidates = rng.choice(len(weights), TRIES, p=costs / costs.sum())
        candidate_costs = np.minimum(costs, weights * squared_distances[candidates])
        best = candidate_costs.sum(axis=1).argmin()
        centroid_indices.append(candidates[best])
        costs = candidate_costs[best]
    return np.eye(len(weights))[centroid_indices]


def _refine_centroids(
    gram: np.ndarray, weights: np.ndarray, coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(MOVES):
        dot_products = coefficients @ gram
        partial_distances = (dot_products * coefficients).sum(
            axis=1, keepdims=True
        ) - 2 * dot_products
        membership = (
            partial_distances.argmin(axis=0) == np.arange(len(coefficients))[:, None]
        ) * weights
        non_empty = membership.any(axis=1)
        coefficients[non_empty] = membership[non_empty] / membership[non_empty].sum(
            axis=1, keepdims=True
        )
    return weights @ (partial_distances.min(axis=0) + gram.diagonal()), coefficients
