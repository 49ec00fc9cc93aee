"""Solve the bin packing configuration LP by column generation (Gilmore and Gomory).

A configuration is the number of items of each size in one bin. The linear programme minimises the
(fractional) number of bins whose configurations cover the demand for every size. The problem size
depends only on the number of distinct sizes and the capacity, not on the number of items.
"""

import numpy as np

TOLERANCE = 1e-9
# The solver stops once the relative optimality gap is provably within GAP, or after MAX_PASSES
# pricing passes. Every intermediate solution covers the demand.
GAP, MAX_PASSES = 1e-4, 200


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return ``(configuration, bin count)`` pairs; a configuration is an item count per size."""
    if not len(sizes):
        return []
    # Perturb the demands slightly, since ties cause degenerate pivots that stall the simplex method.
    rhs = demands / demands.max() + np.random.default_rng(0).uniform(
        0, 1e-7, len(sizes)
    )
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    for _ in range(MAX_PASSES):
        duals = basis_inv.sum(axis=0)
        candidates = _price_configurations(sizes, duals, capacity)
        if (candidates @ duals).max() <= 1 + GAP:
            break
        _pivot_basis(basis, basis_inv, rhs, candidates)
    return [
        (row, n_bins)
        for row, n_bins in zip(basis, (basis_inv @ demands).tolist())
        if n_bins > 1e-6
    ]


def _price_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using one knapsack DP table."""
    values = np.zeros(capacity + 1)
    configs = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes.min(), capacity - sizes.min() + 1):
        candidate_values = np.where(
            sizes <= subcapacity, duals + values[subcapacity - sizes], 0
        )
        if candidate_values[best := candidate_values.argmax()] > 0:
            values[subcapacity], configs[subcapacity] = (
                candidate_values[best],
                configs[subcapacity - sizes[best]],
            )
            configs[subcapacity, best] += 1
    return configs[capacity - sizes] + np.eye(len(sizes))


def _pivot_basis(
    basis: np.ndarray, basis_inv: np.ndarray, rhs: np.ndarray, candidates: np.ndarray
) -> None:
    """Pivot candidates that reduce the bin count into ``basis``, in place (revised simplex)."""
    duals = basis_inv.sum(axis=0)
    bin_counts = np.maximum(basis_inv @ rhs, 0)
    for entering in candidates[np.argsort(-(candidates @ duals), kind="stable")]:
        if (gain := entering @ duals - 1) <= GAP / 10:
            continue
        nonzero = np.flatnonzero(entering)
        direction = basis_inv[:, nonzero] @ entering[nonzero]
        eligible_rows = np.flatnonzero(direction > 1e-6)
        leaving = eligible_rows[
            (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = bin_counts[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > TOLERANCE)
        basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        duals -= gain * pivot_row
        basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step,
        )
