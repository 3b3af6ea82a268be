"""Symmetric eigendecomposition, computed in single precision and refined to double precision.

The method follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition" (2018), and its second part on clustered eigenvalues (2019). Each iteration uses
only matrix products and roughly doubles the number of correct digits.
"""

from collections.abc import Iterator

import numpy as np

from footfall.llm.tasks import runs

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Eigenvalues closer than this multiple of the current error form a cluster.
_CLUSTER_WIDTH = 100
_MAX_STEPS = 50


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary but
    deterministic orthonormal basis of their eigenspace.
    """
    if matrix.size == 0:
        return np.zeros(0), matrix
    vectors = _solve_eigenvectors(matrix)
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order], (vectors * signs)[:, order]


def _solve_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute eigenvectors, centering the spectrum first so that no cluster spans all of it."""
    identity = np.eye(len(matrix))
    matrix = matrix - matrix.diagonal().mean() * identity
    if not matrix.any():
        return identity
    matrix = matrix / abs(matrix).max()
    _, initial_vectors = np.linalg.eigh(matrix.astype(np.float32))
    return _refine_eigenvectors(matrix, initial_vectors.astype(np.float64))


def _refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Refine the eigenvectors until round-off prevents the error from halving.

    The correction divides by the gap between two eigenvalues. Within a cluster it therefore only
    restores orthogonality, and the cluster is then solved recursively as a smaller subproblem.
    """
    identity, prev_error = np.eye(len(matrix)), np.inf
    for _ in range(_MAX_STEPS):
        ortho_error = identity - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        projected = (projected + projected.T) / 2
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        scale = abs(values).max()
        error = 2 * (
            np.linalg.norm(projected - np.diag(values))
            + scale * np.linalg.norm(ortho_error)
        )
        if (
            error <= _MACHINE_EPSILON * scale
            or _MACHINE_EPSILON**0.75 * scale > error > prev_error / 2
        ):
            return vectors
        prev_error = error

        # A gap below the square root of the rounding error would also amplify the squared error.
        clusters = list(
            _clusters(
                values, _CLUSTER_WIDTH * max(error, _MACHINE_EPSILON**0.5 * scale)
            )
        )
        is_separated = ~identity.astype(bool)
        for members in clusters:
            is_separated[np.ix_(members, members)] = False
        gaps = values - values[:, None]
        correction = np.divide(
            projected + values * ortho_error,
            gaps,
            out=ortho_error / 2,
            where=is_separated,
        )
        vectors = vectors + vectors @ correction
        for members in clusters:
            basis = vectors[:, members]
            shifted = matrix - values[members].mean() * identity
            subproblem = basis.T @ shifted @ basis
            vectors[:, members] = basis @ _solve_eigenvectors(
                (subproblem + subproblem.T) / 2
            )
    raise ArithmeticError(f"The eigenvectors still have an error of {error:.2g}.")


def _clusters(values: np.ndarray, min_gap: float) -> Iterator[np.ndarray]:
    """Yield the indices of each cluster of close values, always splitting at the largest gap."""
    order = np.argsort(values)
    gaps = np.diff(values[order], prepend=values.min())
    is_boundary = gaps > min_gap
    is_boundary[1 + gaps[1:].argmax()] = True
    return (
        order[run] for run in runs(np.cumsum(is_boundary)) if run.stop - run.start > 1
    )
