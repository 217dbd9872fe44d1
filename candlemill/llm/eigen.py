"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Each requested eigenpair then only needs passes over
the diagonal and off-diagonal.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors are reorthogonalised.
_CLUSTER_GAP = 1e-3
_INVERSE_STEPS = 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` leading eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale or not count:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off_diagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = bisect_eigenvalues(diagonal, off_diagonal, count)
    eigenvectors = inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing_rows = eigenvectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    return eigenvalues * scale, eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(count)]
    )


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce ``matrix`` to a similar tridiagonal one and return its diagonal, off-diagonal and Householder vectors."""
    work = matrix.astype(float)
    off_diagonal = np.zeros(len(matrix) - 1)
    reflectors = []
    for column in range(len(off_diagonal)):
        reflector = work[column + 1 :, column].copy()
        submatrix = work[column + 1 :, column + 1 :]
        if not reflector.any():
            continue
        scale = np.abs(reflector).max()
        reflector /= scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        off_diagonal[column] = -signed_norm * scale
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= np.column_stack([reflector, update]) @ np.vstack(
            [2 * update, 2 * reflector]
        )
        reflectors.append(reflector)
    return work.diagonal().copy(), off_diagonal, reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots in its Sturm sequence."""
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    min_pivot = np.finfo(float).tiny * np.square(off_diagonal).max(initial=1)
    for diagonal_entry, off_diagonal_squared in zip(
        diagonal, np.append(0, np.square(off_diagonal))
    ):
        pivots = diagonal_entry - shifts - off_diagonal_squared / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` largest eigenvalues in descending order, using vectorised bisection to machine precision."""
    norm = _gershgorin_bound(diagonal, off_diagonal)
    low = np.full(count, -2 * norm)
    high = np.full(count, 2 * norm)
    ascending_ranks = len(diagonal) - 1 - np.arange(count)
    while (
        high - low > _EPSILON * (np.abs(low) + np.abs(high) + _EPSILON * norm)
    ).any():
        midpoint = (low + high) / 2
        in_lower_half = (
            count_eigenvalues_below(diagonal, off_diagonal, midpoint) > ascending_ranks
        )
        low = np.where(in_lower_half, low, midpoint)
        high = np.where(in_lower_half, midpoint, high)
    return (low + high) / 2


def inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Compute orthonormal eigenvectors for ``eigenvalues``, which must be in descending order and may repeat."""
    norm = _gershgorin_bound(diagonal, off_diagonal)
    eigenvectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(diagonal))
    )
    cluster_start, shift = 0, np.inf
    for i, (eigenvalue, vector) in enumerate(zip(eigenvalues, eigenvectors)):
        if shift - eigenvalue > _CLUSTER_GAP * norm:
            cluster_start = i
        # Reusing a shift would amplify the same eigenvector, leaving only rounding error after orthogonalisation.
        shift = min(eigenvalue, shift - 10 * _EPSILON * norm)
        cluster = eigenvectors[cluster_start:i]
        for _ in range(_INVERSE_STEPS):
            vector[:] = _solve_tridiagonal(
                diagonal - shift, off_diagonal, vector, _EPSILON * norm
            )
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
            vector /= np.linalg.norm(vector)
    return eigenvectors.T


def _gershgorin_bound(diagonal: np.ndarray, off_diagonal: np.ndarray) -> float:
    """Return an upper bound on the magnitude of all eigenvalues, using the Gershgorin circle theorem."""
    return np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> list[float]:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting.

    Each row is a tuple of its three entries starting at the pivot column, followed by its right-hand side.
    """

    def clamp_pivot(row: tuple) -> tuple:
        return row if abs(row[0]) >= min_pivot else (min_pivot, *row[1:])

    diagonal = diagonal.tolist()
    off_diagonal = [*off_diagonal.tolist(), 0.0]
    rhs = rhs.tolist()
    upper_rows = []
    current_row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
    for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
        pivot, other = (
            (next_row, current_row)
            if abs(next_row[0]) > abs(current_row[0])
            else (current_row, next_row)
        )
        upper_rows.append(pivot := clamp_pivot(pivot))
        factor = other[0] / pivot[0]
        current_row = (
            other[1] - factor * pivot[1],
            other[2] - factor * pivot[2],
            0.0,
            other[3] - factor * pivot[3],
        )
    reversed_solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, row_rhs in reversed(
        [*upper_rows, clamp_pivot(current_row)]
    ):
        reversed_solution.append(
            (
                row_rhs
                - superdiag1 * reversed_solution[-1]
                - superdiag2 * reversed_solution[-2]
            )
            / pivot
        )
    return reversed_solution[:1:-1]
