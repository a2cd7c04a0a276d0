"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

If ``S = L L'`` and rotations make the columns of ``L`` orthogonal, their squared norms are the eigenvalues of ``S``
and their directions are its eigenvectors. Small eigenvalues keep their relative accuracy, which matters because
whitening divides by them.
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60
# A residual diagonal entry is rounding error below this fraction of its original value times the number of dimensions.
_NOISE_TOLERANCE = 16 * _EPSILON


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    The sign of each eigenvector is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalize(pivoted_cholesky(scatter))
    eigenvalues = np.square(columns).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    eigenvectors = (columns / np.sqrt(eigenvalues))[:, order]
    flip_sign = eigenvectors.max(axis=0, initial=0) < -eigenvectors.min(
        axis=0, initial=0
    )
    return eigenvalues[order], np.where(flip_sign, -eigenvectors, eigenvectors)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return ``L`` with ``L L' = scatter`` and ``rank(scatter)`` columns. It is triangular with rows in pivot order."""
    size = len(scatter)
    factor = np.zeros((size, size))
    residual = scatter.diagonal().copy()
    noise_floor = size * _NOISE_TOLERANCE * residual
    for rank in range(size):
        residual[residual <= noise_floor] = 0
        pivot = residual.argmax()
        if residual[pivot] == 0:
            return factor[:, :rank]
        pivot_sqrt = np.sqrt(residual[pivot])
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / pivot_sqrt
        factor[:, rank] = np.where(residual > 0, column, 0)
        factor[pivot, rank] = pivot_sqrt
        residual -= np.square(factor[:, rank])
        residual[pivot] = 0
    return factor


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to column pairs until all columns are orthogonal to working precision.

    Pairs already within tolerance are still rotated, because this refines the small entries of small-norm columns.
    """
    num_rows, num_cols = factor.shape
    num_slots = num_cols + num_cols % 2
    tolerance = 4 * num_rows * _EPSILON
    # Adjacent slots form a pair. An odd column count is padded with a zero column, whose rotation is a no-op.
    columns = np.zeros((num_slots, num_rows))
    rotated = np.empty((num_slots // 2, 2, num_rows))
    permutation = _round_robin_permutation(num_slots)
    columns[:num_cols] = factor.T
    pairs = columns.reshape(rotated.shape)
    for _ in range(_MAX_SWEEPS):
        exceeded_tolerance = False
        for _ in range(num_slots - 1):
            (aa, ab), (_, bb) = (pairs @ pairs.transpose(0, 2, 1)).T
            exceeded_tolerance |= (
                np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
            ).any()
            angle = np.arctan2(np.copysign(2, bb - aa) * ab, np.abs(bb - aa)) / 2
            cos, sin = np.cos(angle), np.sin(angle)
            np.matmul(
                np.column_stack([cos, -sin, sin, cos]).reshape(-1, 2, 2),
                pairs,
                out=rotated,
            )
            columns[permutation] = rotated.reshape(columns.shape)
        if not exceeded_tolerance:
            return columns[:num_cols].T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _round_robin_permutation(num_slots: int) -> np.ndarray:
    """Return each column's next slot. ``num_slots - 1`` rounds cover every pair and restore the original order."""
    permutation = np.arange(num_slots)
    cycle = np.concatenate([permutation[2::2], permutation[::-2]])
    permutation[cycle] = np.roll(cycle, 1)
    return permutation
