"""Top singular vectors of a tall matrix X that is accessible only through matrix products.

Golub-Kahan-Lanczos bidiagonalisation alternately builds orthonormal left and right vectors, u from
Xv and the next v from X^T u, such that XV = UB for a small bidiagonal B. The singular values of B
converge to those of X (Golub and Kahan, "Calculating the Singular Values and Pseudo-Inverse of a
Matrix"; Golub, Luk and Overton describe the block variant).

A left vector has one entry per row of X, so only its coefficients w are stored, and u = Xw is
recomputed where the rows reside. This is numerically stable only for a well-conditioned X, so X is
augmented with rows of a scaled identity matrix, which leaves its right singular vectors unchanged.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-15
_BREAKDOWN_TOLERANCE = 1e-14

# Takes coefficient vectors w as columns, computes u = Xw and returns X^T u.
MatrixProductFn = Callable[[np.ndarray], np.ndarray]


class BidiagonalState(NamedTuple):
    """The current B and V, and the block coupling B's last rows to the next right vectors."""

    matrix: np.ndarray
    right: np.ndarray
    coupling: np.ndarray


def compute_top_components(
    product_fn: MatrixProductFn, num_cols: int, k: int, vectors_per_pass: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` squared singular values of X and their right singular vectors as rows.

    X has `num_cols` columns and must be scaled to unit Frobenius norm.
    """
    damping = 1 / num_cols
    for bidiagonal, right_basis, coupling in bidiagonalise(
        product_fn, num_cols, damping, vectors_per_pass
    ):
        left_rotation, singular_values, right_rotation = np.linalg.svd(bidiagonal)
        eigenvalues = singular_values**2 - damping
        residuals = np.linalg.norm(
            coupling @ left_rotation[-coupling.shape[1] :, :k], axis=0
        )
        # Each starting vector finds only one copy of a repeated singular value, so the unexplored
        # subspace may contain more.
        found_top_k = (
            vectors_per_pass >= k
            or 1 - eigenvalues.sum() <= eigenvalues[:k][-1] + _BREAKDOWN_TOLERANCE
        )
        if (
            len(singular_values) >= k
            and found_top_k
            and residuals.max() <= _CONVERGENCE_TOLERANCE * singular_values[0]
        ):
            break
    return eigenvalues[:k], right_rotation[:k] @ right_basis.T


def bidiagonalise(
    product_fn: MatrixProductFn,
    num_cols: int,
    damping: float,
    vectors_per_pass: int = 1,
) -> Iterator[BidiagonalState]:
    """Bidiagonalise X stacked on sqrt(damping) * I, yielding the state after each `product_fn` call.

    Both left and right vectors are fully reorthogonalised.
    """
    rng = np.random.default_rng(0)
    right_basis = left_coeffs = prev_products = np.zeros((num_cols, 0))
    bidiagonal = np.zeros((0, 0))
    v = _extend_orthonormal_basis(
        np.zeros((num_cols, vectors_per_pass)), right_basis, rng
    )
    upper_block = np.zeros((0, v.shape[1]))
    while v.size:
        w = v - left_coeffs @ upper_block
        product = product_fn(w) + damping * w
        projections = left_coeffs.T @ product
        w = w - left_coeffs @ projections
        product = product - prev_products @ projections
        alpha = np.linalg.cholesky(w.T @ product).T
        w = w @ np.linalg.inv(alpha)
        product = product @ np.linalg.inv(alpha)

        bidiagonal = np.block(
            [
                [bidiagonal, upper_block],
                [np.zeros((len(alpha), len(bidiagonal))), alpha],
            ]
        )
        right_basis, left_coeffs, prev_products = map(
            np.hstack, ((right_basis, v), (left_coeffs, w), (prev_products, product))
        )
        residual = product - v @ alpha.T
        v = _extend_orthonormal_basis(residual, right_basis, rng)
        beta = v.T @ residual
        upper_block = np.vstack(
            [np.zeros((len(bidiagonal) - len(alpha), len(beta))), beta.T]
        )
        yield BidiagonalState(bidiagonal, right_basis, beta)


def _extend_orthonormal_basis(
    vectors: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalise `vectors` against `basis`, up to full rank, and return the new columns.

    A vector that is already in the span of the basis is replaced with a random one.
    """
    initial_rank = basis.shape[1]
    for vector in vectors.T[: len(basis) - initial_rank]:
        while (
            np.linalg.norm(vector := vector - basis @ (basis.T @ vector))
            <= _BREAKDOWN_TOLERANCE
        ):
            vector = rng.standard_normal(len(basis))
        vector = vector - basis @ (basis.T @ vector)
        basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis[:, initial_rank:]
