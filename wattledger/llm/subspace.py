"""Chebyshev-filtered subspace iteration (Zhou and Saad, 2007) for the top eigenpairs of a covariance matrix.

The solver is matrix-free: it only multiplies the matrix by a thin block of vectors, and each product
is one pass over the data. A Chebyshev polynomial is bounded by 1 on the unwanted part of the spectrum
and grows faster outside it than any other such polynomial, so the number of passes scales with the
square root of that of plain power iteration.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Values below this fraction of the largest eigenvalue are indistinguishable from zero in double precision.
_ZERO_TOLERANCE = 1e-13
# Amplifying one direction by more than this would lose too much precision in the others.
_MAX_FILTER_GAIN = 1e8
_LANCZOS_STEPS = 24


@dataclass(frozen=True)
class SolverOptions:
    """Eigensolver settings. ``guard`` extra vectors are added to the block to widen the filter's spectral gap.

    An eigenpair has converged when its residual is at most ``tolerance`` times the geometric mean of its
    eigenvalue and the largest one, or has stalled at the rounding error of the matrix product. The
    solver fails if this takes more than ``max_cycles`` filter cycles.
    """

    guard: int = 24
    max_degree: int = 10
    tolerance: float = 1e-13
    max_cycles: int = 200
    seed: int = 0


class Eigenpairs(NamedTuple):
    """Descending eigenvalues (``values``), unit eigenvectors as columns (``vectors``) and the data ``passes`` used."""

    values: np.ndarray
    vectors: np.ndarray
    passes: int


def compute_top_eigenpairs(
    matmul: MatrixProduct, dim: int, k: int, options: SolverOptions = SolverOptions()
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs of a positive semidefinite matrix, or fewer if its rank is lower.

    Each cycle extracts the Ritz pairs from the block (Rayleigh-Ritz) and computes their residuals. The
    leading converged pairs are locked, and the rest are filtered and reorthonormalized (QR).
    """
    rng = np.random.default_rng(options.seed)
    matrix = _LanczosOperator(matmul, rng.normal(size=dim))
    basis = np.linalg.qr(rng.normal(size=(dim, min(dim, k + options.guard)))).Q
    stalled, prev_residuals = False, np.inf
    for _ in range(options.max_cycles):
        product = matrix.times(basis)
        values, rotation = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ product)
        )
        basis, product = basis @ rotation, product @ rotation
        residuals, noise_floor = (
            np.linalg.norm(_project_out(basis, product), axis=0),
            _ZERO_TOLERANCE * values[0],
        )
        tolerances = np.where(
            values > noise_floor,
            options.tolerance * np.sqrt(abs(values[0])) * np.sqrt(abs(values)),
            noise_floor,
        )
        stalled = (residuals < noise_floor) & (stalled | (residuals >= prev_residuals))
        prev_residuals = residuals
        unconverged = np.flatnonzero(((residuals > tolerances) & ~stalled)[:k])
        if not len(unconverged):
            nonzero = np.flatnonzero(values[:k] > noise_floor)
            signs = np.sign(basis[abs(basis).argmax(axis=0), np.arange(len(values))])
            return Eigenpairs(
                values[nonzero], (basis * signs)[:, nonzero], matrix.passes
            )

        # The damped interval ends at the smallest Ritz value, but always stays slightly below the unconverged ones.
        num_locked = unconverged[0]
        lower = min(matrix.lower_bound, values[-1])
        upper = min(values[-1], lower + 0.98 * (values[unconverged[-1]] - lower))
        damped = _SpectralInterval(
            (upper + lower) / 2,
            max((upper - lower) / 2, noise_floor / _MAX_FILTER_GAIN),
        )
        required_degree = (
            max(
                damped.degree_for(residuals[i] / tolerances[i], values[i])
                for i in unconverged
            )
            + 2
        )
        degree = int(
            max(
                1,
                min(
                    options.max_degree,
                    required_degree,
                    damped.degree_for(_MAX_FILTER_GAIN, values[num_locked]),
                ),
            )
        )
        filtered = _apply_chebyshev_filter(
            matrix.times,
            basis[:, :num_locked],
            basis[:, num_locked:],
            product[:, num_locked:],
            damped,
            degree,
        )
        basis = np.linalg.qr(np.hstack([basis[:, :num_locked], filtered])).Q
    raise ArithmeticError(
        f"{len(unconverged)} eigenpairs were not certified after {matrix.passes} passes"
    )


class _SpectralInterval(NamedTuple):
    centre: float
    radius: float

    def degree_for(self, gain: float, value: float) -> float:
        """Return the degree at which the Chebyshev polynomial for this interval reaches ``gain`` at ``value``."""
        distance = (value - self.centre) / self.radius
        return math.acosh(gain) / math.acosh(distance) if distance > 1 else math.inf


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    locked: np.ndarray,
    block: np.ndarray,
    product: np.ndarray,
    damped: _SpectralInterval,
    degree: int,
) -> np.ndarray:
    """Apply the three-term recurrence, deflating the locked vectors. The first step reuses the known ``product``."""
    previous = block
    current = _project_out(locked, product - damped.centre * block) / damped.radius
    for _ in range(degree - 1):
        shifted = (
            _project_out(locked, matmul(current) - damped.centre * current)
            / damped.radius
        )
        previous, current = current, 2 * shifted - previous
    return current


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


class _LanczosOperator:
    """Matrix product that counts passes and appends a Lanczos vector to estimate the spectrum's lower bound.

    Embedding variances are tightly clustered and far from zero. A filter that does not have to damp the
    empty interval below them achieves several times the gain per pass.
    """

    def __init__(self, matmul: MatrixProduct, start_vector: np.ndarray) -> None:
        self._times = matmul
        self._probes = [start_vector / np.linalg.norm(start_vector)]
        self._images = []
        self.lower_bound, self.passes = 0.0, 0

    def times(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        if len(self._images) == len(self._probes):
            return self._times(block)
        product = self._times(np.column_stack([block, self._probes[-1]]))
        self._images.append(product[:, -1])
        krylov_basis = np.column_stack(self._probes)
        ritz_values = np.linalg.eigvalsh(krylov_basis.T @ np.column_stack(self._images))
        residual = _project_out(
            krylov_basis, _project_out(krylov_basis, product[:, -1])
        )
        residual_norm = np.linalg.norm(residual)
        self.lower_bound = (
            max(0.0, ritz_values[0] - residual_norm) if len(ritz_values) > 3 else 0.0
        )
        if (
            len(ritz_values) < _LANCZOS_STEPS
            and residual_norm > ritz_values[-1] / _MAX_FILTER_GAIN
        ):
            self._probes.append(residual / residual_norm)
        return product[:, :-1]
