"""Pivot-based Voronoi partitioning of the unit sphere, with bounds on which cells can contain a neighbour.

With k pivots, cells 0 to k - 1 contain the vectors nearest to each pivot. Vectors within half the join
radius of their pivot are assigned to its core instead; the cores are cells k to 2k - 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Widens cell boundaries by more than the floating-point error in a distance.
_ROUNDING_TOLERANCE = 1e-6
# Candidate minimum distances between pivots. Unrelated vectors are about 1.4 apart.
_SPACINGS = (1.4, 1.3, 1.2, 1.1, 1.0, 0.9, 0.8, 0.7, 0.6, 0.0)
_CENTRING_STEPS = 2
# Shuffling one vector costs about as much as this many comparisons.
_SHUFFLE_COST_IN_COMPARISONS = 1000


@dataclass(frozen=True)
class Extents:
    """Bounds on the vectors in each cell. An empty cell has a radius of negative infinity.

    ``radii[q]`` holds the maximum distance from pivot q within its cell and within its core. ``margins[q, p]``
    is the minimum, over that cell, of the cosine similarity to q minus the cosine similarity to pivot p.
    """

    radii: np.ndarray
    margins: np.ndarray

    @classmethod
    def empty(cls, num_pivots: int) -> "Extents":
        return cls(
            np.full((num_pivots, 2), -np.inf),
            np.full((num_pivots, num_pivots), np.inf, np.float32),
        )

    def widen(self, pivot: int, radii: Sequence[float], margins: np.ndarray) -> None:
        self.radii[pivot] = np.maximum(self.radii[pivot], radii)
        self.margins[pivot] = np.minimum(self.margins[pivot], margins)


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivots (the rows of ``points``) for a similarity join with distance threshold ``radius``."""

    points: np.ndarray
    radius: float

    def __len__(self) -> int:
        return len(self.points)

    def measure(self, unit_vectors: np.ndarray, extents: Extents) -> None:
        """Widen ``extents`` to cover the vectors. Boundary vectors count on both sides to tolerate rounding error."""
        cosines = self._cosines(unit_vectors)
        rows, nearest = np.nonzero(
            cosines >= cosines.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
        )
        for pivot in np.unique(nearest):
            member_cosines = cosines[rows[nearest == pivot]]
            distances = _cosine_to_euclidean(member_cosines[:, pivot])
            in_cell, in_core = (
                distances > self.radius / 2 - 2 * _ROUNDING_TOLERANCE,
                distances <= self.radius / 2,
            )
            margins = (member_cosines[:, [pivot]] - member_cosines)[in_cell].min(
                axis=0, initial=np.inf
            )
            extents.widen(
                pivot,
                [distances[mask].max(initial=-np.inf) for mask in (in_cell, in_core)],
                margins,
            )

    def place(
        self, unit_vectors: np.ndarray, extents: Extents
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned cell and a mask of the cells it must probe.

        Let x be assigned to pivot p, and let y, within radius r of x, be assigned to q. By the triangle
        inequality d(x, q) <= r + d(y, q), which is bounded using the radius of y's cell or core. The segment from
        x to y also crosses the hyperplane bisecting p and q, so their distances to it sum to at most r.
        For each pair of cells only one probes the other, and a core probes only other cores.
        """
        cosines = self._cosines(unit_vectors)
        cells = np.arange(len(self))
        max_dist = self.radius + _ROUNDING_TOLERANCE
        nearest = cosines.argmax(axis=1)
        max_cos = cosines.max(axis=1, keepdims=True)
        distances = _cosine_to_euclidean(cosines)
        in_core = _cosine_to_euclidean(max_cos) <= self.radius / 2 - _ROUNDING_TOLERANCE
        is_probe_side = (
            (nearest[:, None] < cells) == ((nearest[:, None] + cells) % 2 == 0)
        ) | (nearest[:, None] == cells)
        near_plane = (
            max_cos - cosines + extents.margins[:, nearest].T
            <= max_dist * self._between[nearest] + _ROUNDING_TOLERANCE
        )
        near_cell, near_core = (
            distances <= radii + max_dist for radii in extents.radii.T
        )
        probe_mask = np.hstack(
            [
                near_cell & near_plane & is_probe_side & ~in_core,
                near_core & (is_probe_side | ~in_core),
            ]
        )
        return nearest + in_core[:, 0] * len(self), probe_mask

    @cached_property
    def _between(self) -> np.ndarray:
        return _cosine_to_euclidean(self.points @ self.points.T)

    def _cosines(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = min(unit_vectors.shape[1], self.points.shape[1])
        return unit_vectors[:, :dim] @ self.points[:, :dim].T


def fit_best_pivots(
    sample: np.ndarray, total_rows: int, radius: float, block_rows: int, max_pivots: int
) -> Pivots:
    """Fit pivots at several spacings on half of a random sample, and return the cheapest on the held-out half.

    Clustered data gets about one pivot per cluster. When nothing can be pruned, extra cells only add
    probes, so a few large cells are cheapest.
    """
    train = sample[::2]
    held_out = sample[1::2]
    candidates = []
    for spacing in sorted(
        {max(spacing, radius) for spacing in _SPACINGS}, reverse=True
    ):
        candidates.append(
            _recenter_pivots(
                initial_points := _select_spaced_pivots(train, spacing, max_pivots),
                train,
                radius,
            )
        )
        if len(initial_points) == max_pivots:
            break
    return Pivots(
        min(
            candidates,
            key=lambda points: _estimate_join_cost(
                Pivots(points, radius), held_out, total_rows, block_rows
            ),
        ),
        radius,
    )


def _select_spaced_pivots(
    sample: np.ndarray, spacing: float, max_pivots: int
) -> np.ndarray:
    """Greedily select vectors more than ``spacing`` apart. Large clusters tend to be selected first."""
    selected = []
    eligible = np.ones(len(sample), bool)
    while eligible.any() and len(selected) < max_pivots:
        selected.append(eligible.argmax())
        eligible &= (
            _cosine_to_euclidean(sample @ sample[selected[-1]])
            > spacing + _ROUNDING_TOLERANCE
        )
    return sample[selected]


def _recenter_pivots(
    points: np.ndarray, sample: np.ndarray, radius: float
) -> np.ndarray:
    """Move each pivot to the normalized centroid of its cell, or of its core if that holds over a quarter of it."""
    for _ in range(_CENTRING_STEPS):
        assignments = np.concatenate(
            [(batch @ points.T).argmax(axis=1) for batch in _split_into_batches(sample)]
        )
        centroids = []
        for cell in np.unique(assignments):
            members = sample[assignments == cell]
            core = members[_cosine_to_euclidean(members @ points[cell]) <= radius / 2]
            centroids.append(
                (core if len(core) > max(1, len(members) / 4) else members).mean(axis=0)
            )
        norms = np.linalg.norm(centroids, axis=1, keepdims=True)
        points = np.divide(
            centroids,
            norms,
            out=points[np.unique(assignments)],
            where=norms > _ROUNDING_TOLERANCE,
        )
    return points


def _estimate_join_cost(
    pivots: Pivots, sample: np.ndarray, total_rows: int, block_rows: int
) -> float:
    """Estimate the cost, in comparisons, of joining ``total_rows`` vectors distributed like the sample.

    The full dataset has wider extents than the sample, so each cell's smallest margin is assumed to
    apply to all of its boundaries.
    """
    observed = Extents.empty(len(pivots))
    for batch in _split_into_batches(sample):
        pivots.measure(batch, observed)
    np.fill_diagonal(observed.margins, np.inf)
    min_margins = np.nan_to_num(observed.margins.min(axis=1, keepdims=True), posinf=0)
    expected = Extents(
        np.maximum(observed.radii, [np.inf, -np.inf]),
        np.broadcast_to(min_margins, observed.margins.shape),
    )
    members, probes = np.zeros((2, 2 * len(pivots)))
    for batch in _split_into_batches(sample):
        assignments, probe_mask = pivots.place(batch, expected)
        members += (
            np.bincount(assignments, minlength=len(members)) * total_rows / len(sample)
        )
        probes += probe_mask.sum(axis=0) * total_rows / len(sample)
    replicas = probes - members
    needs_self_join = np.arange(len(members)) < len(pivots)
    shuffled_rows = (replicas + members * needs_self_join) * np.ceil(
        members / block_rows
    ).clip(1) + members * np.ceil(replicas / block_rows)
    return float(
        (
            members * (replicas + members * needs_self_join / 2)
            + _SHUFFLE_COST_IN_COMPARISONS * shuffled_rows
        ).sum()
    )


def _split_into_batches(vectors: np.ndarray, batch_size: int = 256) -> list[np.ndarray]:
    return [
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    ]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
