"""Exact nearest-centre search for one batch of points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Sized so that a chunk's scores against a few hundred centres fit in the CPU cache.
_CHUNK_ROWS = 384
_CENTRES_PER_CHUNK = 8192
_EXACT_TERMS_PER_CHUNK = 1 << 22

# Relative tolerance for distance ties during seeded fitting. Without it, assigning a row midway
# between two centres would depend on floating-point rounding, and therefore on summation order.
TIE_TOLERANCE = 1e-7

Scale = float | np.ndarray
Matches = tuple[np.ndarray, np.ndarray]


def squared_distances(
    points: np.ndarray, others: np.ndarray, scale: Scale = 1.0
) -> np.ndarray:
    """Return row-wise scaled squared distances; equal rows give bitwise-identical results."""
    differences = np.subtract(points, others, order="C")
    differences *= scale
    return np.square(differences, out=differences).sum(axis=1)


def argmin_with_tolerance(values: np.ndarray, tie: float) -> np.ndarray:
    """Return each row's first index with a value within relative tolerance ``tie`` of its min."""
    return (values <= values.min(axis=-1, keepdims=True) * (1 + tie)).argmax(axis=-1)


def update_best_matches(
    best: Matches | None, candidates: Matches, tie: float
) -> Matches:
    """Keep each ``best`` match unless its candidate is closer by more than tolerance ``tie``."""
    if best is None:
        return candidates
    keep_best = best[1] <= candidates[1] * (1 + tie)
    return np.where(keep_best, best[0], candidates[0]), np.where(
        keep_best, best[1], candidates[1]
    )


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield slices that split ``length`` elements into chunks of at most ``chunk_size``."""
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


class PointBlock:
    """A few thousand points, preprocessed once for repeated nearest-centre searches.

    ``scale`` multiplies each feature's difference before it is squared.
    """

    def __init__(self, points: np.ndarray, scale: Scale = 1.0):
        self.points = points
        self.scale = scale
        # The median is robust to outliers and equals the most common value of a sparse feature.
        self._origin = (
            np.median(points[:: len(points) // 32 + 1], axis=0) if len(points) else 0.0
        )
        shifted = points - self._origin
        shifted *= scale
        self._sq_norms = np.einsum("ij,ij->i", shifted, shifted)
        self._coarse = np.ones_like(
            shifted, np.float32, shape=(len(points), points.shape[1] + 1)
        )
        with np.errstate(over="ignore"):
            self._coarse[:, :-1] = shifted

        # After shifting, most indicator columns are all zero in a chunk, so matmul can skip them.
        self._chunks = []
        for rows in chunk_slices(len(points), _CHUNK_ROWS):
            cols = np.flatnonzero(self._coarse[rows].any(axis=0))
            self._chunks.append(
                (rows, cols, np.ascontiguousarray(self._coarse[rows, cols]))
            )

    def assign(
        self, centres: np.ndarray, barred: np.ndarray | None = None, tie: float = 0.0
    ) -> Matches:
        """Return each point's nearest centre and its squared distance to it."""
        clusters = self.nearest(centres, barred, tie)
        return clusters, squared_distances(self.points, centres[clusters], self.scale)

    def improve(
        self, best: Matches | None, centres: np.ndarray, offset: int, tie: float = 0.0
    ) -> Matches:
        """Update the ``best`` matches with additional centres whose ids start at ``offset``."""
        clusters, sq_dists = self.assign(centres, tie=tie)
        return update_best_matches(best, (clusters + offset, sq_dists), tie)

    def nearest(
        self, centres: np.ndarray, barred: np.ndarray | None = None, tie: float = 0.0
    ) -> np.ndarray:
        """Return each point's nearest centre, excluding its ``barred`` centre if given.

        Centres are ranked with a float32 matrix product. Where rounding error could change the
        result, candidates are re-ranked by exact distance. Ties resolve to the lowest index.
        """
        if len(centres) > _CENTRES_PER_CHUNK and barred is None:
            matches = None
            for chunk in chunk_slices(len(centres), _CENTRES_PER_CHUNK):
                matches = self.improve(matches, centres[chunk], chunk.start, tie)
            return matches[0]
        with np.errstate(over="ignore", invalid="ignore"):
            shifted = (centres - self._origin) * self.scale
            factors = np.vstack([-2 * shifted.T, np.square(shifted).sum(axis=1)])
            factors = np.ascontiguousarray(factors, np.float32)
            clusters, best, second = self._two_best(factors, barred)
            limits = best + self._rounding_error(best)
            ambiguous = np.flatnonzero(~(second > limits))
            for chunk in chunk_slices(
                len(ambiguous), _EXACT_TERMS_PER_CHUNK // factors.size + 1
            ):
                rows = ambiguous[chunk]
                row, centre = np.nonzero(
                    ~(self._coarse[rows] @ factors > limits[rows, None])
                )
                sq_dists = np.full((len(rows), len(centres)), np.inf)
                candidate_pairs = self.points[rows][row], centres[centre]
                sq_dists[row, centre] = squared_distances(*candidate_pairs, self.scale)
                clusters[rows] = argmin_with_tolerance(
                    _mask_excluded(sq_dists, barred, rows), tie
                )
        return clusters

    def _two_best(
        self, factors: np.ndarray, barred: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return each point's best centre, best score and second-best score."""
        n_points, k = len(self.points), factors.shape[1]
        clusters = np.empty(n_points, np.intp)
        best = np.empty(n_points)
        second = np.empty(n_points)
        buffer = np.empty((_CHUNK_ROWS, k), np.float32)
        row_starts = np.arange(_CHUNK_ROWS) * k
        for rows, cols, chunk in self._chunks:
            scores = _mask_excluded(
                np.matmul(chunk, factors[cols], buffer[: len(chunk)]), barred, rows
            )
            flat_idx = row_starts[: len(chunk)] + scores.argmin(
                axis=1, out=clusters[rows]
            )
            best[rows] = scores.take(flat_idx)
            scores.put(flat_idx, np.inf)
            second[rows] = scores.min(axis=1)
        return clusters, best, second

    def _rounding_error(self, best: np.ndarray) -> np.ndarray:
        """Bound the rounding error in the gap between a point's ``best`` score and any candidate's.

        The norms of the point and a candidate sum to at most ``norm_bound``. If its square exceeds
        the float32 range, the scores are unreliable and the error bound is infinite.
        """
        norm_bound = 2 * np.sqrt(self._sq_norms) + np.sqrt(
            np.maximum(best + self._sq_norms, 0)
        )
        relative_error = (self._coarse.shape[1] + 3) * float(np.finfo(np.float32).eps)
        return np.where(
            norm_bound < 1e18, relative_error * np.square(norm_bound) + 1e-30, np.inf
        )


def _mask_excluded(
    scores: np.ndarray, barred: np.ndarray | None, rows: slice | np.ndarray
) -> np.ndarray:
    if barred is not None:
        scores[np.arange(len(scores)), barred[rows]] = np.inf
    return scores
