"""Conversions between Arrow list columns and matrices of points."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farflung.kernels.geometry import PointBlock, Scale, chunk_slices

_COORDINATES_PER_CHUNK = 1 << 21


class FeatureExpander(NamedTuple):
    """Expands compact rows into one-hot encoded, scaled feature vectors.

    A compact row holds the values for ``numeric_positions`` followed by the one-hot index of each
    categorical feature, or -1 for none.
    """

    numeric_positions: list[int]
    offsets: np.ndarray
    factors: np.ndarray

    def apply(self, compact: np.ndarray) -> np.ndarray:
        """Expand a matrix of compact rows into feature vectors."""
        numeric_values, one_hot_indexes = np.hsplit(
            compact, [len(self.numeric_positions)]
        )
        padded = np.zeros((len(compact), len(self.factors) + 1))
        padded[:, self.numeric_positions] = numeric_values
        np.put_along_axis(padded, one_hot_indexes.astype(np.intp), 1.0, axis=1)
        return (padded[:, :-1] - self.offsets) * self.factors


class PointReader(NamedTuple):
    """Reads list columns as points with ``width`` features, using ``scale`` for distances."""

    width: int
    scale: Scale = 1.0
    expansion: FeatureExpander | None = None

    @property
    def rows_at_once(self) -> int:
        """Maximum rows per chunk, sized by ``width`` to bound a task's memory use."""
        return _COORDINATES_PER_CHUNK // self.width + 1

    def portions(self, n_rows: int) -> Iterator[slice]:
        """Split a batch into slices of at most ``rows_at_once`` rows."""
        return chunk_slices(max(n_rows, 1), self.rows_at_once)

    def points(self, lists: pa.Array) -> np.ndarray:
        """Return a point for each non-null list."""
        return self.expand(as_matrix(lists, self.width))

    def expand(self, matrix: np.ndarray) -> np.ndarray:
        """Apply the feature expansion, if any, to the rows of ``matrix``."""
        return (
            self.expansion.apply(matrix) if self.expansion and len(matrix) else matrix
        )

    def block(self, lists: pa.Array) -> PointBlock:
        """Return the points as a ``PointBlock`` for nearest-centre search."""
        return PointBlock(self.points(lists), self.scale)


def as_matrix(lists: pa.Array, width_if_empty: int) -> np.ndarray:
    """View the non-null, equal-length lists of an Arrow column as the rows of a matrix."""
    n_rows = len(lists) - lists.null_count
    return lists.flatten().to_numpy().reshape(n_rows, -1 if n_rows else width_if_empty)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Return the rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
