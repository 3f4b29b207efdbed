"""Nearest-centre column expressions. Centres are sent to the executors to avoid joins and shuffles.

A *match* is a struct of ``cluster`` (the index of the nearest centre, lowest on ties) and
``sq_dist``. Only the features are serialized out of the JVM, and the expressions support streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, concat

from farflung.kernels import matching
from farflung.kernels.reading import PointReader
from farflung.kernels.tops import RunningTopN

# Maximum number of coordinates sent to the executors at once (128 MB of doubles).
MAX_COORDINATES = 1 << 24

Model = TypeVar("Model")


@dataclass(frozen=True)
class VectorColumn:
    """A ``column`` of arrays of finite doubles, and the ``reader`` that converts them to points.

    Random sampling hashes the column. If rounding makes its values differ between runs, as after
    scaling by computed standard deviations, ``source`` provides the exact values it derives from.
    """

    column: Column
    reader: PointReader
    source: Column | None = None

    def nearest(self, centres: np.ndarray) -> Column:
        """Match each row to its nearest centre; a null array returns null."""
        check_broadcast_size([centres])
        return self._call(matching.match, matching.MATCH_TYPE, [], centres)

    def nearest_partly(self, centres: np.ndarray) -> Column:
        """Match each row using only its non-null elements; return null if there are none."""
        check_broadcast_size([centres])
        return self._call(matching.match_partly, matching.MATCH_TYPE, [], centres)

    def nearest_in_each(
        self, models: Sequence[np.ndarray], top_n: int | None = None
    ) -> Column:
        """Match each row against every model, returning an array of matches tagged with ``model``.

        With ``top_n``, each task prunes matches that cannot be among, or tied with, a model's
        ``top_n`` largest distances.
        """
        match_arrays = []
        for batch in map(
            dict,
            split_into_broadcast_batches(
                list(enumerate(models)), lambda item: item[1].size
            ),
        ):
            check_broadcast_size(list(batch.values()))
            tracker = RunningTopN(top_n) if top_n else None
            match_arrays.append(
                self._call(
                    matching.match_each, matching.MATCHES_TYPE, [], batch, tracker
                )
            )
        return (
            concat(*match_arrays)
            if match_arrays
            else array().cast(matching.MATCHES_TYPE)
        )

    def nearest_in_group(self, group: str, models: Mapping[int, np.ndarray]) -> Column:
        """Match each row against the centres in ``models`` for its ``group``."""
        check_broadcast_size(list(models.values()))
        return self._call(
            matching.match_in_group, matching.MATCH_TYPE, [group], dict(models)
        )

    def separation(
        self, centres: np.ndarray, means: np.ndarray, variances: np.ndarray
    ) -> Column:
        """Compute each row's silhouette distances from the cluster ``means`` and ``variances``.

        Returns a struct of the row's ``cluster`` among ``centres``, its mean squared distance to
        that cluster's rows (``own``), and the minimum such distance to another cluster (``other``).
        """
        check_broadcast_size([centres, means])
        cluster_stats = centres, means, variances
        return self._call(
            matching.separation, matching.SEPARATION_TYPE, [], *cluster_stats
        )

    def _call(
        self,
        kernel: Callable[..., pa.Array],
        return_type: str,
        columns: Sequence[str],
        *model,
    ) -> Column:
        reader = self.reader

        def nearest_centre(*batch):
            chunks = (
                [column[rows] for column in batch]
                for rows in reader.portions(len(batch[0]))
            )
            return pa.concat_arrays(
                [kernel(*chunk, reader, *model) for chunk in chunks]
            )

        # Mark the UDF nondeterministic so it is not evaluated for both a filter and a projection.
        return arrow_udf(nearest_centre, return_type).asNondeterministic()(
            self.column, *columns
        )


def check_broadcast_size(models: Sequence[np.ndarray]) -> None:
    """Raise ``ValueError`` if the centres are too large to send to every executor."""
    if sum(centres.size for centres in models) > MAX_COORDINATES:
        raise ValueError(f"The centres have more than {MAX_COORDINATES:,} coordinates.")


def sliced(centres: np.ndarray) -> dict[int, np.ndarray]:
    """Split ``centres`` into chunks within the broadcast limit, keyed by start index."""
    step = max(MAX_COORDINATES // centres.shape[1], 1)
    return {
        start: centres[start : start + step] for start in range(0, len(centres), step)
    }


def split_into_broadcast_batches(
    models: Sequence[Model], size_fn: Callable[[Model], int]
) -> list[list[Model]]:
    """Split ``models`` into batches within the broadcast limit, preserving order."""
    batches: list[list[Model]] = []
    remaining_capacity = 0
    for model in models:
        if not batches or size_fn(model) > remaining_capacity:
            batches.append([])
            remaining_capacity = MAX_COORDINATES
        batches[-1].append(model)
        remaining_capacity -= size_fn(model)
    return batches
