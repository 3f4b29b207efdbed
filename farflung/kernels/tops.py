"""Per-task pruning of distances that cannot be in a table's global top N."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class RunningTopN:
    """Tracks the ``n`` largest values per column that a task has seen so far."""

    def __init__(self, n: int):
        self._n = n
        self._values: np.ndarray | None = None

    @property
    def bar(self) -> np.ndarray | None:
        """The pruning threshold: the n-th largest value so far, or None if fewer were seen."""
        is_full = self._values is not None and len(self._values) == self._n
        return self._values[0] if is_full else None

    def floor(self, values: np.ndarray, distinct: bool = False) -> np.ndarray:
        """Add ``values`` and return the n-th largest so far, or the minimum if fewer were seen.

        Values below this threshold cannot enter or tie with the global top N, regardless of the
        data in other tasks.
        """
        seen = (
            values if self._values is None else np.concatenate([self._values, values])
        )
        seen = np.unique(seen) if distinct else seen
        self._values = np.partition(seen, max(len(seen) - self._n, 0), axis=0)[
            -self._n :
        ]
        return self._values[0]


def mark_top_n_candidates(
    batches: Iterator[tuple[pa.Array, pa.Array]], n: int, margin: float, distinct: bool
) -> Iterator[pa.Array]:
    """Flag the values in (group, value) batches that meet their group's running top-N threshold."""
    top_n_by_group: dict[object, RunningTopN] = defaultdict(lambda: RunningTopN(n))
    for groups, column in batches:
        values = column.fill_null(-np.inf).to_numpy()
        encoded_groups = groups.dictionary_encode("encode")
        codes = encoded_groups.indices.to_numpy()
        thresholds = np.empty(len(values))
        for code, group in enumerate(encoded_groups.dictionary.to_pylist()):
            thresholds[codes == code] = top_n_by_group[group].floor(
                values[codes == code], distinct
            )
        yield pa.array(~(values < min(margin, 1) * thresholds))
