"""A matrix with any number of rows, cached in row blocks for repeated aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, zeroifnull

from farflung.frames import MAX_FAN_IN
from farflung.workspace import materialize

MAX_FETCHED_BYTES = 256 << 20

_ROWS_PER_BLOCK, _BYTES_PER_TASK = 2048, 16 << 20

BlockFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class RowBlocks:
    """A matrix of ``n_rows`` rows, stored as ``blocks`` on the driver or the executors."""

    blocks: list[np.ndarray] | RDD
    n_rows: int

    def total(self, func: BlockFunction) -> np.ndarray:
        """Apply ``func`` to each block and sum the results in double precision."""

        def compute_partial(block: np.ndarray) -> np.ndarray:
            return func(block).astype(float)

        if isinstance(self.blocks, list):
            return sum(map(compute_partial, self.blocks))
        return self.blocks.map(compute_partial).sum()


def as_matrix(features: Sequence[bytes]) -> np.ndarray:
    """Decode binary feature vectors into a float32 matrix with one row per vector."""
    return np.frombuffer(b"".join(features), np.float32).reshape(len(features), -1)


@contextmanager
def row_blocks(rows: DataFrame, prepare: BlockFunction) -> Iterator[RowBlocks]:
    """Cache ``rows`` as blocks transformed by ``prepare`` for the duration of the context.

    Each row needs a ``key`` and binary float32 ``features``. Only these columns determine the block
    layout, so sums are independent of the input partitioning. Features totalling at most
    ``MAX_FETCHED_BYTES`` are collected to the driver to avoid a Spark job per sum; larger inputs
    stay entirely on the executors.
    """

    def build_blocks(partition: Iterator[Row]) -> Iterator[np.ndarray]:
        for batch in batched((row[0] for row in partition), _ROWS_PER_BLOCK):
            yield prepare(as_matrix(batch))

    rows = materialize(rows)
    n_rows, n_bytes = rows.select(
        count("*"), zeroifnull(F.sum(length("features")))
    ).first()
    partitioned_df = rows.repartition(
        min(n_bytes // _BYTES_PER_TASK + 1, MAX_FAN_IN), "key"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key", "features").select(
        "features"
    )
    blocks = sorted_df.rdd.mapPartitions(build_blocks)
    if n_bytes <= MAX_FETCHED_BYTES:
        yield RowBlocks(list(blocks.toLocalIterator(prefetchPartitions=True)), n_rows)
        return
    try:
        yield RowBlocks(blocks.persist(StorageLevel.MEMORY_AND_DISK), n_rows)
    finally:
        blocks.unpersist()
