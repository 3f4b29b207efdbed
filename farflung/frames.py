"""Helpers for safely caching, collecting and broadcasting DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_MODEL_ROWS = 1_000_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_FAN_IN = 20_000

_FEWEST_TASKS, _VALUES_PER_TASK = 8, 10_000_000

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "4m"
_previous_batch_sizes: dict[SparkSession, list[str]] = {}
_batch_size_lock = Lock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block; an already cached DataFrame is not unpersisted."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes within a ``with`` block, regardless of row size.

    The session's original setting is restored when the last thread exits the context.
    """
    with _batch_size_lock:
        previous_sizes = _previous_batch_sizes.setdefault(spark, [])
        previous_sizes.append(spark.conf.get(_BATCH_BYTES))
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)
    try:
        yield
    finally:
        with _batch_size_lock:
            spark.conf.set(_BATCH_BYTES, previous_sizes.pop())
            if not previous_sizes:
                del _previous_batch_sizes[spark]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition only if at least half the cores would be idle; otherwise avoid the shuffle."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores) if 2 * get_num_partitions(rows) <= n_cores else rows
    )


def repartition_deterministically(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort based only on the data size and unique ``key``. Requires a shuffle.

    This makes position-dependent random sampling, as in Spark ML, reproducible on any cluster.
    """
    n_tasks = max(
        _FEWEST_TASKS, math.ceil(rows.count() * len(rows.columns) / _VALUES_PER_TASK)
    )
    return rows.repartition(n_tasks, key).sortWithinPartitions(key)


def with_bounded_fan_in(rows: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_FAN_IN`` partitions, without shuffling or dropping rows.

    Per-task top-N lists and sketches are merged in one place, so the task count must be bounded.
    """
    return rows.coalesce(MAX_FAN_IN)


def get_num_partitions(rows: DataFrame) -> int:
    """Return the number of partitions in ``rows``."""
    return rows.rdd.getNumPartitions()


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_MODEL_ROWS
) -> list[Row]:
    """Collect model parameters to the driver; raise ``ValueError`` above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"A model cannot hold more than {limit:,} {description}.")
    return collected


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized join input and add a broadcast hint if within ``limit``."""
    return broadcast(rows) if rows.count() <= limit else rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few tuples, such as one per fitted model."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
