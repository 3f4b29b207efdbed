"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Queries and rows are hash-partitioned into blocks of bounded size. Each pair of blocks (a tile) is
a task that returns the top k rows per query. Nothing is broadcast, so both sides can be any size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from farflung.kernels.geometry import chunk_slices
from farflung.llm.int8_tiles import Hits, top_k_inner_products
from farflung.workspace import materialize

# Target number of vector components per block, and maximum number of top-k lists per merge.
BLOCK_VALUES = 4 << 20
MERGE_FAN_IN = 256

# The rows are shuffled once per query block, so limit how many blocks are searched at a time.
_QUERY_BLOCKS_PER_WAVE = 2

_LISTS = "query_id bigint, block bigint, ids array<bigint>, scores array<double>"
_TILE = ["width", "query_block", "block"]


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``key`` and ``score`` for each query's top ``k`` rows.

    The score is the double-precision inner product; ties are broken by the smaller integer ``key``.
    Each query is compared with all rows of the same dimension, except the one with its own key.
    Rows with a null key are dropped, as are vectors that are null, zero, or contain null or
    non-finite components. Rows are deduplicated by key, keeping the smallest vector. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, rows = (
        materialize(_select_valid_vectors(df, key, vector)) for df in (queries, rows)
    )
    n_blocks = max(
        _count_blocks(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    n_query_blocks = _count_blocks(queries)
    rows = rows.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
    queries = queries.withColumn(
        "query_block", pmod(xxhash64("id"), lit(n_query_blocks))
    )
    batches = (
        range(n_query_blocks)[chunk]
        for chunk in chunk_slices(n_query_blocks, _QUERY_BLOCKS_PER_WAVE)
    )
    batch_dfs = [
        materialize(_search_query_batch(queries, rows, batch, n_blocks, k))
        for batch in batches
    ]
    top_k_df = reduce(DataFrame.union, batch_dfs)
    exploded_df = top_k_df.select(
        "query_id", "scores", posexplode("ids").alias("place", "id")
    )
    return exploded_df.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("id").alias(key),
        get("scores", "place").alias("score"),
    )


def _search_query_batch(
    queries: DataFrame, rows: DataFrame, query_blocks: range, n_blocks: int, k: int
) -> DataFrame:
    """Search all row blocks for the queries in ``query_blocks`` and merge the top k per query."""

    def group_by_tile(
        df: DataFrame, other_block_col: str, block_ids: range
    ) -> GroupedData:
        other_blocks = explode(expr(f"sequence({block_ids[0]}L, {block_ids[-1]}L)"))
        # Tiles are hash-partitioned, so use twice as many partitions as tiles to reduce collisions.
        partitioned_df = df.withColumn(other_block_col, other_blocks).repartition(
            2 * len(query_blocks) * n_blocks, *_TILE
        )
        return partitioned_df.groupBy(_TILE)

    def search(
        tile_key: tuple, query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        return _search_tile(tile_key[-1].as_py(), query_table, candidate_table, k)

    query_tiles = group_by_tile(
        queries.filter(col("query_block").isin(*query_blocks)), "block", range(n_blocks)
    )
    top_k_df = query_tiles.cogroup(
        group_by_tile(rows, "query_block", query_blocks)
    ).applyInArrow(search, _LISTS)
    n_lists = n_blocks
    while n_lists > 1:
        n_lists = math.ceil(n_lists / MERGE_FAN_IN)
        top_k_df = top_k_df.withColumn("block", col("block") % n_lists).repartition(
            "query_id", "block"
        )
        top_k_df = top_k_df.sortWithinPartitions("query_id", "block")
        top_k_df = top_k_df.mapInArrow(
            lambda batches: _merge_top_k_lists(batches, k), _LISTS
        )
    return top_k_df


def _select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one valid (``id``, ``vector``, ``width``) row per key, preserving single precision."""
    is_float32 = rows.select(vector).dtypes[0][1] == "array<float>"
    values = col(vector).cast("array<float>" if is_float32 else "array<double>")
    rows = rows.select(col(key).cast("long").alias("id"), values.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("width", size("vector"))


def _count_blocks(rows: DataFrame) -> int:
    return math.ceil((rows.agg(F.sum("width")).first()[0] or 1) / BLOCK_VALUES)


def _search_tile(
    block: int, query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    """Return the tile's top ``k`` candidates as one row per query, with schema ``_LISTS``."""
    hits = [Hits()]
    if len(query_table) and len(candidate_table):
        hits += top_k_inner_products(
            *_as_matrix(query_table), *_as_matrix(candidate_table), k
        )
    query_indices, ids, scores = map(np.concatenate, zip(*hits))
    offsets = np.searchsorted(query_indices, np.arange(len(query_table) + 1))
    return pa.table(
        {
            "query_id": query_table["id"],
            "block": np.full(len(query_table), block),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "scores": pa.ListArray.from_arrays(offsets, scores),
        }
    )


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.reshape(len(rows), -1)


def _merge_top_k_lists(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Heap-merge the sorted lists of each (query, block) group and keep the top ``k``."""

    def merge_groups() -> Iterator[dict]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for (query_id, block), group in groupby(
            input_rows, itemgetter("query_id", "block")
        ):
            hit_lists = [zip(row["scores"], row["ids"]) for row in group]
            top_k = list(
                islice(heapq.merge(*hit_lists, key=lambda hit: (-hit[0], hit[1])), k)
            )
            if top_k:
                scores, ids = zip(*top_k)
                yield {
                    "query_id": query_id,
                    "block": block,
                    "ids": ids,
                    "scores": scores,
                }

    rows = merge_groups()
    while chunk := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_pylist(chunk)
