"""Exact top-k inner product search between two blocks of vectors, with int8 candidate pruning."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farflung.kernels.geometry import chunk_slices

_TILE_QUERIES, _TILE_ROWS = 256, 4096
_VALUES_AT_ONCE = 1 << 18
_INT8_MAX = 127

# Tolerance for single-precision rounding error in the estimates, relative to |q| |x|.
_ROUNDING = 1e-5


class QuantisedVectors(NamedTuple):
    """Vectors as ``scales`` times int8 ``codes``, with their norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Apply symmetric absmax quantisation to each vector. Vectors must be non-zero."""
        absmax = np.abs(vectors).max(axis=1).astype(float)
        scaled = vectors / absmax[:, None] * _INT8_MAX
        codes = np.rint(scaled)
        scales = absmax / _INT8_MAX
        norms, errors = (
            scales * np.linalg.norm(v, axis=1) for v in (scaled, scaled - codes)
        )
        return cls(codes.astype(np.int8), scales, norms, errors)


class ProductEstimates(NamedTuple):
    """Approximate inner products with per-query error bounds.

    The product of query i and row j is within ``slack[i]`` of ``units[i] * values[i, j]``.
    """

    values: np.ndarray
    units: np.ndarray
    slack: np.ndarray


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, row ids and exact inner products."""

    queries: np.ndarray = np.empty(0, np.intp)
    ids: np.ndarray = np.empty(0, np.int64)
    products: np.ndarray = np.empty(0)


def estimate_products(
    queries: QuantisedVectors, rows: QuantisedVectors
) -> ProductEstimates:
    """Estimate one tile's inner products and their error bounds from the int8 codes.

    With q' and x' the quantised vectors, |q.x - q'.x'| <= |q - q'| |x| + |q'| |x - x'|.
    """
    # BLAS has no integer matmul, but sums of int8 products are exact if they fit the mantissa.
    dtype = (
        np.float32 if queries.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
    )
    values = queries.codes.astype(dtype) @ rows.codes.astype(dtype).T
    values *= (rows.scales / rows.scales.max()).astype(dtype)
    error_bounds = (queries.errors + _ROUNDING * queries.norms) * rows.norms.max()
    error_bounds += (queries.norms + queries.errors) * rows.errors.max()
    return ProductEstimates(values, queries.scales * rows.scales.max(), error_bounds)


def top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[Hits]:
    """Yield each query's top ``k`` rows in rank order, excluding rows with the query's own id.

    A pair is rescored in double precision only if its upper bound reaches a threshold that k other
    rows are known to meet. Vectors are scanned by descending norm to raise the thresholds early.
    """
    ids, vectors = _limit_duplicate_vectors(ids, vectors, k + 1)
    tiles = [
        (ids[n], vectors[n], QuantisedVectors.of(vectors[n]))
        for n in chunk_slices(len(ids), _TILE_ROWS)
    ]
    for batch in chunk_slices(len(queries), _TILE_QUERIES):
        quantised_queries = QuantisedVectors.of(queries[batch])
        top_k = Hits()
        thresholds = np.full(len(quantised_queries.codes), -np.inf)
        for tile_ids, tile, quantised_tile in tiles:
            query_idx, row_idx = _select_candidate_pairs(
                estimate_products(quantised_queries, quantised_tile), thresholds, k + 1
            )
            is_not_self = query_ids[batch][query_idx] != tile_ids[row_idx]
            query_idx = query_idx[is_not_self]
            row_idx = row_idx[is_not_self]
            hits = Hits(
                query_idx,
                tile_ids[row_idx],
                _exact_products(queries[batch], query_idx, tile, row_idx),
            )
            top_k, ranks = _merge_top_k(top_k, hits, k)
            thresholds[top_k.queries[ranks == k - 1]] = top_k.products[ranks == k - 1]
        yield top_k._replace(queries=top_k.queries + batch.start)


def _select_candidate_pairs(
    estimates: ProductEstimates, thresholds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of pairs whose upper bound reaches the query's threshold.

    While any threshold is unset, also prune pairs that cannot be in the tile's top ``n``.
    """
    values, scales, error_bounds = estimates
    if np.isinf(thresholds).any() and values.shape[1] >= n:
        thresholds = np.maximum(
            thresholds, np.partition(values, -n, axis=1)[:, -n] * scales - error_bounds
        )
    with np.errstate(over="ignore"):
        cutoffs = ((thresholds - error_bounds) / scales).astype(values.dtype)
    return np.divmod(np.flatnonzero(values >= cutoffs[:, None]), values.shape[1])


def _exact_products(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute float64 inner products, summing sequentially so results do not depend on tiling."""
    products = np.empty(len(query_idx))
    for batch in chunk_slices(len(query_idx), _VALUES_AT_ONCE // queries.shape[1] + 1):
        terms = np.multiply(
            queries[query_idx[batch]], vectors[row_idx[batch]], dtype=float
        )
        products[batch] = terms.cumsum(axis=1)[:, -1]
    return products


def _merge_top_k(current_hits: Hits, new_hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    """Merge two sets of hits and return each query's sorted top ``k`` with zero-based ranks."""
    merged = Hits(*map(np.concatenate, zip(current_hits, new_hits)))
    order = np.lexsort((merged.ids, -merged.products, merged.queries))
    ranks = _positions_in_runs(merged.queries[order])
    return Hits(*(column[order[ranks < k]] for column in merged)), ranks[ranks < k]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector, sorted by descending norm.

    Ties are broken by id, so the remaining duplicates could never reach the top k.
    """
    as_bytes = np.ascontiguousarray(vectors).view(
        f"V{vectors.itemsize * vectors.shape[1]}"
    )
    group_ids = np.unique(as_bytes.ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    keep_idx = order[_positions_in_runs(group_ids[order]) < max_copies]
    keep_idx = keep_idx[
        np.argsort(-np.einsum("ij,ij->i", vectors, vectors, dtype=float)[keep_idx])
    ]
    return ids[keep_idx], vectors[keep_idx]


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
