"""Centre initialization based on k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

A few passes sample a candidate pool, favouring points far from those already sampled, and weight
each candidate by the number of rows nearest to it. Pool size depends only on k, and a pool can be
reused for any smaller k. Tasks then select the centres from the pool using greedy k-means++.

Random numbers are derived from the seed and each point's values, and everything else from global
aggregates, so the centres do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from farflung.frames import create_small_dataframe
from farflung.kernels import picking
from farflung.kernels.blocks import Centres
from farflung.kernels.geometry import TIE_TOLERANCE, Scale
from farflung.kernels.reading import as_matrix
from farflung.operators.points import CachedPoints, ClusterStats

# K-means++ runs in O(k * candidates), so cap the candidates a task gets from one pool.
MAX_PART_CANDIDATES = 2048

# Each pass samples up to k candidates; sampling stops once there are 2.5 * k.
_ENOUGH_PER_CENTRE = 2.5
_SMALLEST_K = 16

_PART = "part int, k int, starts int, seed array<bigint>, points binary, weights binary"


class PoolKey(NamedTuple):
    """Fits with the same group and seed share a pool; other seeds are independent."""

    group: int
    seed: int


class CandidatePool(NamedTuple):
    """A small set of weighted candidates that represents all points in a group."""

    points: np.ndarray
    weights: np.ndarray


class SeedingRequest(NamedTuple):
    """A request for up to ``k`` centres, using the lowest-cost of ``attempts`` runs on ``pool``."""

    pool: CandidatePool
    k: int
    attempts: int
    seed: int


def pool_size(k: int) -> int:
    """Return the candidate pool capacity to reserve for ``k`` centres."""
    return 4 * max(k, _SMALLEST_K)


def sample_candidate_pools(
    points: CachedPoints, max_k: Mapping[PoolKey, int]
) -> dict[PoolKey, CandidatePool]:
    """Sample all candidate pools in shared passes, skipping empty groups.

    Each pass extends every pool until it reaches its target size or holds all distinct points.
    """
    sample_sizes = {key: max(k, _SMALLEST_K) for key, k in max_k.items()}
    origins = [Centres(np.zeros((1, points.width)), key.group) for key in sample_sizes]
    totals = zip(sample_sizes, points.tally(origins, measure=False))
    active = {
        key: Centres(stats.means, key.group, TIE_TOLERANCE)
        for key, stats in totals
        if stats.n_rows
    }

    pool_stats: dict[PoolKey, ClusterStats] = {}
    while active:
        pool_stats.update(zip(active, points.tally(list(active.values()))))
        active = {
            key: model
            for key, model in active.items()
            if pool_stats[key].cost > 0
            and len(model.coordinates) < _ENOUGH_PER_CENTRE * sample_sizes[key]
        }
        seeds = [(key.seed, len(model.coordinates)) for key, model in active.items()]
        quotas = [
            _allocate_proportionally(sample_sizes[key], pool_stats[key].sq_dist_sums)
            for key in active
        ]
        samples = points.draw(list(active.values()), quotas, seeds)
        active = {
            key: model._replace(coordinates=np.vstack([model.coordinates, new_points]))
            for (key, model), new_points in zip(active.items(), samples)
        }
    return {
        key: CandidatePool(
            stats.means[stats.sizes > 0], stats.sizes[stats.sizes > 0].astype(float)
        )
        for key, stats in pool_stats.items()
    }


def select_initial_centres(
    points: CachedPoints, starts: Sequence[SeedingRequest]
) -> list[np.ndarray]:
    """Select initial centres for all ``starts`` on the executors, one pool partition at a time."""
    request_ids, parts = [], []
    for request_id, (pool, k, attempts, seed) in enumerate(starts):
        for part_index, (part, part_k) in enumerate(_split_pool(pool, k, points.scale)):
            payload = part.points.tobytes(), part.weights.tobytes()
            parts.append(
                (len(parts), part_k, attempts, [seed, k, part_index], *payload)
            )
            request_ids.append(request_id)
    spark = points.blocks.sparkSession
    n_tasks = min(len(parts), spark.sparkContext.defaultParallelism) or 1
    parts_df = create_small_dataframe(spark, parts, _PART).repartition(n_tasks)
    kernel = partial(picking.pick, scale=points.scale)
    selected = (
        parts_df.mapInArrow(kernel, "part bigint, centre array<double>")
        .toArrow()
        .sort_by("part")
    )
    centres = as_matrix(selected["centre"].combine_chunks(), points.width)
    centre_request_ids = np.array(request_ids)[selected["part"].to_numpy()]
    return [
        centres[centre_request_ids == request_id] for request_id in range(len(starts))
    ]


def _allocate_proportionally(total: int, costs: np.ndarray) -> np.ndarray:
    """Split ``total`` into integers proportional to ``costs``, which may be infinite."""
    cum_costs = np.minimum(costs, np.finfo(float).max / (2 * len(costs))).cumsum()
    # Use an irrational offset: with 0.5, equal costs could land exactly on a rounding boundary.
    return np.diff(
        np.floor(total * (cum_costs / cum_costs[-1]) + np.sqrt(0.2)), prepend=0
    ).astype(int)


def _split_pool(
    pool: CandidatePool, k: int, scale: Scale
) -> list[tuple[CandidatePool, int]]:
    """Recursively bisect a pool on its highest-variance feature until each part fits in a task.

    Candidates are dense where centres are needed, so each part's share of k is proportional to
    its number of candidates.
    """
    if len(pool.points) <= MAX_PART_CANDIDATES or k == 1:
        return [(pool, k)]
    split_feature = (pool.points.std(axis=0) * scale).argmax()
    order = np.argsort(pool.points[:, split_feature].astype(np.float32), kind="stable")
    halves = zip(np.split(order, [len(order) * (k // 2) // k]), (k // 2, k - k // 2))
    return [
        part
        for indices, part_k in halves
        for part in _split_pool(
            CandidatePool(pool.points[indices], pool.weights[indices]), part_k, scale
        )
    ]
