"""Greedy k-means++ on one partition of a pool of weighted candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from farflung.kernels.geometry import (
    TIE_TOLERANCE,
    PointBlock,
    Scale,
    argmin_with_tolerance,
)
from farflung.kernels.reading import as_lists

_POLISH_STEPS = 10


def pick(batches: Iterator[pa.RecordBatch], scale: Scale) -> Iterator[pa.RecordBatch]:
    """Select up to ``k`` centres for each ``part``, keeping the lowest-cost of ``starts`` runs."""
    for partition in (row for batch in batches for row in batch.to_pylist()):
        weights, rng = np.frombuffer(partition["weights"]), np.random.default_rng(
            partition["seed"]
        )
        candidates = PointBlock(
            np.frombuffer(partition["points"]).reshape(len(weights), -1), scale
        )
        distances_from = _make_distance_lookup(candidates.points * scale)
        runs = [
            _greedy_kmeans_plus_plus(distances_from, weights, partition["k"], rng)
            for _ in range(partition["starts"])
        ]
        _, selected = runs[
            argmin_with_tolerance(np.array([cost for cost, _ in runs]), TIE_TOLERANCE)
        ]
        centres = as_lists(
            _refine_centres(candidates, weights, candidates.points[selected])
        )
        yield pa.record_batch(
            {"part": np.full(len(centres), partition["part"]), "centre": centres}
        )


def _make_distance_lookup(points: np.ndarray) -> Callable[[int], np.ndarray]:
    @cache
    def distances_from(index: int) -> np.ndarray:
        differences = points - points[index]
        return np.einsum("ij,ij->i", differences, differences)

    return distances_from


def _greedy_kmeans_plus_plus(
    distances_from: Callable[[int], np.ndarray],
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> tuple[float, list[int]]:
    """Select each centre as the best of a few samples; return the cost and the selected indexes."""
    selected = _sample_weighted_indexes(weights, 1, rng)
    sq_dists = distances_from(selected[0])
    while len(selected) < k and sq_dists.any():
        trials = _sample_weighted_indexes(weights * sq_dists, 2 + int(np.log(k)), rng)
        trial_sq_dists = np.minimum(
            [distances_from(trial) for trial in trials], sq_dists
        )
        best = argmin_with_tolerance(trial_sq_dists @ weights, TIE_TOLERANCE)
        selected.append(trials[best])
        sq_dists = trial_sq_dists[best]
    return float(sq_dists @ weights), selected


def _sample_weighted_indexes(
    weights: np.ndarray, count: int, rng: np.random.Generator
) -> list[int]:
    cumulative = weights.cumsum()
    return (
        cumulative[:-1]
        .searchsorted(rng.random(count) * cumulative[-1], side="right")
        .tolist()
    )


def _refine_centres(
    candidates: PointBlock, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_POLISH_STEPS):
        clusters = candidates.nearest(centres, tie=TIE_TOLERANCE)
        relative_weights = weights / np.bincount(clusters, weights)[clusters]
        np.add.at(
            centres,
            clusters,
            (candidates.points - centres[clusters]) * relative_weights[:, None],
        )
    return centres
