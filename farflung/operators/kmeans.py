"""K-means that fits multiple models in shared passes over the data.

Spark ML fits one model per run, so a sweep over 16 values of k scans the data about 700 times. Here
all models share one pass per iteration and each stops once it converges, so the same sweep takes
about 50 scans. The same loop supports warm starts from given centres, which Spark ML's DataFrame
API does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from farflung.kernels.blocks import Centres
from farflung.kernels.geometry import TIE_TOLERANCE, squared_distances
from farflung.operators.nearest import split_into_broadcast_batches
from farflung.operators.points import CachedPoints, ClusterStats
from farflung.operators.seeding import (
    PoolKey,
    SeedingRequest,
    sample_candidate_pools,
    select_initial_centres,
    pool_size,
)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KMeans:
    """Settings for a single k-means fit.

    A fit stops after the first iteration in which no centre moves farther than ``tolerance``, or
    after ``max_iterations``. ``starts`` random initializations are evaluated on the candidate pool
    and only the best is fitted on the full data; for full restarts, fit with several seeds.
    ``group`` selects the group to fit when points are grouped. The same seed and rows produce the
    same centres up to rounding error, regardless of partitioning.
    """

    k: int = 2
    max_iterations: int = 20
    tolerance: float = 1e-4
    starts: int = 1
    seed: int = DEFAULT_SEED
    group: int = 0

    def __post_init__(self):
        if (
            min(self.k, self.max_iterations, self.starts) < 1
            or min(self.tolerance, self.seed) < 0
        ):
            raise ValueError(
                f"Counts must be positive, tolerance and seed not negative: {self}"
            )

    def with_k(self, k: int, seed: int = DEFAULT_SEED) -> KMeans:
        """Return a copy of these settings with the given cluster count and seed."""
        return replace(self, k=k, seed=seed)

    def sweep(self, k_values: Sequence[int], seed: int = DEFAULT_SEED) -> list[KMeans]:
        """Return a copy of these settings for each cluster count."""
        return [self.with_k(k, seed) for k in k_values]


@dataclass(frozen=True)
class KMeansFit:
    """The state of a fit. It has fewer than k centres if there are fewer than k distinct points."""

    settings: KMeans
    centres: np.ndarray
    iterations: int = 0
    tie: float = 0.0

    @property
    def model(self) -> Centres:
        """The centres in the form that ``CachedPoints.tally`` expects."""
        return Centres(self.centres, self.settings.group, self.tie)


def suggested_k(n_rows: int) -> int:
    """Return the rule-of-thumb cluster count, ``sqrt(n_rows / 2)``, rounded."""
    return round(math.sqrt(n_rows / 2))


def fit_all(points: CachedPoints, configs: Sequence[KMeans]) -> list[KMeansFit]:
    """Fit all ``configs`` and return the fits in input order, omitting those with no points."""
    fits = {
        fit.settings: fit
        for batch in fit_as_completed(points, configs)
        for fit in batch
    }
    return [fits[cfg] for cfg in configs if cfg in fits]


def fit_as_completed(
    points: CachedPoints, configs: Sequence[KMeans]
) -> Iterator[list[KMeansFit]]:
    """Fit all ``configs`` in shared passes, yielding batches of fits as they complete."""
    unique_configs = list(dict.fromkeys(configs))
    for batch in split_into_broadcast_batches(
        unique_configs, lambda cfg: pool_size(cfg.k) * points.width
    ):
        yield from _iterate_until_converged(points, _init_fits(points, batch))


def refine_centres(
    points: CachedPoints, centres: np.ndarray, settings: KMeans
) -> KMeansFit:
    """Warm-start k-means from ``centres``, preserving their order."""
    return next(
        _iterate_until_converged(
            points, [KMeansFit(replace(settings, k=len(centres)), centres)]
        )
    )[0]


def measure(points: CachedPoints, fits: Sequence[KMeansFit]) -> list[ClusterStats]:
    """Compute cluster statistics on ``points`` for the final centres of each fit."""
    return points.tally([fit.model for fit in fits])


def cost_curve(
    points: CachedPoints, centres: np.ndarray, iterations: int
) -> list[ClusterStats]:
    """Score ``centres`` initially and after each iteration, skipping passes once converged."""
    curve = points.tally([Centres(centres)])
    for _ in range(iterations):
        last_stats = curve[-1]
        converged = np.array_equal(last_stats.means, last_stats.centres)
        curve += (
            [last_stats] if converged else points.tally([Centres(last_stats.means)])
        )
    return curve


def fit_trimmed_centres(
    points: CachedPoints,
    centres: np.ndarray,
    iterations: int,
    top_n: int,
    margin: float,
) -> np.ndarray:
    """Refit ``centres``, excluding the ``top_n`` farthest rows in each iteration.

    This is k-means-- (Chawla and Gionis, 2013), which prevents outliers from skewing the centres.
    """
    for _ in range(iterations):
        updated_centres = points.tally_trimmed(centres, top_n, margin).means
        if np.array_equal(updated_centres, centres):
            break
        centres = updated_centres
    return centres


def _init_fits(points: CachedPoints, configs: Sequence[KMeans]) -> list[KMeansFit]:
    sorted_by_k = sorted(configs, key=lambda cfg: cfg.k)
    pools = sample_candidate_pools(
        points, {PoolKey(cfg.group, cfg.seed): cfg.k for cfg in sorted_by_k}
    )
    requests = {
        cfg: SeedingRequest(pool, cfg.k, cfg.starts, cfg.seed)
        for cfg in configs
        if (pool := pools.get(PoolKey(cfg.group, cfg.seed)))
    }
    initial_centres = select_initial_centres(points, list(requests.values()))
    return [
        KMeansFit(cfg, centres, tie=TIE_TOLERANCE)
        for cfg, centres in zip(requests, initial_centres)
    ]


def _iterate_until_converged(
    points: CachedPoints, active_fits: Sequence[KMeansFit]
) -> Iterator[list[KMeansFit]]:
    """Run Lloyd's algorithm, yielding fits as they complete. Empty clusters keep their centres."""
    while active_fits:
        completed, pending = [], []
        for fit, stats in zip(
            active_fits, _compute_distinct_stats(points, active_fits)
        ):
            updated = replace(fit, centres=stats.means, iterations=fit.iterations + 1)
            max_shift = math.sqrt(
                squared_distances(updated.centres, fit.centres, points.scale).max()
            )
            done = (
                max_shift <= fit.settings.tolerance
                or updated.iterations >= fit.settings.max_iterations
            )
            (completed if done else pending).append(updated)
        if completed:
            yield completed
        active_fits = pending


def _compute_distinct_stats(
    points: CachedPoints, fits: Sequence[KMeansFit]
) -> list[ClusterStats]:
    """Compute cluster statistics for each fit, deduplicating identical models.

    Fits that differ only in their stopping criteria have the same centres until one of them stops.
    """
    keys = [(fit.settings.group, fit.tie, fit.centres.tobytes()) for fit in fits]
    models = {key: fit.model for key, fit in zip(keys, fits)}
    stats_by_key = dict(zip(models, points.tally(list(models.values()), measure=False)))
    return [stats_by_key[key] for key in keys]
