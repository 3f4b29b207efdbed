"""Spatial index for repeated exact nearest-centre searches over the same points.

The points are partitioned once into *tiles* of close neighbours. A tile's bounds prune all but a
few *candidate* centres, and a tile with a single candidate is not scanned at all (after Kanungo et
al., "An efficient k-means clustering algorithm", 2002). The tightness of the bounds affects only
the running time, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from farflung.kernels.coding import DictionaryEncoded
from farflung.kernels.geometry import (
    PointBlock,
    Matches,
    Scale,
    argmin_with_tolerance,
    chunk_slices,
    squared_distances,
)

_TILE_POINTS = 128
_FULL_TILES_UP_TO = 8 * _TILE_POINTS
_POINTS_TO_CHOOSE_A_CUT = 256

_SCORES_AT_ONCE = 1 << 16
_FACTORS_AT_ONCE = 1 << 17
_MAX_TABLE_VALUES = 1 << 22

# Scoring a tile against one candidate costs about as much as this many centres by brute force.
_COST_OF_A_RIVAL = 5

# Products of values below _HUGE cannot overflow. Bounds use a relative tolerance of _SLACK for
# rounding and an absolute tolerance of _TINY for underflow.
_HUGE, _SLACK, _TINY = 1e60, 1e-9, 1e-150

Pairs = tuple[np.ndarray, np.ndarray]


class _Bounds(NamedTuple):
    """A bounding box and a bounding sphere with a common midpoint for each set of points."""

    middles: np.ndarray
    halves: np.ndarray
    radii: np.ndarray

    def merged(self) -> _Bounds:
        """Return bounds that enclose all the sets."""
        low = (self.middles - self.halves).min(axis=0, keepdims=True)
        high = (self.middles + self.halves).max(axis=0, keepdims=True)
        return _Bounds(
            (low + high) / 2, (high - low) / 2, np.sqrt(_squared_norms(high - low)) / 2
        )

    def rivals(
        self, centres: np.ndarray, constant_sq_dists: np.ndarray, tie: float
    ) -> Pairs:
        """Pair each set with all centres that can be nearest, or tied, for one of its points.

        ``constant_sq_dists`` are added to the centres' squared distances. A centre is pruned if the
        one nearest to the midpoint is closer everywhere in the bounding sphere or box.
        """
        sq_norms = _squared_norms(centres)
        margins = self.middles @ (-2 * centres.T)
        margins += (sq_norms + constant_sq_dists) * (1 - _SLACK)
        nearest = margins.argmin(axis=1)
        max_dists = (
            np.sqrt(_squared_norms(self.middles))
            + np.sqrt(sq_norms + constant_sq_dists)[nearest]
            + self.radii
        )
        tolerances = (tie + 4 * _SLACK) * np.square(max_dists) + _TINY
        margins -= (margins[np.arange(len(margins)), nearest] + tolerances)[:, None]

        used = np.flatnonzero(np.bincount(nearest))
        centre_sq_dists = (sq_norms[used, None] + sq_norms) * (
            1 + _SLACK
        ) - 2 * centres[used] @ centres.T
        thresholds = np.sqrt(centre_sq_dists + _TINY)[used.searchsorted(nearest)]
        thresholds *= 2 * self.radii[:, None]
        set_ids, centre_ids = np.divmod(
            np.flatnonzero(margins <= thresholds), len(centres)
        )
        if len(set_ids) * centres.shape[1] > _MAX_TABLE_VALUES:
            return set_ids, centre_ids
        abs_diffs = np.abs(
            centres.take(centre_ids, 0) - centres.take(nearest[set_ids], 0)
        )
        is_candidate = margins[set_ids, centre_ids] <= 2 * np.einsum(
            "ij,ij->i", abs_diffs, self.halves.take(set_ids, 0)
        )
        return set_ids[is_candidate], centre_ids[is_candidate]


@dataclass(frozen=True)
class Tiles:
    """Tiled weighted points. Only ``varying`` features differ from the reference point ``usual``.

    For each tile, ``terms`` holds a row of ones and a row per varying feature, and ``sums`` holds
    their weighted sums. Partial tiles are padded by repeating a point with weight 0. ``halves``
    (box half-widths) and ``radii`` bound the scaled offsets from a tile's midpoint. A pass decodes
    only the tiles it scans.
    """

    usual: np.ndarray
    varying: np.ndarray
    middles: np.ndarray
    halves: np.ndarray
    radii: np.ndarray
    sums: np.ndarray
    tiled_weights: DictionaryEncoded
    terms: DictionaryEncoded
    scale: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, weights: np.ndarray, scale: Scale
    ) -> tuple[Tiles, np.ndarray]:
        """Partition ``points`` into tiles; return the tiles and the point indexes in tile order."""
        scale = np.broadcast_to(scale, points.shape[1])
        is_varying = (points != points[0]).any(axis=0)
        varying = np.flatnonzero(is_varying) if is_varying.any() else np.arange(1)
        values = points.take(varying, 1)
        with np.errstate(over="ignore", invalid="ignore"):
            indexes = _split_into_tiles(values, scale[varying])
            is_filled = indexes >= 0
            terms = np.ones((len(indexes), 1 + len(varying), _TILE_POINTS))
            terms[:, 1:] = values.take(
                np.where(is_filled, indexes, indexes[:, :1]), 0
            ).mT
        tiles = cls._bound(
            points[0], varying, weights[indexes] * is_filled, terms, scale
        )
        return tiles, indexes[is_filled]

    def rescaled(self, offsets: np.ndarray, factors: np.ndarray) -> Tiles:
        """Return ``(points - offsets) * factors``, preserving the tiling and point order."""
        terms = self.terms.whole().copy()
        reference = (self.usual - offsets) * factors
        terms[:, 1:] -= offsets[self.varying, None]
        terms[:, 1:] *= factors[self.varying, None]
        weights = self.tiled_weights.whole()
        return self._bound(
            reference, self.varying, weights, terms, np.ones(len(reference))
        )

    @classmethod
    def _bound(
        cls,
        reference: np.ndarray,
        varying: np.ndarray,
        tiled_weights: np.ndarray,
        terms: np.ndarray,
        scale: np.ndarray,
    ) -> Tiles:
        with np.errstate(over="ignore", invalid="ignore"):
            sums = (terms @ tiled_weights[..., None])[..., 0]
            midpoints = terms[:, 1:].min(axis=2) / 2 + terms[:, 1:].max(axis=2) / 2
            offsets = terms[:, 1:] - midpoints[..., None]
            offsets *= scale[varying, None]
            half_widths = np.abs(offsets, out=offsets).max(axis=2)
            radii = (
                np.sqrt(np.einsum("tfp,tfp->tp", offsets, offsets).max(axis=1)) + _TINY
            )
        encoded = DictionaryEncoded.of(tiled_weights), DictionaryEncoded.of(terms)
        return cls(
            reference, varying, midpoints, half_widths, radii, sums, *encoded, scale
        )

    def to_numbers(self) -> np.ndarray:
        """Serialize every field except ``scale`` to a flat array of doubles."""
        weights = self.tiled_weights.to_numbers()
        terms = self.terms.to_numbers()
        sizes = len(self.usual), len(self.varying), len(self.radii), len(weights)
        summary = (
            self.usual,
            self.varying,
            self.middles,
            self.halves,
            self.radii,
            self.sums,
        )
        return np.concatenate([sizes, *summary, weights, terms], axis=None)

    @classmethod
    def from_numbers(cls, serialized: np.ndarray, scale: Scale) -> Tiles:
        """Deserialize the output of ``to_numbers`` without copying."""
        width, n_varying, n_tiles, n_weights = map(int, serialized[:4])
        lengths = n_tiles * np.array([n_varying, n_varying, 1, 1 + n_varying])
        ends = np.cumsum([width, n_varying, *lengths, n_weights])
        reference, varying, *per_tile, weights, terms = np.split(serialized[4:], ends)
        midpoints, half_widths, radii, sums = (
            part.reshape(n_tiles, -1) for part in per_tile
        )
        summary = (
            reference,
            varying.astype(np.intp),
            midpoints,
            half_widths,
            radii[:, 0],
            sums,
        )
        weights = DictionaryEncoded.from_numbers(weights, (n_tiles, _TILE_POINTS))
        terms = DictionaryEncoded.from_numbers(terms, (n_tiles, -1, _TILE_POINTS))
        return cls(*summary, weights, terms, np.broadcast_to(scale, width))

    @cached_property
    def weights(self) -> np.ndarray:
        """The weight of each point."""
        return self.tiled_weights.whole()[self._filled]

    def points(self, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return all points, or those in ``rows``."""
        return self._widen(self._values[rows])

    def nearest(self, centres: np.ndarray, tie: float = 0.0) -> np.ndarray:
        """Return the index of each point's nearest centre, matching ``PointBlock.nearest``."""
        if (pairs := self._rivals(centres, tie)) is None:
            return self._block.nearest(centres, tie=tie)
        clusters = np.empty(self._filled.shape, np.intp)
        clusters[:] = pairs[1][np.diff(pairs[0], prepend=-1) > 0, None]
        for tiles, candidates, _, is_nearest in self._contests(pairs, centres, tie):
            clusters[tiles] = np.einsum("tr,trp->tp", candidates, is_nearest)
        return clusters[self._filled]

    def assign(self, centres: np.ndarray, tie: float = 0.0) -> Matches:
        """Return each point's nearest centre and its squared distance to it."""
        clusters = self.nearest(centres, tie)
        differences = centres.take(self.varying, 1).take(clusters, 0)
        differences -= self._values
        differences *= self.scale[self.varying]
        return clusters, _squared_norms(differences) + self._heights(centres)[clusters]

    def add_up(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """Return the total weight, followed by the weighted point sum, for each of ``k`` clusters.

        Tiles whose points all belong to one cluster use their precomputed sums.
        """
        starts = self._sizes.cumsum() - self._sizes
        is_single_cluster = np.minimum.reduceat(
            clusters, starts
        ) == np.maximum.reduceat(clusters, starts)
        totals = self._table(
            clusters[starts[is_single_cluster]], self.sums[is_single_cluster], k
        )
        if len(remaining := np.flatnonzero(np.repeat(~is_single_cluster, self._sizes))):
            totals += self._table(
                clusters[remaining], self._weighted.take(remaining, 0), k
            )
        return totals

    def totals(self, centres: np.ndarray, tie: float = 0.0) -> np.ndarray:
        """Aggregate points by nearest centre as in ``add_up``, using tile sums where possible."""
        return self.totals_of_each([centres], tie)[0]

    def totals_of_each(
        self, models: Sequence[np.ndarray], tie: float = 0.0
    ) -> list[np.ndarray]:
        """Compute ``totals`` for several sets of centres.

        One set has too few ambiguous tiles to justify the per-batch overhead, so sets share batches.
        """
        totals, pending, n_pairs = {}, {}, 0
        for model_id, centres in enumerate(models):
            if (pairs := self._rivals(centres, tie)) is None:
                clusters = self._block.nearest(centres, tie=tie)
                totals[model_id] = self._table(clusters, self._weighted, len(centres))
            else:
                pending[model_id], n_pairs = (centres, pairs), n_pairs + len(pairs[0])
            is_full = n_pairs * len(self.varying) >= _FACTORS_AT_ONCE
            if pending and (is_full or model_id == len(models) - 1):
                totals.update(
                    zip(pending, self._joint_totals(*zip(*pending.values()), tie))
                )
                pending, n_pairs = {}, 0
        return [totals[model_id] for model_id in range(len(models))]

    def _joint_totals(
        self, models: Sequence[np.ndarray], model_pairs: Sequence[Pairs], tie: float
    ) -> list[np.ndarray]:
        """Aggregate all ``models`` in one pass, offsetting tile and centre ids to keep them unique."""
        centres = np.vstack(models)
        n_tiles = len(self.radii)
        offsets = np.cumsum([0, *map(len, models[:-1])])
        tile_ids = np.concatenate(
            [pairs[0] + i * n_tiles for i, pairs in enumerate(model_pairs)]
        )
        centre_ids = np.concatenate(
            [pairs[1] + offset for offset, pairs in zip(offsets, model_pairs)]
        )
        unambiguous = np.flatnonzero(np.bincount(tile_ids)[tile_ids] == 1)
        clusters = [centre_ids[unambiguous]]
        sums = [self.sums.take(tile_ids[unambiguous] % n_tiles, 0)]
        for tiles, candidates, terms, is_nearest in self._contests(
            (tile_ids, centre_ids), centres, tie
        ):
            assigned_weights = is_nearest.astype(float)
            assigned_weights *= self.tiled_weights.take(tiles)[:, None]
            clusters.append(candidates.ravel())
            sums.append((assigned_weights @ terms.mT).reshape(candidates.size, -1))
        totals = self._table(
            np.concatenate(clusters), np.concatenate(sums), len(centres)
        )
        return np.split(totals, offsets[1:])

    @cached_property
    def _filled(self) -> np.ndarray:
        return self.tiled_weights.whole() > 0

    @cached_property
    def _sizes(self) -> np.ndarray:
        return self._filled.sum(axis=1)

    @cached_property
    def _values(self) -> np.ndarray:
        return self.terms.whole()[:, 1:].mT[self._filled]

    @cached_property
    def _weighted(self) -> np.ndarray:
        return np.column_stack([self.weights, self._values * self.weights[:, None]])

    @cached_property
    def _block(self) -> PointBlock:
        return PointBlock(np.asfortranarray(self.points()), self.scale)

    @cached_property
    def _is_moderate(self) -> bool:
        return all(
            map(_is_moderate, (self.usual, self.middles, self.radii, self.scale))
        )

    @cached_property
    def _origin(self) -> np.ndarray:
        return np.median(self.middles[:: len(self.middles) // 32 + 1], axis=0)

    @cached_property
    def _bounds(self) -> tuple[_Bounds, _Bounds]:
        """The per-tile and overall bounds, scaled and relative to ``_origin``."""
        midpoints = (self.middles - self._origin) * self.scale[self.varying]
        tile_bounds = _Bounds(midpoints, self.halves, self.radii)
        return tile_bounds, tile_bounds.merged()

    def _widen(self, values: np.ndarray) -> np.ndarray:
        points = np.tile(self.usual, (len(values), 1))
        points[:, self.varying] = values
        return points

    def _heights(self, centres: np.ndarray) -> np.ndarray:
        """Return the constant features' contribution to each centre's squared distances."""
        differences = (centres - self.usual) * self.scale
        differences[:, self.varying] = 0
        return _squared_norms(differences)

    def _table(self, clusters: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
        """Sum ``terms`` by cluster in row order, covering all features in one pass."""
        used, n_terms = np.flatnonzero(counts := np.bincount(clusters)), terms.shape[1]
        offsets = (np.cumsum(counts > 0) - 1) * n_terms
        flat_indexes = offsets[clusters, None] + np.arange(n_terms)
        sums = np.bincount(flat_indexes.ravel(), terms.ravel()).reshape(-1, n_terms)
        totals = np.zeros((k, 1 + len(self.usual)))
        totals[used] = np.outer(sums[:, 0], np.append(1, self.usual))
        totals[used[:, None], 1 + self.varying] = sums[:, 1:]
        return totals

    def _rivals(self, centres: np.ndarray, tie: float) -> Pairs | None:
        """Return sorted (tile, candidate) pairs, or None if brute force is cheaper or safer."""
        if not (self._is_moderate and _is_moderate(centres)):
            return None
        (tile_bounds, overall_bounds), n_tiles, constant_sq_dists = (
            self._bounds,
            len(self.radii),
            self._heights(centres),
        )
        shifted = (centres.take(self.varying, 1) - self._origin) * self.scale[
            self.varying
        ]
        _, candidates = overall_bounds.rivals(shifted, constant_sq_dists, tie)
        if n_tiles * len(candidates) > _MAX_TABLE_VALUES:
            return None
        tile_ids, candidate_indexes = tile_bounds.rivals(
            shifted[candidates], constant_sq_dists[candidates], tie
        )
        break_even_pairs = n_tiles * (1 + len(centres) / _COST_OF_A_RIVAL)
        if len(tile_ids) > min(break_even_pairs, _MAX_TABLE_VALUES / len(self.varying)):
            return None
        return tile_ids, candidates[candidate_indexes]

    def _contests(
        self, pairs: Pairs, centres: np.ndarray, tie: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (tile ids, candidates, terms, assignment mask) for tiles with several candidates.

        A matrix product scores the candidates. Where rounding error or a tie could change the
        result, the closest ones are compared again by exact distance. Tile ids wrap around modulo
        the number of tiles, so the same tile can be evaluated once per model.
        """
        counts = np.bincount(pairs[0])
        ambiguous_tiles = np.flatnonzero(counts > 1)
        if not len(ambiguous_tiles):
            return
        ambiguous_pairs = np.flatnonzero(counts[pairs[0]] > 1)
        n_tiles = len(self.radii)
        tile_ids = pairs[0][ambiguous_pairs] % n_tiles
        centre_ids = pairs[1][ambiguous_pairs]
        counts = counts[ambiguous_tiles]
        ambiguous_tiles = ambiguous_tiles % n_tiles
        starts = counts.cumsum() - counts
        coefficients, tolerances = self._factors(
            (tile_ids, centre_ids), starts, centres, tie
        )
        for batch, n_slots in _batch_by_candidate_count(counts, coefficients.shape[1]):
            tiles = ambiguous_tiles[batch]
            slots = np.arange(n_slots)
            pair_indexes = np.where(
                slots < counts[batch, None], starts[batch, None] + slots, -1
            )
            candidates = centre_ids[pair_indexes]
            terms = self.terms.take(tiles)
            scores = coefficients.take(pair_indexes, 0) @ terms
            is_nearest = (
                scores <= (scores.min(axis=1) + tolerances[batch, None])[:, None]
            )
            if np.count_nonzero(is_nearest) > len(tiles) * _TILE_POINTS:
                tile_pos, point_pos = np.nonzero(is_nearest.sum(axis=1) > 1)
                points = self._widen(terms[tile_pos, 1:, point_pos])
                is_tied = is_nearest[tile_pos, :, point_pos]
                exact_sq_dists = np.full(is_tied.shape, np.inf)
                for slot in np.flatnonzero(is_tied.any(axis=0)):
                    mask = is_tied[:, slot]
                    tied_centres = centres[candidates[tile_pos[mask], slot]]
                    exact_sq_dists[mask, slot] = squared_distances(
                        points[mask], tied_centres, self.scale
                    )
                is_nearest[tile_pos, :, point_pos] = (
                    slots == argmin_with_tolerance(exact_sq_dists, tie)[:, None]
                )
            yield tiles, candidates, terms, is_nearest

    def _factors(
        self, pairs: Pairs, starts: np.ndarray, centres: np.ndarray, tie: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-pair coefficients that map terms to scores, and per-tile score tolerances.

        ``starts`` holds the offset of each tile's first pair. The last coefficient row is a sentinel
        for padding slots and never scores lowest.
        """
        (tile_ids, centre_ids), scale = pairs, self.scale[self.varying]
        midpoints = self.middles.take(tile_ids, 0)
        offsets = (
            centres.take(self.varying, 1).take(centre_ids, 0) - midpoints
        ) * scale
        sq_dists = _squared_norms(offsets) + self._heights(centres)[centre_ids]
        offsets *= -2 * scale
        coefficients = np.zeros((len(tile_ids) + 1, 1 + len(scale)))
        coefficients[:, 0] = np.append(
            sq_dists - np.einsum("ij,ij->i", offsets, midpoints), _HUGE**5
        )
        coefficients[:-1, 1:] = offsets

        max_dists = (
            np.sqrt(np.maximum.reduceat(sq_dists, starts))
            + self.radii[tile_ids[starts]]
        )
        magnitude = np.sqrt(_squared_norms(midpoints[starts] * scale)) + max_dists
        relative_error = 8 * (len(self.usual) + 8) * np.finfo(float).eps
        return (
            coefficients,
            max_dists * (tie * max_dists + relative_error * magnitude) + _TINY,
        )


def _batch_by_candidate_count(
    counts: np.ndarray, n_terms: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield small batches of tiles with similar candidate ``counts``, each with its padded count."""
    prev_slots, max_count = 1, counts.max()
    while prev_slots < max_count:
        n_slots = min(prev_slots + 1 if prev_slots < 3 else 2 * prev_slots, max_count)
        bucket = np.flatnonzero((counts > prev_slots) & (counts <= n_slots))
        for chunk in chunk_slices(
            len(bucket), _SCORES_AT_ONCE // (_TILE_POINTS * (n_slots + n_terms)) + 1
        ):
            yield bucket[chunk], n_slots
        prev_slots = n_slots


def _split_into_tiles(points: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Group nearby ``points`` into tiles; return a row of indexes per tile, padded with -1."""
    tiles, pending = [], [np.arange(len(points))]
    while pending:
        rows = pending.pop()
        if len(rows) <= _TILE_POINTS:
            tiles.append(rows)
        else:
            pending += _bisect_widest_feature(points, rows, scale)
    indexes = np.full((len(tiles), _TILE_POINTS), -1)
    for tile, rows in zip(indexes, tiles):
        tile[: len(rows)] = rows
    return indexes


def _bisect_widest_feature(
    points: np.ndarray, rows: np.ndarray, scale: np.ndarray
) -> list[np.ndarray]:
    """Split ``rows`` at their widest feature's midpoint, or at a tile boundary for small inputs."""
    sample = points.take(rows[:: len(rows) // _POINTS_TO_CHOOSE_A_CUT + 1], 0).T.copy()
    low, high = sample.min(axis=1), sample.max(axis=1)
    widest = ((high - low) * scale).argmax()
    values = points[:, widest][rows]
    is_low = values <= low[widest] / 2 + high[widest] / 2
    n_low = np.count_nonzero(is_low)
    min_size = max(_TILE_POINTS, len(rows) // _POINTS_TO_CHOOSE_A_CUT)
    if len(rows) > _FULL_TILES_UP_TO and min_size <= 2 * min(n_low, len(rows) - n_low):
        return [rows[is_low], rows[~is_low]]
    split_index = (
        round(max(min(n_low, len(rows) - min_size), min_size) / _TILE_POINTS)
        * _TILE_POINTS
    )
    rows = rows[values.argpartition(split_index)]
    return [rows[:split_index], rows[split_index:]]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _is_moderate(values: np.ndarray) -> bool:
    return bool(np.abs(values).max() < _HUGE)
