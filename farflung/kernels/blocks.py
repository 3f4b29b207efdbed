"""``mapInArrow`` kernels for K-means passes over cached blocks of points.

A *totals* row is an additive partial aggregate for one cluster: the point count, the sums of
squared and unsquared distances to the centre, and then the sum of each coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farflung.kernels.geometry import (
    Matches,
    Scale,
    update_best_matches,
    squared_distances,
)
from farflung.kernels.packing import Batches, iter_stored_rows, load_tiles
from farflung.kernels.reading import as_lists
from farflung.kernels.tiles import Tiles
from farflung.kernels.tops import RunningTopN

NUM_LEADING_TOTALS = 3


class Centres(NamedTuple):
    """Cluster centres for the points of one ``group``; see ``TIE_TOLERANCE`` for ``tie``.

    For a slice of a larger model, cluster ids start at ``first``, and assignment resumes from the
    matches that ``search`` stored in the blocks for earlier slices.
    """

    coordinates: np.ndarray
    group: int = 0
    tie: float = 0.0
    first: int = 0


class _UnpackedBlock(NamedTuple):
    """A stored block ``row`` and its deserialized, weighted points."""

    row: dict
    tiles: Tiles

    def assign(self, model: Centres) -> Matches:
        best = None
        if model.first:
            best = np.frombuffer(self.row["clusters"], np.intp), np.frombuffer(
                self.row["sq_dists"]
            )
        clusters, sq_dists = self.tiles.assign(model.coordinates, model.tie)
        return update_best_matches(best, (clusters + model.first, sq_dists), model.tie)

    def sums(self, models: Mapping[int, Centres]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (model id, cluster totals) for unsliced ``models``, with distance sums set to 0."""
        for tie in {model.tie for model in models.values()}:
            centres = {
                model_id: m.coordinates
                for model_id, m in models.items()
                if m.tie == tie
            }
            for model_id, sums in zip(
                centres, self.tiles.totals_of_each(list(centres.values()), tie)
            ):
                yield model_id, np.hstack(
                    [sums[:, :1], np.zeros((len(sums), 2)), sums[:, 1:]]
                )

    def totals(self, model: Centres) -> np.ndarray:
        """Return a totals row for each cluster."""
        (clusters, sq_dists), k = self.assign(model), model.first + len(
            model.coordinates
        )
        totals = np.insert(self.tiles.add_up(clusters, k), [1, 1], 0, axis=1)
        totals[:, 1] = np.bincount(clusters, self.tiles.weights * sq_dists, k)
        totals[:, 2] = np.bincount(clusters, self.tiles.weights * np.sqrt(sq_dists), k)
        return totals

    def terms(self) -> np.ndarray:
        """Return each point's contribution to its cluster totals, one point per column."""
        points = self.tiles.points()
        weights = self.tiles.weights
        terms = np.zeros((NUM_LEADING_TOTALS + points.shape[1], len(weights)))
        terms[0] = weights
        np.multiply(points.T, weights, out=terms[NUM_LEADING_TOTALS:])
        return terms

    def measure(self, model: Centres, terms: np.ndarray) -> Matches:
        """Assign points to clusters and write their weighted distances into ``terms`` in place."""
        clusters, sq_dists = self.assign(model)
        terms[1], terms[2] = terms[0] * sq_dists, terms[0] * np.sqrt(sq_dists)
        return clusters, sq_dists


def search(batches: Batches, model: Centres, scale: Scale) -> Batches:
    """Store in each block its points' best matches across this and all earlier model slices."""
    for block in _unpack_blocks(batches, scale):
        clusters, sq_dists = (values.tobytes() for values in block.assign(model))
        row = block.row | {
            name: bytes(block.row[name]) for name in ("payload", "hashes")
        }
        yield pa.RecordBatch.from_pylist(
            [row | {"clusters": clusters, "sq_dists": sq_dists}]
        )


def tally(
    batches: Batches, models: Mapping[int, Centres], scale: Scale, measure: bool
) -> Batches:
    """Aggregate a partition by model and cluster; distance sums may be 0 unless ``measure``."""
    totals_by_model: dict[int, np.ndarray] = {}
    for block in _unpack_blocks(batches, scale):
        in_group = {
            i: model for i, model in models.items() if model.group == block.row["group"]
        }
        sums_only = {
            i: model for i, model in in_group.items() if not (measure or model.first)
        }
        with_dists = (
            (i, block.totals(model))
            for i, model in in_group.items()
            if i not in sums_only
        )
        for model_id, totals in chain(block.sums(sums_only), with_dists):
            totals_by_model[model_id] = totals_by_model.get(model_id, 0) + totals
    for model_id, totals in totals_by_model.items():
        nonempty = np.flatnonzero(totals[:, 0])
        yield _build_totals_batch(model_id, nonempty, totals[nonempty])


def tally_near(
    batches: Batches,
    models: Mapping[int, Centres],
    scale: Scale,
    top_n: int,
    margin: float,
) -> Batches:
    """Like ``tally`` for model 0, but emit the partition's farthest points as separate rows.

    Outlier candidates are buffered and aggregated only once more distant points rule them out.
    """
    model, top = models[0], RunningTopN(top_n)
    k = model.first + len(model.coordinates)
    width = NUM_LEADING_TOTALS + model.coordinates.shape[1]
    totals = np.zeros((k, width))
    candidates = np.empty((width, 0)), np.empty(0, np.intp), np.empty(0)
    for block in _unpack_blocks(batches, scale):
        terms = block.terms()
        clusters, sq_dists = block.measure(model, terms)
        threshold = margin * top.floor(sq_dists)
        terms, clusters, sq_dists = map(
            np.hstack, zip(candidates, (terms, clusters, sq_dists))
        )
        is_candidate = sq_dists >= threshold
        totals += _sum_by_cluster(terms[:, ~is_candidate], clusters[~is_candidate], k)
        candidates = (
            terms[:, is_candidate],
            clusters[is_candidate],
            sq_dists[is_candidate],
        )
    yield _build_totals_batch(0, candidates[1], candidates[0].T, sq_dist=candidates[2])
    nonempty = np.flatnonzero(totals[:, 0])
    yield _build_totals_batch(
        0, nonempty, totals[nonempty], sq_dist=pa.nulls(len(nonempty), pa.float64())
    )


def farthest(
    batches: Batches, models: Mapping[int, Centres], scale: Scale, top_n: int
) -> Batches:
    """Emit a partition's ``top_n`` largest squared distances for model 0, including duplicates."""
    model, top_sq_dists = models[0], np.empty(0)
    for block in _unpack_blocks(batches, scale):
        clusters, sq_dists = block.assign(model)
        top_idx = sq_dists.argsort()[-top_n:]
        # Use the same summation as scoring, so a duplicate of the threshold row cannot exceed it.
        in_slice = top_idx[clusters[top_idx] >= model.first]
        centres = model.coordinates[clusters[in_slice] - model.first]
        sq_dists[in_slice] = squared_distances(
            block.tiles.points(in_slice), centres, scale
        )
        counts = np.minimum(block.tiles.weights[top_idx], top_n).astype(int)
        top_sq_dists = np.sort(
            np.append(top_sq_dists, sq_dists[top_idx].repeat(counts))
        )[-top_n:]
    yield pa.record_batch({"sq_dist": top_sq_dists})


def draw(
    batches: Batches,
    models: Mapping[int, Centres],
    scale: Scale,
    quotas: Sequence[np.ndarray],
    seeds: Sequence[Sequence[int]],
) -> Batches:
    """Sample a partition's points into each cluster's quota of slots, weighted by squared distance.

    Each point gets a slot and a sampling key (``time``): an exponential variate divided by its
    squared distance. Both derive from its hash, so they are identical for duplicates. The point
    with the smallest key in each slot is selected.
    """
    samples: dict[int, tuple[np.ndarray, ...]] = {}
    for block in _unpack_blocks(batches, scale):
        for model_id, model in models.items():
            if model.group == block.row["group"]:
                clusters, sq_dists = block.assign(model)
                n_slots = quotas[model_id][clusters]
                slot_rand, key_rand = _hashes_to_uniform(
                    np.frombuffer(block.row["hashes"]), seeds[model_id]
                )
                slots = quotas[model_id].cumsum()[clusters] - (
                    slot_rand * n_slots
                ).astype(int)
                eligible = np.flatnonzero((n_slots > 0) & (sq_dists > 0))
                slots = slots[eligible]
                keys = -np.log(key_rand[eligible]) / sq_dists[eligible]
                min_keys = np.full(quotas[model_id].sum() + 1, np.inf)
                np.minimum.at(min_keys, slots, keys)
                is_min = keys == min_keys[slots]
                candidates = (
                    slots[is_min],
                    keys[is_min],
                    block.tiles.points(eligible[is_min]),
                )
                if model_id in samples:
                    candidates = tuple(
                        map(np.concatenate, zip(samples[model_id], candidates))
                    )
                order = np.lexsort((candidates[1], candidates[0]))
                selected = order[np.diff(candidates[0][order], prepend=-1) != 0]
                samples[model_id] = tuple(values[selected] for values in candidates)
    for model_id, (slots, keys, points) in samples.items():
        id_columns = {"model": np.full(len(slots), model_id), "slot": slots}
        yield pa.record_batch(id_columns | {"time": keys, "point": as_lists(points)})


def _unpack_blocks(batches: Batches, scale: Scale) -> Iterator[_UnpackedBlock]:
    return (
        _UnpackedBlock(row, load_tiles(row, scale)) for row in iter_stored_rows(batches)
    )


def _hashes_to_uniform(hashes: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Map each hash to two independent uniform values in the open interval (0, 1)."""
    factors = np.random.default_rng(seed).integers(
        0, 1 << 64, (2, 2, 1), np.uint64
    ) | np.uint64(1)
    mixed = hashes.astype(np.uint64) * factors[0]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * factors[1]
    return ((mixed >> np.uint64(12)) + 0.5) / (1 << 52)


def _sum_by_cluster(terms: np.ndarray, clusters: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([np.bincount(clusters, term, k) for term in terms])


def _build_totals_batch(
    model: int, clusters: np.ndarray, totals: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    id_columns = {"model": np.full(len(clusters), model), "cluster": clusters}
    return pa.record_batch({**id_columns, "totals": as_lists(totals), **extra_columns})
