"""Arrow UDF kernels that assign each row to its nearest centre."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from farflung.kernels.geometry import PointBlock, Scale, squared_distances
from farflung.kernels.reading import PointReader
from farflung.kernels.tops import RunningTopN

MATCH_TYPE = "struct<cluster: int, sq_dist: double>"
MATCHES_TYPE = "array<struct<model: int, cluster: int, sq_dist: double>>"
SEPARATION_TYPE = "struct<cluster: int, own: double, other: double>"

_GUIDES_PER_BATCH = 32


def match(lists: pa.Array, reader: PointReader, centres: np.ndarray) -> pa.Array:
    """Find each point's nearest centre, returning null for null vectors."""
    matches = _to_match_array(*reader.block(lists).assign(centres))
    if not lists.null_count:
        return matches
    is_valid = lists.is_valid().to_numpy(zero_copy_only=False)
    return matches.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def match_partly(lists: pa.Array, reader: PointReader, centres: np.ndarray) -> pa.Array:
    """Find nearest centres ignoring missing features, grouping points by missing-value pattern."""
    points = (
        lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), reader.width)
    )
    patterns, pattern_ids = np.unique(~np.isnan(points), axis=0, return_inverse=True)
    clusters = np.empty(len(points), np.intp)
    sq_dists = np.empty(len(points))
    for i, feature_mask in enumerate(patterns):
        block = PointBlock(
            np.nan_to_num(points[pattern_ids == i]), reader.scale * feature_mask
        )
        clusters[pattern_ids == i], sq_dists[pattern_ids == i] = block.assign(centres)
    indices = pa.array(np.arange(len(points)), mask=np.isnan(points).all(axis=1))
    return _to_match_array(clusters, sq_dists).take(indices)


def match_each(
    lists: pa.Array,
    reader: PointReader,
    models: Mapping[int, np.ndarray],
    top: RunningTopN | None,
) -> pa.Array:
    """List each point's nearest centre per model; with ``top``, keep only top-N candidates."""
    points, rows = reader.points(lists), slice(None)
    if top and top.bar is not None:
        rows = _may_reach_threshold(points, reader.scale, models, top.bar)
    assignments = zip(
        *map(PointBlock(points[rows], reader.scale).assign, models.values())
    )
    clusters, sq_dists = map(np.column_stack, assignments)
    keep_mask = (
        sq_dists >= top.floor(sq_dists) if top else np.ones(sq_dists.shape, bool)
    )
    model_ids = np.broadcast_to(np.array(list(models), np.int32), keep_mask.shape)
    fields = [
        model_ids[keep_mask],
        clusters[keep_mask].astype(np.int32),
        sq_dists[keep_mask],
    ]
    matches = pa.StructArray.from_arrays(fields, ["model", "cluster", "sq_dist"])
    lengths = np.zeros(len(points), np.intp)
    lengths[rows] = keep_mask.sum(axis=1)
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), matches)


def _may_reach_threshold(
    points: np.ndarray,
    scale: Scale,
    models: Mapping[int, np.ndarray],
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a mask of the points whose squared distance may reach any model's threshold.

    The distance to any centre is an upper bound on the distance to the nearest one. A few pivots
    are sampled from the batch, and each point is bounded using its nearest pivot's centre.
    """
    mask = np.zeros(len(points), bool)
    if len(points):
        pivots = PointBlock(points[:: len(points) // _GUIDES_PER_BATCH + 1], scale)
        nearest_pivot = PointBlock(points, scale).nearest(pivots.points)
        for centres, threshold in zip(models.values(), thresholds):
            pivot_centres = centres[pivots.nearest(centres)].take(nearest_pivot, 0)
            mask |= ~(squared_distances(points, pivot_centres, scale) < threshold)
    return mask


def match_in_group(
    lists: pa.Array,
    groups: pa.Array,
    reader: PointReader,
    models: Mapping[int, np.ndarray],
) -> pa.Array:
    """Find each point's nearest centre using its group's model."""
    points = reader.points(lists)
    keys = groups.to_numpy()
    clusters = np.empty(len(keys), np.intp)
    sq_dists = np.empty(len(keys))
    for key in np.unique(keys):
        mask = keys == key
        clusters[mask], sq_dists[mask] = PointBlock(points[mask], reader.scale).assign(
            models[key]
        )
    return _to_match_array(clusters, sq_dists)


def separation(
    lists: pa.Array,
    reader: PointReader,
    centres: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> pa.Array:
    """Return each point's cluster and mean squared distances to it and the nearest other cluster.

    The mean squared distance to a cluster's rows is the squared distance to their mean plus their
    variance. Adding a coordinate (0 for points, the standard deviation for means) reduces this to
    an ordinary squared distance.
    """
    block = reader.block(lists)
    clusters = block.nearest(centres)
    intra = (
        squared_distances(block.points, means[clusters], block.scale)
        + variances[clusters]
    )
    augmented_scale = np.append(np.full(reader.width, block.scale), 1.0)
    augmented = PointBlock(np.pad(block.points, ((0, 0), (0, 1))), augmented_scale)
    _, inter = augmented.assign(
        np.column_stack([means, np.sqrt(variances)]), barred=clusters
    )
    fields = [clusters.astype(np.int32), intra, inter]
    return pa.StructArray.from_arrays(fields, ["cluster", "own", "other"])


def _to_match_array(clusters: np.ndarray, sq_dists: np.ndarray) -> pa.StructArray:
    fields = [clusters.astype(np.int32), sq_dists]
    return pa.StructArray.from_arrays(fields, ["cluster", "sq_dist"])
