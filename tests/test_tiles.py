"""Test that tiled nearest-centre search matches brute force while checking far fewer centres."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import array, col, rand

from farflung.kernels import blocks
from farflung.kernels.blocks import Centres
from farflung.kernels.geometry import TIE_TOLERANCE, PointBlock, argmin_with_tolerance
from farflung.kernels.reading import PointReader
from farflung.kernels.tiles import Tiles
from farflung.operators.nearest import VectorColumn
from farflung.operators.points import packed_points
from tests.test_geometry import VALUES, pairwise_squared_distances


def assert_matches_brute_force(points, centres, scale=1.0, tie=0.0):
    weights = np.arange(len(points)) % 3 + 1.0
    original_tiles, order = Tiles.of(points, weights, scale)
    tiles = Tiles.from_numbers(original_tiles.to_numbers(), scale)
    assert sorted(order) == list(range(len(points)))
    points, weights = points[order], weights[order]
    assert np.array_equal(tiles.points(), points) and np.array_equal(
        tiles.weights, weights
    )

    distances = pairwise_squared_distances(points, centres, scale)
    expected = argmin_with_tolerance(distances, tie)
    clusters, sq_dists = tiles.assign(centres, tie)
    assert np.array_equal(clusters, expected)
    assert np.allclose(
        sq_dists, distances[np.arange(len(points)), expected], 1e-14, 1e-300
    )

    terms = np.column_stack([weights, points * weights[:, None]])
    membership = expected == np.arange(len(centres))[:, None]
    for totals in (tiles.totals(centres, tie), tiles.add_up(clusters, len(centres))):
        assert np.all(
            np.abs(totals - membership @ terms) <= 1e-12 * (membership @ np.abs(terms))
        )


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    points=arrays(float, (6, 3), elements=VALUES),
    centres=arrays(float, (5, 3), elements=VALUES),
    scale=arrays(float, 3, elements=st.sampled_from([0.0, 1e-9, 1 / 3, 1.0])),
    offset=st.sampled_from([0.0, 2e7, 1e15]),
)
def test_search_is_exact_for_any_magnitudes(points, centres, scale, offset):
    distant_centres = np.full((30, 3), 1e50)
    assert_matches_brute_force(
        points + offset, np.vstack([centres + offset, distant_centres]), scale
    )


@pytest.mark.parametrize("tie", [0.0, TIE_TOLERANCE])
@pytest.mark.parametrize(
    ("step", "offset"), [(1, 0), (0.1, 2e7), (1, 1e15), (1e-170, 0)]
)
def test_ties_resolve_to_lowest_centre_index(step, offset, tie):
    grid = np.indices((90, 90, 1)).reshape(3, -1).T * float(step) + offset
    centres = np.random.default_rng(0).permutation(grid)[:150] + [0, 0, step]
    assert_matches_brute_force(
        grid, np.vstack([centres, centres[:9]]), np.array([1, 1 / 3, 2]), tie
    )


@pytest.mark.parametrize("width", [1, 3, 40])
def test_search_handles_heavy_tails_and_sparse_features(width):
    rng = np.random.default_rng(width)
    nonzero_mask = rng.random((20_000, width)) < 4 / np.arange(1, width + 1) ** 2
    points = rng.standard_cauchy(nonzero_mask.shape) * nonzero_mask
    assert_matches_brute_force(points, points[:200] + 0.01, tie=TIE_TOLERANCE)


def test_cluster_aggregation_avoids_exhaustive_search(spark, monkeypatch):
    df = spark.range(0, 30_000, 1, 1).select(array(rand(1), rand(2)).alias("point"))
    with packed_points(df, VectorColumn(col("point"), PointReader(2))) as points:
        batches = points.blocks.toArrow().to_batches()
    vectors = np.array(df.toArrow()["point"].to_pylist())
    expected = np.bincount(PointBlock(vectors).nearest(vectors[:200]))

    monkeypatch.setattr(
        PointBlock, "nearest", lambda *_, **__: pytest.fail("searched all centres")
    )
    (totals,) = blocks.tally(batches, {0: Centres(vectors[:200])}, 1.0, measure=False)
    assert [row[0] for row in totals["totals"].to_pylist()] == expected.tolist()
