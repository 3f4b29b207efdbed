"""The optimized nearest-centre search must exactly match a brute-force pairwise search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from farflung.kernels.geometry import PointBlock, squared_distances

VALUES = (
    st.integers(-3, 3).map(float) | st.floats(-1e100, 1e100) | st.floats(-1e-20, 1e-20)
)


def pairwise_squared_distances(points, centres, scale=1.0):
    return np.column_stack(
        [squared_distances(points, centre, scale) for centre in centres]
    )


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    points=arrays(float, (6, 3), elements=VALUES),
    centres=arrays(float, (5, 3), elements=VALUES),
    scale=arrays(float, 3, elements=st.sampled_from([0.0, 1e-9, 1 / 3, 1.0])),
    offset=st.sampled_from([0.0, 2e7, 1e15]),
)
def test_search_is_exact_for_any_magnitudes_and_ties(points, centres, scale, offset):
    points = points + offset
    centres = centres + offset
    expected = pairwise_squared_distances(points, centres, scale)
    clusters, sq_dists = PointBlock(points, scale).assign(centres)
    assert clusters.tolist() == expected.argmin(axis=1).tolist()
    assert sq_dists.tolist() == expected.min(axis=1).tolist()


@pytest.mark.parametrize("gap", [0, 1e3, 1e9, 1e19])
def test_search_is_exact_for_widely_separated_clusters(gap):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 40)) * (rng.random((2000, 40)) < 0.1)
    points[::3, 0] += gap
    centres = points[:60] + 0.01
    expected = pairwise_squared_distances(points, centres).argsort(
        axis=1, kind="stable"
    )

    block = PointBlock(np.asfortranarray(points))
    assert np.array_equal(block.nearest(centres), expected[:, 0])
    assert np.array_equal(block.nearest(centres, barred=expected[:, 0]), expected[:, 1])


def test_distances_are_independent_of_batching():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 38))
    centres = rng.normal(size=(20, 38))
    unbatched_sq_dists = [
        PointBlock(point[None]).assign(centres)[1][0] for point in points
    ]
    assert (
        PointBlock(np.asfortranarray(points)).assign(centres)[1].tolist()
        == unbatched_sq_dists
    )


def test_chunked_search_over_many_centres_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 3))
    centres = rng.normal(size=(9000, 3))
    expected = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
    assert (
        PointBlock(points).nearest(np.vstack([centres, centres])).tolist()
        == expected.tolist()
    )
