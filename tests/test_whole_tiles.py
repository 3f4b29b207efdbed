"""Test that fit evaluation aggregates individual points only for tiles spanning multiple clusters."""

from unittest.mock import patch

import numpy as np
import pytest

from farflung.kernels.tiles import Tiles


@pytest.mark.parametrize("k", [2, 256, 400, 70_000])
def test_single_cluster_tiles_are_aggregated_as_one_row(k):
    rng = np.random.default_rng(0)
    tiles, _ = Tiles.of(rng.random((60_000, 2)), rng.integers(1, 4, 60_000) * 1.0, 1.0)
    points, weights = tiles.points(), tiles.weights
    clusters = np.where(points.sum(axis=1) < 1, 0, k - 1)
    expected = np.zeros((k, 3))
    np.add.at(expected, clusters, np.column_stack([weights, points * weights[:, None]]))

    with patch.object(
        Tiles, "_table", autospec=True, side_effect=Tiles._table
    ) as table_spy:
        assert np.allclose(tiles.add_up(clusters, k), expected, rtol=1e-12, atol=0)
    assert sum(len(call.args[1]) for call in table_spy.call_args_list) < len(points) / 5


def test_multi_cluster_tiles_preserve_summation_order():
    tiles, _ = Tiles.of(np.random.default_rng(0).random((1024, 2)), np.ones(1024), 1.0)
    clusters = np.arange(1024) % 3
    expected = np.zeros((3, 2))
    np.add.at(expected, clusters, tiles.points())
    assert np.array_equal(tiles.add_up(clusters, 3)[:, 1:], expected)
