"""Tests that dictionary encoding is lossless and shrinks blocks with repeated values."""

import numpy as np
import pyarrow as pa
import pytest

from farflung.kernels import packing
from farflung.kernels.coding import DictionaryEncoded
from farflung.kernels.reading import PointReader, as_lists
from farflung.kernels.tiles import Tiles


@pytest.mark.parametrize(
    ("values", "is_coded"),
    [
        ([1.0], True),
        ([0.0, -0.0, 5e-324, 1e308, np.inf, np.nan], True),
        (np.arange(1 << 16) / 7, True),
        (np.arange((1 << 16) + 1) / 7, False),
    ],
)
def test_round_trip_is_bit_exact(values, is_coded):
    array = (
        np.random.default_rng(0)
        .permutation(np.resize(values, 1 << 19))
        .reshape(-1, 2, 128)
    )
    encoded = DictionaryEncoded.from_numbers(
        DictionaryEncoded.of(array).to_numbers(), array.shape
    )
    assert (encoded.codes is not None) == is_coded
    assert encoded.whole().tobytes() == array.tobytes()
    assert encoded.take(np.array([5, 0, 5])).tobytes() == array[[5, 0, 5]].tobytes()


def test_low_cardinality_block_encodes_to_under_half_its_raw_size():
    rng = np.random.default_rng(0)
    points = rng.integers(0, [2, 14, 3000, 500, 3, 10, 2000], (50_000, 7)) / rng.random(
        7
    )
    tiles, order = Tiles.of(points, np.ones(len(points)), 1.0)
    serialized = tiles.to_numbers()
    assert serialized.nbytes < points.nbytes / 2
    assert np.array_equal(Tiles.from_numbers(serialized, 1.0).points(), points[order])


def test_block_is_readable_after_rescaling_changes_cardinality():
    points = np.indices((40, 40), float).reshape(2, -1).T
    columns = {
        "group": np.zeros(1600, int),
        "hash": np.arange(1600),
        "vector": as_lists(points),
    }
    offsets = np.array([0.5, 3.0])
    factors = np.array([1 / 7, 1 / 3])
    packed = packing.pack([pa.record_batch(columns)], PointReader(2))
    (block,) = packing.iter_stored_rows(packing.rescale(packed, offsets, factors))
    actual = packing.load_tiles(block, 1.0).points()
    assert sorted(actual.tolist()) == sorted(((points - offsets) * factors).tolist())
