"""Test that high-dimensional points are packed by region so a pass can skip most one-hot columns."""

import numpy as np
import pyarrow as pa

from farflung.kernels import packing
from farflung.kernels.reading import PointReader, as_lists


def test_one_hot_columns_are_constant_within_large_region_blocks():
    n_rows, reader = 30_000, PointReader(120)
    landmarks = 10 * np.eye(reader.width)[2:12]
    points = landmarks[np.arange(n_rows) % len(landmarks)]
    points[:, :2] = np.random.default_rng(0).random((n_rows, 2))
    columns = {
        "group": np.zeros(n_rows, int),
        "hash": np.arange(n_rows),
        "vector": as_lists(points),
    }

    chunks = packing.cut_by_region([pa.record_batch(columns)], reader, landmarks)
    sorted_batches = pa.Table.from_batches(chunks).sort_by("region").to_batches()
    packed_rows = packing.iter_stored_rows(packing.pack_pieces(sorted_batches, reader))
    blocks = [packing.load_tiles(row, reader.scale) for row in packed_rows]

    assert [block.varying.tolist() for block in blocks] == [[0, 1]] * len(landmarks)
    unpacked = np.vstack([block.points() for block in blocks])
    assert np.array_equal(
        unpacked[unpacked[:, 0].argsort()], points[points[:, 0].argsort()]
    )
