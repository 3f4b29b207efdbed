"""Aggregating a sweep's models in one shared pass must match aggregating each model separately."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from farflung.kernels import blocks, packing
from farflung.kernels import tiles as tiles_module
from farflung.kernels.blocks import Centres
from farflung.kernels.geometry import TIE_TOLERANCE, PointBlock
from farflung.kernels.reading import PointReader, as_lists
from farflung.kernels.tiles import Tiles

GRID = np.random.default_rng(0).permutation(
    np.indices((150, 150), float).reshape(2, -1).T
)


def assert_exact_totals(models: list[Centres]):
    keys = {"group": np.zeros(len(GRID), int), "hash": np.arange(len(GRID))}
    packed_batches = packing.pack(
        [pa.record_batch(keys | {"vector": as_lists(GRID)})], PointReader(2)
    )
    batches = blocks.tally(packed_batches, dict(enumerate(models)), 1.0, measure=False)
    totals_by_model = {
        batch["model"][0].as_py(): batch["totals"].to_pylist() for batch in batches
    }
    assert len(totals_by_model) == len(models)
    for model_id, model in enumerate(models):
        clusters = PointBlock(GRID).nearest(model.coordinates, tie=model.tie)
        members = (GRID[clusters == cluster] for cluster in np.unique(clusters))
        assert totals_by_model[model_id] == [
            [len(points), 0, 0, *points.sum(axis=0)] for points in members
        ]


def test_ambiguous_tiles_are_resolved_in_one_call_for_all_models():
    with patch.object(
        Tiles, "_contests", autospec=True, side_effect=Tiles._contests
    ) as contests_spy:
        assert_exact_totals([Centres(GRID[k : 2 * k]) for k in range(20, 301, 20)])
    assert contests_spy.call_count == 1


@pytest.mark.parametrize("at_once", [1, 3000, 1 << 17])
def test_heterogeneous_models_have_independent_totals(monkeypatch, at_once):
    monkeypatch.setattr(tiles_module, "_FACTORS_AT_ONCE", at_once)
    out_of_bounds = np.vstack([GRID[:30], [1e100, 0]])
    centre_sets = [
        GRID[:1],
        GRID[:90],
        out_of_bounds,
        GRID[50:250],
        GRID[:90],
        out_of_bounds,
    ]
    assert_exact_totals(
        [
            Centres(centres, tie=tie)
            for centres in centre_sets
            for tie in (0, TIE_TOLERANCE)
        ]
    )
