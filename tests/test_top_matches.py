"""Test that matching prunes only rows that cannot be in the top N by distance."""

import numpy as np

from farflung.kernels import matching
from farflung.kernels.geometry import PointBlock
from farflung.kernels.reading import PointReader, as_lists
from farflung.kernels.tops import RunningTopN


def test_top_n_prunes_most_rows_and_preserves_ties(monkeypatch):
    rng = np.random.default_rng(0)
    points = np.tile(rng.standard_t(2, (20_000, 3)), (3, 1))
    models = {0: points[:2], 1: points[100:200]}
    sq_dists_by_model = [
        PointBlock(points).assign(centres)[1] for centres in models.values()
    ]

    search_sizes, assign = [], PointBlock.assign
    monkeypatch.setattr(
        PointBlock,
        "assign",
        lambda *args: search_sizes.append(len(args[0].points)) or assign(*args),
    )
    top_n, matches = RunningTopN(50), []
    for batch in [*np.split(points, 30), points[[0] * 10]]:
        matches += matching.match_each(
            as_lists(batch), PointReader(3), models, top_n
        ).to_pylist()

    assert len(matches) == len(points) + 10 and sum(search_sizes) < 0.1 * len(
        points
    ) * len(models)
    for model_id, sq_dists in enumerate(sq_dists_by_model):
        top_indices = np.flatnonzero(sq_dists >= np.sort(sq_dists)[-50])
        assert len(top_indices) == 51
        for i in top_indices:
            assert {match["model"]: match["sq_dist"] for match in matches[i]}[
                model_id
            ] == sq_dists[i]
