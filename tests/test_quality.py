"""Check entropy against known values and silhouette against a brute-force pairwise calculation."""

import numpy as np
import pytest

from farflung.frames import create_small_dataframe
from farflung.operators.quality import weighted_entropy
from farflung.plans.fact_scoring import fact_centre_set_silhouette
from tests import brute_force as bf
from tests.comparing import run_sql


def test_entropy_is_in_nats_and_weighted_by_size(spark):
    counts = [
        (0, 0, 1),
        (0, 0, 0),
        (1, 0, 99999),
        (1, 0, 9),
        (2, 0, 1),
        (2, 0, 1),
        (2, 1, 6),
    ]
    scores_df = weighted_entropy(
        create_small_dataframe(spark, counts, "model int, cluster int, n_rows bigint")
    )
    expected = [0.0, 9.283419624445922e-4, np.log(2) / 4]
    assert [row.entropy for row in scores_df.sort("model").collect()] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("dataset", ["small", "awkward", "single"])
def test_silhouette_matches_brute_force(spark, datasets, dataset):
    points = bf.fact_numbers(bf.load(datasets[dataset], "facts"))
    divisors = bf.sample_divisors(points)
    pairwise_sq_dists = np.array(
        [(((points - point) / divisors) ** 2).sum(axis=1) for point in points]
    )
    centre_rows = run_sql(
        datasets[dataset], "FROM fact_centres ORDER BY centre_id"
    ).to_pylist()

    expected = {}
    for name in {row["set_name"] for row in centre_rows}:
        centres = bf.fact_numbers(
            [row for row in centre_rows if row["set_name"] == name]
        )
        clusters, _ = bf.assign(points, centres, divisors)
        membership = clusters[:, None] == np.unique(clusters)
        sizes = membership.sum(axis=0)
        sums = pairwise_sq_dists @ membership
        expected[name] = (len(sizes), None)
        if len(sizes) > 1:
            intra_dist = sums[membership] / np.maximum(membership @ sizes - 1, 1)
            inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
            scores = (
                (inter_dist - intra_dist)
                / np.maximum(intra_dist, inter_dist)
                * (membership @ sizes > 1)
            )
            expected[name] = (len(sizes), pytest.approx(scores.mean(), rel=1e-8))

    results = fact_centre_set_silhouette(spark, datasets[dataset]).collect()
    assert {row.set_name: row[1:] for row in results} == expected
