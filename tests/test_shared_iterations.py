"""Fits that differ only in their stopping criteria compute shared iterations once."""

import numpy as np
from pyspark.sql.functions import array, col, rand

from farflung import KMeans
from farflung.kernels.reading import PointReader
from farflung.operators.kmeans import fit_all
from farflung.operators.nearest import VectorColumn
from farflung.operators.points import CachedPoints, packed_points


def test_shorter_fit_shares_iterations_with_longer_fit(spark, monkeypatch):
    df = spark.range(0, 3000, 1, 1).select(array(rand(1), rand(2)).alias("point"))
    settings = [KMeans(20, max_iterations=n, tolerance=0) for n in (2, 4)]
    model_counts, tally = [], CachedPoints.tally
    monkeypatch.setattr(
        CachedPoints,
        "tally",
        lambda *a, **kw: model_counts.append(len(a[1])) or tally(*a, **kw),
    )
    with packed_points(df, VectorColumn(col("point"), PointReader(2))) as points:
        joint_fits = fit_all(points, settings)
        separate_fits = [fit_all(points, [config])[0] for config in settings]
    assert set(model_counts) == {1}
    assert [fit.iterations for fit in joint_fits] == [2, 4]
    assert all(
        np.array_equal(a.centres, b.centres) for a, b in zip(joint_fits, separate_fits)
    )
