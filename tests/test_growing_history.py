"""Expanding-window fits pack the history once and must match an independent fit at each step."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from farflung import FeatureSpec, KMeans, Scaling
from farflung.operators.detector import Detector
from farflung.operators.models import ClusterModel
from farflung.operators.points import packed_points
from farflung.plans.presets import exclusive_threshold_rule


def test_expanding_window_scaling_matches_independent_fits(spark):
    values = [
        (n // 3, 10**15 + n * n, 0.1, 1e200 if n == 7 else n / 7) for n in range(9)
    ]
    df = spark.createDataFrame(
        values[::-1], "step int, code bigint, same double, huge double"
    )
    spec = FeatureSpec(("code", "same", "huge"), Scaling.ZSCORE)
    spaces = spec.fit_growing(df, "step")
    assert list(spaces) == [0, 1, 2]
    for step, space in spaces.items():
        expected = spec.fit(df.filter(col("step") <= step))
        assert space.n_rows == expected.n_rows
        assert space.means == pytest.approx(expected.means, rel=1e-14, abs=0)
        assert space.deviations == pytest.approx(expected.deviations, rel=1e-12, abs=0)


def test_detector_from_rescaled_points_matches_dataframe_fit(spark):
    x, y = (F.hash(col("id") % 700, lit(axis)) / 2**31 for axis in (1, 2))
    step = floor(col("id") / 1000).alias("step")
    df = spark.range(0, 3000, 1, 2).select(step, x.alias("x"), (y * 9**step).alias("y"))
    spec = FeatureSpec(("x", "y"), Scaling.ZSCORE)
    history_df = df.filter("step <= 1")
    space = spec.fit(history_df)
    settings = KMeans(8, max_iterations=3)
    rule = exclusive_threshold_rule(30)

    with (
        packed_points(df, spec.fit(df).raw_vectors(), "step", 3000) as unscaled,
        unscaled.rescaled(space.offsets, space.factors, 1) as points,
    ):
        model = ClusterModel.of_points(space, points, settings)
        threshold = Detector.calibrate(model, rule, points).threshold
    assert np.allclose(
        model.centres, ClusterModel.fit(history_df, space, settings).centres, 0, 1e-12
    )
    assert threshold == Detector.calibrate(model, rule, history_df).threshold
