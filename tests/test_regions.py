"""Spatial partitioning of a large table must balance tasks without losing rows or changing fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from farflung import KMeans
from farflung.kernels.reading import PointReader
from farflung.operators import points as points_module
from farflung.operators.kmeans import fit_all, measure
from farflung.operators.nearest import VectorColumn
from farflung.operators.points import packed_points


def vectors() -> VectorColumn:
    return VectorColumn(col("point"), PointReader(2))


def make_skewed_rows(spark, n_rows: int, n_partitions: int):
    """Return a DataFrame of pseudorandom points in which every third row holds the same point."""
    random_point = array(*(F.hash("id", lit(axis)) / 2**31 for axis in (1, 2)))
    point = when(col("id") % 3 > 0, random_point).otherwise(array(lit(0.5), lit(0.5)))
    return spark.range(0, n_rows, 1, n_partitions).select(point.alias("point"))


def test_single_large_partition_is_rebalanced_across_cores(spark):
    with packed_points(
        make_skewed_rows(spark, 240_000, 1), vectors(), n_rows=240_000
    ) as points:
        partition_sizes_df = points.blocks.groupBy(spark_partition_id()).sum("n_points")
        partition_sizes = [size for _, size in partition_sizes_df.collect()]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert sum(partition_sizes) == 160_001 and max(partition_sizes) < 1.3 * np.mean(
        partition_sizes
    )


@pytest.mark.parametrize("max_regions", [4, 1024])
def test_fit_is_unchanged_by_spatial_partitioning(spark, monkeypatch, max_regions):
    monkeypatch.setattr(points_module, "_MAX_ROWS_TO_BALANCE", 0)
    monkeypatch.setattr(points_module, "_MAX_REGIONS", max_regions)

    def fit_and_measure(n_rows):
        with packed_points(
            make_skewed_rows(spark, 30_000, 3), vectors(), n_rows=n_rows
        ) as points:
            return measure(points, fit_all(points, [KMeans(40, max_iterations=3)]))[0]

    expected = fit_and_measure(None)
    actual = fit_and_measure(30_000)
    assert actual.n_rows == 30_000 and actual.sizes.tolist() == expected.sizes.tolist()
    assert actual.centres == pytest.approx(expected.centres, abs=1e-12)
