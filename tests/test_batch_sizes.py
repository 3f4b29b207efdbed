"""Tests that Arrow batches sent to Python workers stay bounded regardless of partition size."""

import pyarrow as pa
from pyspark.sql.functions import array, col, rand

from farflung import frames
from farflung.kernels.reading import PointReader
from farflung.operators.nearest import VectorColumn
from farflung.operators.points import packed_points

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_packed_blocks(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    point = array(*map(rand, range(8)))
    week = col("id") % 20
    df = spark.range(0, 300_000, 1, 1).select(point.alias("point"), week.alias("week"))
    with packed_points(
        df, VectorColumn(col("point"), PointReader(8)), "week"
    ) as points:
        batch_sizes = [
            size
            for (size,) in points.blocks.mapInArrow(
                get_batch_sizes, "size bigint"
            ).collect()
        ]
    assert sum(batch_sizes) > 20e6 and max(batch_sizes) < 7e6


def test_batch_size_config_is_restored_after_last_overlapping_context_exits(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "100m")
    first = frames.small_batches(session)
    second = frames.small_batches(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == "4m"
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "100m"
