"""Tests that deterministic repartitioning bounds the values per partition for any row width."""

from pyspark.sql.functions import lit, spark_partition_id

from farflung.frames import repartition_deterministically


def test_wide_rows_use_more_partitions(spark):
    df = spark.range(1_000_000).select(
        "id", *(lit(0).alias(f"c{n}") for n in range(159))
    )
    partition_counts_df = (
        repartition_deterministically(df, "id").groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 1_000_000
    assert max(sizes) * len(df.columns) < 10_500_000
