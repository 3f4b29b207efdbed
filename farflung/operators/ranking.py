"""Exact ranking without sorting a whole table or a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from farflung.frames import MAX_FAN_IN, broadcast_if_small, with_bounded_fan_in
from farflung.kernels.tops import mark_top_n_candidates
from farflung.workspace import materialize

# Ranges are hash-partitioned, so each task needs several to balance the load. The count is capped
# because the quantile sketch grows with it.
_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000

_MERGES_PER_GROUP = math.isqrt(MAX_FAN_IN)


def filter_top_n_candidates(
    df: DataFrame,
    value_col: str,
    n: int,
    group_col: str | None = None,
    margin: float = 1.0,
    distinct: bool = False,
) -> DataFrame:
    """Filter out most rows outside each group's top ``n``, without a sort or shuffle.

    Each task tracks a running top n and keeps rows that reach ``margin`` times its minimum, about
    n log(rows / n) rows. ``distinct`` counts equal values once, for input that may have duplicates.
    """

    def mark_candidates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return mark_top_n_candidates(batches, n, margin, distinct)

    is_candidate = arrow_udf(mark_candidates, "boolean").asNondeterministic()
    group_key = col(group_col) if group_col else lit(0)
    return with_bounded_fan_in(df).filter(
        is_candidate(group_key, col(value_col).cast("double"))
    )


def get_top_n_per_group(
    df: DataFrame, n: int, *order_by: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each ``by`` group, sorted by ``order_by``.

    Uses a salted two-stage merge so that no task receives rows from every upstream task.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return (
            input_df.withColumn("_place", row_number)
            .filter(col("_place") <= n)
            .drop("_place")
        )

    salted_df = df.withColumn("_salt", spark_partition_id() % _MERGES_PER_GROUP)
    merged_df = limit_per_group(salted_df, *by, "_salt").drop("_salt")
    return (
        limit_per_group(merged_df, *by) if by else merged_df.orderBy(*order_by).limit(n)
    )


def largest(df: DataFrame, value_col: str, n: int) -> list[float]:
    """Return the ``n`` largest non-null values in descending order, including duplicates."""
    top_df = get_top_n_per_group(df.select(value_col), n, desc_nulls_last(value_col))
    return [value for (value,) in top_df.collect() if value is not None]


def with_cumulative_weight(
    counts_df: DataFrame, value_col: str, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group sums of ``weight_col`` over smaller values, equal values and all values.

    The new columns are ``weight_below``, ``weight_tied`` and ``weight_total``. ``counts_df`` should
    be pre-aggregated by value, so that duplicates are one row. Values are split into quantile
    buckets of similar size; each is summed independently and offset by the preceding totals.
    """
    counts_df = materialize(counts_df)
    n_tasks = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(_RANGES_PER_TASK * n_tasks, _MAX_RANGES)
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    quantiles = counts_df.approxQuantile(value_col, probabilities, 0.5 / n_ranges)
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="value_range"
    ).transform(counts_df)

    keys = [*by, "value_range"]
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum(weight_col).alias("total"))
    group_window = Window.partitionBy(*by)
    offset = F.sum("total").over(group_window.orderBy("value_range")) - col("total")
    group_total = F.sum("total").over(group_window).alias("weight_total")
    offsets_df = materialize(
        totals_df.select(*keys, offset.alias("offset"), group_total)
    )

    bucket_window = Window.partitionBy(*keys).orderBy(value_col)
    tied = F.sum(weight_col).over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    below = col("offset") + F.sum(weight_col).over(bucket_window) - tied
    return bucketed_df.join(broadcast_if_small(offsets_df), keys).select(
        *counts_df.columns,
        below.alias("weight_below"),
        tied.alias("weight_tied"),
        "weight_total",
    )
