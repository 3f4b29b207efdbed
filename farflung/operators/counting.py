"""Row count aggregations that use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def count_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Count rows grouped by ``keys`` as ``n_rows``; null keys form their own group."""
    return rows.groupBy(*keys).agg(count("*").alias("n_rows"))


def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``n_rows`` to the coarser grouping ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"))


def fraction_of_group(*keys: str) -> Column:
    """Return ``n_rows`` as a fraction of the total for rows with the same ``keys``."""
    return col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*keys))
