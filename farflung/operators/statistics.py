"""Per-feature statistics in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from farflung.frames import create_small_dataframe
from farflung.functions.columns import array_literal

# Squares only overflow if a value is far above _HUGE, which makes values below _HUGE negligible.
# In that case, moments are computed from the large values alone, scaled down by an exact factor.
_HUGE, _SHRINK = 1e100, 2.0**-600


def compute_moments(
    df: DataFrame, vector: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group summary statistics for each ``position`` of a vector of finite values.

    Returns ``n_rows``, ``total``, ``sum_squares``, ``mean``, ``std_pop``, ``std_sample`` (null for
    fewer than two rows), ``min_value`` and ``max_value``. A constant feature has a standard
    deviation of exactly 0. Also supports streaming DataFrames.
    """
    reference_row = None if df.isStreaming else df.select(vector).first()
    return _moments_from_sums(
        _aggregate_sums(df, vector, group_cols, reference_row), group_cols
    )


def compute_cumulative_moments(
    df: DataFrame, vector: Column, step_col: str
) -> DataFrame:
    """Return ``compute_moments`` statistics for rows up to and including each ``step_col`` value."""
    first_step_df = df.filter(col(step_col) == df.agg(F.min(step_col)).first()[0])
    sums_df = _aggregate_sums(
        df, vector, [step_col], first_step_df.select(vector).first()
    )
    window = Window.partitionBy("position").orderBy(step_col)
    n_rows = col("n_rows")

    def cumulative_mean(value: Column) -> Column:
        return F.sum(n_rows * value).over(window) / F.sum(n_rows).over(window)

    def combine_variances(variance: Column, delta: Column) -> Column:
        return cumulative_mean(variance) + F.abs(
            cumulative_mean(delta * delta) - cumulative_mean(delta) ** 2
        )

    means = {"gap": col("shifted_mean"), "shrunk_gap": col("shrunk_total") / n_rows}
    deltas = {name: mean - first(mean).over(window) for name, mean in means.items()}
    additive_cols = ("n_rows", "total", "sum_squares", "shrunk_total")
    cumulative_cols = {name: F.sum(name).over(window) for name in additive_cols} | {
        "variance": combine_variances(col("variance"), col("gap")),
        "shrunk_variance": combine_variances(col("shrunk_variance"), col("shrunk_gap")),
        "min_value": F.min("min_value").over(window),
        "max_value": F.max("max_value").over(window),
    }
    return _moments_from_sums(
        sums_df.withColumns(deltas).withColumns(cumulative_cols), [step_col]
    )


def _aggregate_sums(
    df: DataFrame, vector: Column, group_cols: Sequence[str], reference_row: Row | None
) -> DataFrame:
    value = shifted = col("value")
    # Dates and codes are large relative to their spread; shift by one row to preserve precision.
    if reference_row:
        shifted = value - array_literal(reference_row[0])[col("position")]

    downscaled = when(F.abs(value) > _HUGE, value * _SHRINK).otherwise(0.0)
    return (
        df.select(*group_cols, posexplode(vector).alias("position", "value"))
        .groupBy(*group_cols, "position")
        .agg(
            count("*").alias("n_rows"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("sum_squares"),
            avg(shifted).alias("shifted_mean"),
            var_pop(shifted).alias("variance"),
            F.sum(downscaled).alias("shrunk_total"),
            var_pop(downscaled).alias("shrunk_variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def _moments_from_sums(sums_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    n_rows = col("n_rows")
    is_constant = col("min_value") == col("max_value")
    mean = _with_overflow_fallback(col("total") / n_rows, col("shrunk_total") / n_rows)
    stddev = _with_overflow_fallback(sqrt("variance"), sqrt("shrunk_variance"))
    stddev = when(is_constant, 0.0).otherwise(stddev)
    return sums_df.select(
        *group_cols,
        "position",
        "n_rows",
        "total",
        "sum_squares",
        when(is_constant, col("min_value")).otherwise(mean).alias("mean"),
        stddev.alias("std_pop"),
        (stddev * sqrt(try_divide(n_rows, n_rows - 1))).alias("std_sample"),
        "min_value",
        "max_value",
    )


def _with_overflow_fallback(value: Column, downscaled: Column) -> Column:
    return when(F.abs(value) < float("inf"), value).otherwise(downscaled / _SHRINK)


def with_feature_names(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``feature`` names to ``compute_moments`` output, including features with no data."""
    spark = stats_df.sparkSession
    features_df = create_small_dataframe(
        spark, enumerate(names), "position int, feature string"
    )
    return features_df.join(stats_df, "position", "left").fillna(0, ["n_rows"])
