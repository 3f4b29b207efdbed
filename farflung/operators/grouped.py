"""Per-group scaling and clustering, for example with one model per week."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
)

from farflung.frames import broadcast_if_small, collect_bounded, create_small_dataframe
from farflung.operators.kmeans import KMeans, fit_all
from farflung.operators.nearest import VectorColumn, split_into_broadcast_batches
from farflung.operators.points import packed_points
from farflung.operators.statistics import compute_moments
from farflung.workspace import materialize


def scale_per_group(
    df: DataFrame, vector: Column, width: int, group_col: str
) -> DataFrame:
    """Add ``scaled``: each element of ``vector`` divided by its group's sample standard deviation.

    A feature that is constant within a group is scaled to 0 for that group.
    """
    factor = coalesce(try_divide(lit(1.0), "std_sample"), lit(0.0))
    sorted_factors = sort_array(
        collect_list(struct("position", factor.alias("factor")))
    )
    grouped_moments = compute_moments(df, vector, [group_col]).groupBy(group_col)
    factors_df = materialize(
        grouped_moments.agg(sorted_factors["factor"].alias("factors"))
    )
    elements_sql = ", ".join(
        f"unscaled[{index}] * factors[{index}]" for index in range(width)
    )
    return (
        df.join(broadcast_if_small(factors_df), group_col)
        .withColumn("unscaled", vector)
        .select(*df.columns, expr(f"array({elements_sql}) AS scaled"))
    )


def cluster_per_group(
    df: DataFrame, vectors: VectorColumn, group_col: str, settings: KMeans
) -> tuple[DataFrame, DataFrame]:
    """Fit one model per value of the integer column ``group_col``, sharing passes over the data.

    Every group stays distributed across the executors, regardless of size. Returns the rows with
    ``cluster`` and ``sq_dist`` added, and a DataFrame of each group's ``centres``.
    """
    with packed_points(df, vectors, group_col, df.count()) as points:
        group_keys = collect_bounded(points.blocks.select("group").distinct(), "groups")
        fits = fit_all(
            points, [replace(settings, group=key) for (key,) in sorted(group_keys)]
        )

    assigned_dfs = []
    for batch in split_into_broadcast_batches(fits, lambda fit: fit.centres.size) or [
        []
    ]:
        models = {fit.settings.group: fit.centres for fit in batch}
        batch_df = df.filter(col(group_col).isin(list(models)))
        matched_df = batch_df.withColumn(
            "_match", vectors.nearest_in_group(group_col, models)
        )
        assigned_dfs.append(matched_df.select(*df.columns, "_match.*"))
    centres_df = create_small_dataframe(
        df.sparkSession,
        ((fit.settings.group, fit.centres.tolist()) for fit in fits),
        f"{group_col} {dict(df.dtypes)[group_col]}, centres array<array<double>>",
    )
    return reduce(DataFrame.union, assigned_dfs), centres_df
