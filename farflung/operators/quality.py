"""Clustering and anomaly detection metrics. Rows are always pre-aggregated before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from farflung.functions.columns import array_literal
from farflung.operators.counting import count_rows, fraction_of_group
from farflung.operators.models import CentreSet, assign_to_centre_sets
from farflung.operators.ranking import with_cumulative_weight


def with_information(label_counts: DataFrame, *cluster_cols: str) -> DataFrame:
    """Add ``information``: -n ln p for a label with n rows and fraction p of its cluster."""
    nonzero_df = label_counts.filter(col("n_rows") > 0)
    return nonzero_df.withColumn(
        "information", col("n_rows") * F.abs(log(fraction_of_group(*cluster_cols)))
    )


def entropy() -> Column:
    """Aggregate ``with_information`` rows to label entropy in nats.

    Over one cluster this is its entropy; over several, their mean entropy weighted by size.
    """
    return (F.sum("information") / F.sum("n_rows")).alias("entropy")


def weighted_entropy(label_counts: DataFrame) -> DataFrame:
    """Compute each ``model``'s row count and entropy from its label counts per ``cluster``."""
    information_df = with_information(label_counts, "model", "cluster")
    return information_df.groupBy("model").agg(
        F.sum("n_rows").alias("n_rows"), entropy()
    )


def distance_auc(
    scored_df: DataFrame, distance_col: str, label_col: str, baseline: str
) -> DataFrame:
    """Return ``n_rows`` and ``auc`` per label, using ``baseline`` as the negative class.

    AUC is the probability that a row has a greater distance than a baseline row, with ties
    counting half. It is null without baseline rows. A cumulative count of baseline rows by
    distance avoids pairwise comparisons.
    """
    is_baseline = col(label_col) == baseline
    counts_df = count_rows(
        scored_df.dropna(subset=label_col), distance_col, label_col
    ).withColumn("n_baseline", when(is_baseline, col("n_rows")).otherwise(0))
    ranked_df = with_cumulative_weight(counts_df, distance_col, "n_baseline")
    percentile_rank = try_divide(
        col("weight_below") + col("weight_tied") / 2, "weight_total"
    )
    return (
        ranked_df.filter(~is_baseline)
        .groupBy(label_col)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum(col("n_rows") * percentile_rank) / F.sum("n_rows")).alias("auc"),
        )
    )


def compute_silhouette_scores(
    df: DataFrame, centre_sets: Sequence[CentreSet]
) -> list[tuple[int, float | None]]:
    """Return the number of non-empty clusters and the mean silhouette for each centre set.

    Uses squared distance, so each cluster's size, mean and variance are sufficient statistics.
    Two passes give exact scores for all sets without pairwise distances. The score is None for
    fewer than two clusters.
    """
    space = centre_sets[0].space
    cluster_stats = _collect_cluster_stats(df, centre_sets)
    separations, scores = {}, {}
    for model_id, (centre_set, clusters) in enumerate(zip(centre_sets, cluster_stats)):
        if len(clusters) > 1:
            _, cluster_ids, sizes, means, variances = map(np.array, zip(*clusters))
            separation = space.raw_vectors().separation(
                centre_set.centres[cluster_ids], means, variances
            )
            separations[f"set_{model_id}"] = separation
            scores[model_id] = avg(_silhouette_score(col(f"set_{model_id}"), sizes))
    if scores:
        distances_df = space.spec.usable(df).withColumns(separations)
        scores = dict(zip(scores, distances_df.agg(*scores.values()).first()))
    return [
        (len(clusters), scores.get(model_id))
        for model_id, clusters in enumerate(cluster_stats)
    ]


def _collect_cluster_stats(
    df: DataFrame, centre_sets: Sequence[CentreSet]
) -> list[list[Row]]:
    """Collect ``n_rows``, raw ``mean`` and scaled ``variance`` of each set's non-empty clusters."""
    space = centre_sets[0].space
    features = [col("vector")[index] for index in range(space.width)]
    variance = sum(
        var_pop(feature) * factor**2 for feature, factor in zip(features, space.factors)
    )
    stats_df = (
        assign_to_centre_sets(df, centre_sets)
        .withColumn("vector", space.spec.numbers())
        .groupBy("model", "cluster")
        .agg(
            count("*").alias("n_rows"),
            array(*map(avg, features)).alias("mean"),
            variance.alias("variance"),
        )
    )
    stats = sorted(stats_df.collect())
    return [
        [row for row in stats if row.model == model_id]
        for model_id in range(len(centre_sets))
    ]


def _silhouette_score(distances: Column, sizes: np.ndarray) -> Column:
    """Compute a row's silhouette from its ``separation``. Rows in singleton clusters score 0."""
    size = array_literal(sizes)[distances["cluster"]]
    intra_dist = distances["own"] * try_divide(size, size - 1)
    inter_dist = distances["other"]
    return coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
