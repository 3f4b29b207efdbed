"""Sweeps over the cluster count on raw files, scored by distance or by label entropy.

Every sweep returns one row per fit with its score and its ``centres`` in feature space. ``cost`` is
the mean squared distance of all rows to their nearest centre and ``mean_dist`` the mean distance.
``entropy`` is the size-weighted mean of the clusters' label entropies; labels never affect a fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from farflung.frames import create_small_dataframe
from farflung.functions.columns import matrix
from farflung.operators.counting import sum_counts
from farflung.operators.features import FeatureSpec
from farflung.operators.kmeans import DEFAULT_SEED, KMeansFit, KMeans, fit_all, measure
from farflung.operators.models import fitted_points
from farflung.operators.quality import weighted_entropy
from farflung.operators.sweeps import count_labels, fits_to_dataframe
from farflung.plans.inputs import read_parsed_connections, read_parsed_facts
from farflung.plans.presets import (
    CENTRES_COLUMN,
    CONN_ENCODED,
    CONN_FULL_ZSCORES,
    CONN_RAW,
    CONN_SCALED,
    CONN_ZSCORES,
    DEFAULT_FIT,
    FACT_RAW,
    FACT_SCALED,
    LONG_FIT,
    MULTI_START_FIT,
)
from farflung.reporting import report
from farflung.sources.sinks import write_table
from farflung.sources.tables import Tables
from farflung.workspace import new_job_path


def fact_cost_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(20, 301, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by cost on unscaled transactions, with default and tuned settings."""
    settings = {
        "default": DEFAULT_FIT.sweep(ks, seed),
        "tuned": LONG_FIT.sweep(ks, seed),
    }
    return _sweep_by_distance(
        read_parsed_facts(spark, tables), FACT_RAW, "cost", **settings
    )


def fact_scaled_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(100, 401, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by cost on transactions scaled to unit variance."""
    rows = read_parsed_facts(spark, tables)
    return _sweep_by_distance(rows, FACT_SCALED, "cost", tuned=LONG_FIT.sweep(ks, seed))


def fact_entropy_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(100, 401, 20),
    inspect_k: int = 220,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by label entropy on scaled transactions.

    Also reports the label counts per cluster for ``inspect_k``.
    """
    settings = LONG_FIT.sweep(ks, seed)
    return _sweep_by_entropy(
        read_parsed_facts(spark, tables), FACT_SCALED, settings, inspect_k
    )


def conn_cost_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(20, 101, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by cost on unscaled connections, with default and tuned settings."""
    settings = {
        "default": DEFAULT_FIT.sweep(ks, seed),
        "tuned": LONG_FIT.sweep(ks, seed),
    }
    return _sweep_by_distance(
        read_parsed_connections(spark, tables), CONN_RAW, "cost", **settings
    )


def conn_scaled_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(60, 271, 30),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by cost on numeric connection columns scaled to unit variance."""
    rows = read_parsed_connections(spark, tables)
    return _sweep_by_distance(rows, CONN_SCALED, "cost", tuned=LONG_FIT.sweep(ks, seed))


def conn_encoded_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(60, 271, 30),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by cost on scaled, one-hot encoded connections."""
    rows = read_parsed_connections(spark, tables)
    return _sweep_by_distance(
        rows, CONN_ENCODED, "cost", tuned=LONG_FIT.sweep(ks, seed)
    )


def conn_entropy_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(60, 271, 30),
    inspect_k: int = 180,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by attack label entropy on scaled, one-hot encoded connections.

    Also reports the label counts per cluster for ``inspect_k``.
    """
    settings = LONG_FIT.sweep(ks, seed)
    return _sweep_by_entropy(
        read_parsed_connections(spark, tables), CONN_ENCODED, settings, inspect_k
    )


def line_distance_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    default_ks: Sequence[int] = range(5, 31, 5),
    tuned_ks: Sequence[int] = range(30, 101, 10),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by mean distance on unscaled connections.

    The default settings use one initialisation and the tuned settings use ten.
    """
    settings = {
        "default": DEFAULT_FIT.sweep(default_ks, seed),
        "tuned": MULTI_START_FIT.sweep(tuned_ks, seed),
    }
    return _sweep_by_distance(
        read_parsed_connections(spark, tables), CONN_RAW, "mean_dist", **settings
    )


def line_zscore_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(60, 121, 10),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by mean distance on standardised numeric connection columns."""
    rows = read_parsed_connections(spark, tables)
    return _sweep_by_distance(
        rows, CONN_ZSCORES, "mean_dist", tuned=MULTI_START_FIT.sweep(ks, seed)
    )


def line_encoded_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(80, 161, 10),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by mean distance on standardised, fully encoded connections."""
    rows = read_parsed_connections(spark, tables)
    return _sweep_by_distance(
        rows, CONN_FULL_ZSCORES, "mean_dist", tuned=MULTI_START_FIT.sweep(ks, seed)
    )


def line_entropy_sweep_job(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(80, 161, 10),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cluster counts by label entropy on standardised, fully encoded connections."""
    settings = MULTI_START_FIT.sweep(ks, seed)
    return _sweep_by_entropy(
        read_parsed_connections(spark, tables), CONN_FULL_ZSCORES, settings
    )


def cluster_inspection_job(
    spark: SparkSession,
    tables: Tables,
    *,
    fact_k: int = 220,
    conn_k: int = 180,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Cluster each raw source with its chosen k and write the label distribution per cluster.

    Writes each cluster's row count and centre to ``folder``/sizes, and its row counts per label to
    ``folder``/labels. Returns the two tables joined.
    """

    def summarise_clusters(
        name: str, rows: DataFrame, spec: FeatureSpec, k: int
    ) -> list[DataFrame]:
        fits, counts = _fit_and_count_labels(rows, spec, [LONG_FIT.with_k(k, seed)])
        source = lit(name).alias("source_table")
        label = col("label").cast("string")
        centre = get(matrix(fits[0].centres if fits else []), "cluster").alias("centre")
        sizes = sum_counts(counts, "cluster").withColumnRenamed(
            "n_rows", "cluster_rows"
        )
        labels = counts.select(source, "cluster", label, "n_rows")
        return [labels, sizes.select(source, "*", centre)]

    folder = folder or new_job_path(spark, "inspection")
    facts = summarise_clusters(
        "fact_lines", read_parsed_facts(spark, tables), FACT_SCALED, fact_k
    )
    connections = summarise_clusters(
        "conn_lines", read_parsed_connections(spark, tables), CONN_ENCODED, conn_k
    )
    labels, sizes = (
        write_table(fact_df.union(conn_df), f"{folder}/{name}")
        for name, fact_df, conn_df in zip(("labels", "sizes"), facts, connections)
    )
    return labels.join(sizes, ["source_table", "cluster"])


def _sweep_by_distance(
    rows: DataFrame, spec: FeatureSpec, score: str, **settings: Sequence[KMeans]
) -> DataFrame:
    """Fit named groups of k-means settings and score each fit by ``cost`` or ``mean_dist``.

    With more than one group, the ``setting`` column holds each fit's group name.
    """
    group_names = {
        config: name for name, configs in settings.items() for config in configs
    }
    with fitted_points(rows, spec) as (_, points):
        fits = fit_all(points, list(group_names))
        fit_metrics = measure(points, fits)
    scores = []
    for fit, metrics in zip(fits, fit_metrics):
        name, k = group_names[fit.settings], fit.settings.k
        scores.append(
            (name, k, metrics.n_rows, getattr(metrics, score), fit.centres.tolist())
        )
    schema = f"setting string, k int, n_rows bigint, {score} double, {CENTRES_COLUMN}"
    scores_df = create_small_dataframe(rows.sparkSession, scores, schema)
    return scores_df if len(settings) > 1 else scores_df.drop("setting")


def _sweep_by_entropy(
    rows: DataFrame,
    spec: FeatureSpec,
    settings: Sequence[KMeans],
    inspect_k: int | None = None,
) -> DataFrame:
    """Fit each of ``settings`` and score it by weighted label entropy.

    If ``inspect_k`` is not in the sweep, it is also fitted, for reporting only.
    """
    ks = [config.k for config in settings]
    if inspect_k and inspect_k not in ks:
        settings = [*settings, replace(settings[0], k=inspect_k)]
    fits, counts = _fit_and_count_labels(rows, spec, settings)
    fits_df = fits_to_dataframe(rows.sparkSession, fits)

    counts_by_k = counts.join(fits_df.select("model", "k"), "model")
    report(
        "Rows per cluster",
        sum_counts(counts_by_k, "k", "cluster").orderBy("k", "cluster"),
    )
    if inspect_k:
        label_distribution = counts_by_k.filter(col("k") == inspect_k).select(
            "cluster", "label", "n_rows"
        )
        report(
            f"Labels per cluster at k={inspect_k}",
            label_distribution.orderBy("cluster", "label"),
        )
    scores = weighted_entropy(counts).join(fits_df, "model").filter(col("k").isin(ks))
    return scores.select("k", "n_rows", "entropy", "centres").orderBy("k")


def _fit_and_count_labels(
    rows: DataFrame, spec: FeatureSpec, settings: Sequence[KMeans]
) -> tuple[list[KMeansFit], DataFrame]:
    with fitted_points(rows, spec) as (space, points):
        fits = fit_all(points, settings)
    return fits, count_labels(rows, space, fits, "label")
