"""Exploratory clustering of raw files, and clustered samples for external analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, desc, get

from farflung.functions.columns import matrix
from farflung.operators.counting import count_rows, sum_counts
from farflung.operators.features import FeatureSpec
from farflung.operators.kmeans import DEFAULT_SEED, KMeans
from farflung.operators.models import ClusterModel
from farflung.operators.sampling import in_sample, project, generate_projection_matrix
from farflung.plans.inputs import read_parsed_connections, read_parsed_facts
from farflung.plans.presets import CONN_RAW, DEFAULT_FIT, FACT_RAW, MULTI_START_FIT
from farflung.reporting import report
from farflung.sources.layouts import CONNECTIONS
from farflung.sources.tables import Tables
from farflung.workspace import materialize, new_job_path

_N_EXAMPLES = 25


def fact_explore_job(
    spark: SparkSession, tables: Tables, *, k: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster unscaled transaction lines with default settings and count labels per cluster."""
    return _explore_clusters(
        read_parsed_facts(spark, tables), FACT_RAW, DEFAULT_FIT.with_k(k, seed)
    )


def conn_explore_job(
    spark: SparkSession, tables: Tables, *, k: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster unscaled connection lines with default settings and count labels per cluster."""
    return _explore_clusters(
        read_parsed_connections(spark, tables), CONN_RAW, DEFAULT_FIT.with_k(k, seed)
    )


def _explore_clusters(
    rows: DataFrame, spec: FeatureSpec, settings: KMeans
) -> DataFrame:
    model = ClusterModel.fit(rows, spec.fit(rows), settings)
    counts_df = materialize(count_rows(model.assign(rows), "cluster", "label")).select(
        "*",
        F.sum("n_rows").over(Window.partitionBy("label")).alias("label_rows"),
        _assigned_centre(model),
    )
    report(
        "Rows per label",
        sum_counts(counts_df, "label").orderBy(desc("n_rows"), "label"),
    )
    report(
        "Centres", counts_df.select("cluster", "centre").distinct().orderBy("cluster")
    )
    examples_df = model.assign(rows.limit(_N_EXAMPLES)).withColumn(
        "features", spec.numbers()
    )
    report(
        f"Up to {_N_EXAMPLES} example rows",
        examples_df.select("features", "label", "cluster"),
    )
    sorted_counts_df = counts_df.orderBy("cluster", desc("n_rows"), "label")
    report("Labels per cluster", sorted_counts_df.select("cluster", "label", "n_rows"))
    return sorted_counts_df


def line_sample_export_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 100,
    probability: float = 0.05,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Cluster all connection lines and write a random sample as text files to ``folder``.

    Each ``export_line`` is the cluster index followed by the 38 numeric features, comma-separated.
    """
    sample_df = _fit_and_assign_sample(
        spark, tables, MULTI_START_FIT.with_k(k, seed), probability
    )
    csv_line = concat_ws(",", "cluster", CONN_RAW.numbers().cast("array<string>"))
    export_df = sample_df.select("cluster", csv_line.alias("export_line"), "centre")
    export_df.select("export_line").write.text(
        folder or new_job_path(spark, "sample-export")
    )
    return export_df


def conn_projection_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 100,
    probability: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all connection lines and project a random sample to x, y and z for plotting."""
    sample_df = _fit_and_assign_sample(
        spark, tables, KMeans(k, max_iterations=40, seed=seed), probability
    )
    report(
        "Sampled rows per cluster", count_rows(sample_df, "cluster").orderBy("cluster")
    )
    projection_matrix = generate_projection_matrix(len(CONNECTIONS.numeric), 3, seed)
    return sample_df.select(
        "cluster",
        *project(CONNECTIONS.numeric, projection_matrix, "xyz"),
        CONN_RAW.numbers().alias("features"),
        "centre",
        matrix(projection_matrix).alias("matrix"),
    )


def _fit_and_assign_sample(
    spark: SparkSession, tables: Tables, settings: KMeans, probability: float
) -> DataFrame:
    """Fit the model on all connection lines and assign clusters to a random sample only."""
    parsed_df = read_parsed_connections(spark, tables)
    model = ClusterModel.fit(parsed_df, CONN_RAW.fit(parsed_df), settings)
    sample_df = model.assign(
        parsed_df.filter(in_sample("line_id", probability, settings.seed))
    )
    sample_df = materialize(sample_df.select("cluster", *CONNECTIONS.numeric))
    return sample_df.select("*", _assigned_centre(model))


def _assigned_centre(model: ClusterModel) -> Column:
    return get(matrix(model.centres), "cluster").alias("centre")
