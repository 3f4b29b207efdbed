"""K-means jobs on the loaded tables, fitted from scratch or warm-started from supplied centres."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farflung.frames import (
    cached,
    repartition_deterministically,
    create_small_dataframe,
    repartition_if_small,
)
from farflung.functions.columns import array_literal
from farflung.operators import spark_ml
from farflung.operators.kmeans import (
    DEFAULT_SEED,
    cost_curve,
    measure,
    refine_centres,
    fit_trimmed_centres,
)
from farflung.operators.models import ClusterModel
from farflung.operators.outliers import Rule, flag_farthest
from farflung.plans.inputs import HistoricalBaseline
from farflung.plans.presets import CONN_ENCODED, FACT_SCALED, LONG_FIT, TOP_N
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path

# Also trim rows just below the threshold, so that floating-point rounding cannot split near-ties.
TRIM_MARGIN = 0.999999


def fact_model_fit_and_save(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 240,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Cluster the transactions, save the model to ``folder`` and summarise the reloaded model.

    Returns one row per centre with its scaled coordinates, the standard ``deviations`` used for
    scaling, and the cluster's row count and sum of squared distances.
    """
    folder = folder or new_job_path(spark, "fact-model")
    facts_df = read_table(spark, tables, "trans_facts")
    ClusterModel.fit(
        facts_df, FACT_SCALED.fit(facts_df), LONG_FIT.with_k(k, seed)
    ).save(spark, folder)

    model = ClusterModel.load(spark, folder)
    return _describe_clusters(
        model.assign(facts_df), model.centres, model.space.deviations or []
    )


def conn_ml_model_fit_and_save(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 180,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Cluster the connections with a standard Spark ML ``PipelineModel`` and save it to ``folder``.

    Any Spark application can load the model without this package. Returns a summary of the
    reloaded model in the same format as ``fact_model_fit_and_save``.
    """
    folder = folder or new_job_path(spark, "conn-ml-model")
    input_df = spark_ml.prepare_ml_input(
        read_table(spark, tables, "net_connections"), CONN_ENCODED
    )
    if input_df.isEmpty():
        return _describe_clusters(
            create_small_dataframe(spark, [], "cluster int, sq_dist double"), [], []
        )
    with cached(repartition_deterministically(input_df, "conn_id")) as cached_df:
        spark_ml.fit_pipeline(cached_df, CONN_ENCODED, LONG_FIT.with_k(k, seed)).save(
            folder
        )

    model = PipelineModel.load(folder)
    assigned_df = spark_ml.assign(model, repartition_if_small(input_df))
    stddevs = model.stages[-2].std.toArray()
    return _describe_clusters(assigned_df, spark_ml.centres(model), stddevs)


def _describe_clusters(
    assigned_df: DataFrame, centres: Sequence[np.ndarray], stddevs: Sequence[float]
) -> DataFrame:
    indexed_centres = enumerate(centre.tolist() for centre in centres)
    cluster_stats_df = assigned_df.groupBy("cluster").agg(
        count("*").alias("n_rows"), F.sum("sq_dist").alias("sum_sq_dist")
    )
    return (
        create_small_dataframe(
            assigned_df.sparkSession,
            indexed_centres,
            "cluster int, centre array<double>",
        )
        .withColumn("deviations", array_literal(stddevs))
        .join(cluster_stats_df, "cluster", "left")
        .fillna(0, ["n_rows", "sum_sq_dist"])
    )


def conn_cluster_assignments(
    spark: SparkSession, tables: Tables, *, k: int = 180, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the encoded and scaled connections and return each one's cluster and squared distance.

    The centres are attached to the row with the lowest ``conn_id``.
    """
    valid_df = CONN_ENCODED.usable(read_table(spark, tables, "net_connections"))
    model = ClusterModel.fit(
        valid_df, CONN_ENCODED.fit(valid_df), LONG_FIT.with_k(k, seed)
    )
    centres_col = model.centres_column(valid_df, "conn_id")
    return model.assign(valid_df).select(
        "conn_id", "label", "cluster", "sq_dist", centres_col
    )


def fact_kmeans_warm_start(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run K-means to convergence from the live transaction centres, preserving their ids.

    Returns each centre in unscaled units, its row count, and the number of iterations run.
    """
    baseline = HistoricalBaseline.of_facts(spark, tables)
    live_model = baseline.live
    with live_model.points(baseline.rows) as points:
        fit = refine_centres(points, live_model.centres, LONG_FIT)
        (stats,) = measure(points, [fit])
    centre_rows = zip(live_model.ids, fit.centres.tolist(), stats.sizes.tolist())
    refined_df = create_small_dataframe(
        spark, centre_rows, "centre_id bigint, centre array<double>, n_rows bigint"
    )
    return refined_df.withColumn("rounds", lit(fit.iterations))


def conn_kmeans_cost_by_round(
    spark: SparkSession, tables: Tables, *, iterations: int = 20
) -> DataFrame:
    """Return the K-means cost at each iteration, starting from the live connection centres."""
    baseline = HistoricalBaseline.of_connections(spark, tables)
    with baseline.live.points(baseline.rows) as points:
        curve = cost_curve(points, baseline.live.centres, iterations)
    costs = (
        (iteration, stats.n_rows, stats.cost)
        for iteration, stats in enumerate(curve)
        if stats.n_rows
    )
    return create_small_dataframe(
        spark, costs, "round_no int, n_rows bigint, cost double"
    )


def fact_trimmed_kmeans(
    spark: SparkSession, tables: Tables, *, iterations: int = 20, top_n: int = TOP_N
) -> DataFrame:
    """Refit the live centres without the current outliers, then flag the farthest transactions.

    With standard K-means, extreme transactions can pull a centre towards them and go undetected.
    """
    baseline = HistoricalBaseline.of_facts(spark, tables)
    live_model = baseline.live
    with live_model.points(baseline.rows) as points:
        centres = fit_trimmed_centres(
            points, live_model.centres, iterations, top_n, TRIM_MARGIN
        )
    assigned_df = replace(live_model, centres=centres).assign(baseline.rows)
    scored_df = assigned_df.select("fact_id", "label", "centre_id", "sq_dist")
    return flag_farthest(scored_df, Rule(top_n=top_n, margin=TRIM_MARGIN)).rows.drop(
        "threshold"
    )
