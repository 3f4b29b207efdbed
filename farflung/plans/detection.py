"""Outlier detection jobs that fit K-means and flag the rows farthest from their centres.

``cluster`` is the zero-based index of a row's nearest centre. One row of each result holds all
``centres`` in feature space, so that the result can be validated without the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, sort_array, sqrt, when

from farflung.frames import create_small_dataframe, repartition_if_small
from farflung.functions.columns import quoted
from farflung.kernels.reading import PointReader
from farflung.operators.categories import Encoding
from farflung.operators.detector import Detector
from farflung.operators.features import FeatureSpec, Scaling
from farflung.operators.grouped import cluster_per_group, scale_per_group
from farflung.operators.kmeans import (
    DEFAULT_SEED,
    KMeans,
    fit_all,
    measure,
    suggested_k,
)
from farflung.operators.models import ClusterModel, fitted_points
from farflung.operators.nearest import VectorColumn
from farflung.operators.outliers import flag_farthest, flag_farthest_per_group
from farflung.operators.sweeps import assign_to_fits
from farflung.plans.inputs import (
    load_with_inferred_schema,
    read_parsed_connections,
    read_parsed_facts,
)
from farflung.plans.presets import (
    CENTRES_COLUMN,
    CONN_ENCODED,
    CONN_FULL_ZSCORES,
    FACT_SCALED,
    LONG_FIT,
    MULTI_START_FIT,
    TIGHT_FIT,
    TOP_N,
    inclusive_threshold_rule,
    exclusive_threshold_rule,
)
from farflung.reporting import report
from farflung.sources.layouts import CONNECTIONS, FACTS, Layout
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path


def fact_outlier_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 240,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Parse and cluster raw transaction files, returning the rows farthest from their centres."""
    parsed_df = read_parsed_facts(spark, tables)
    return _fit_and_flag_outliers(
        parsed_df, FACTS, FACT_SCALED, LONG_FIT.with_k(k, seed), top_n
    )


def conn_outlier_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 180,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Parse and cluster raw capture files, returning the connections farthest from their centres."""
    parsed_df = read_parsed_connections(spark, tables)
    return _fit_and_flag_outliers(
        parsed_df, CONNECTIONS, CONN_ENCODED, LONG_FIT.with_k(k, seed), top_n
    )


def inferred_outlier_job(
    spark: SparkSession,
    tables: Tables,
    *,
    names: Sequence[str] = CONNECTIONS.columns,
    separator: str = ",",
    categorical: Sequence[str] = (),
    k: int = 100,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Infer the schema of headerless files and return the rows farthest from their cluster centres.

    The files are loaded into ``folder`` as in ``line_inferred_load_job``. The features are the
    columns inferred as numeric, except ``label``, plus the one-hot encoded ``categorical`` columns,
    all scaled to unit standard deviation. Rows with a missing feature are skipped.
    """
    loaded_df, layout = load_with_inferred_schema(
        spark, tables, names, separator, folder
    )
    loaded_df = loaded_df.withColumns(
        {name: col(quoted(name)).cast("string") for name in categorical}
    )
    features = tuple(dict.fromkeys([*layout.numeric, *categorical]))
    if not features:
        if not loaded_df.isEmpty():
            raise ValueError(
                "No column is numeric throughout. Do the files have header lines?"
            )
        features = layout.features
    spec = FeatureSpec(
        features, Scaling.UNIT_DEVIATION, tuple(categorical), Encoding.DROP_LAST
    )
    schema_rows = (
        (name, sql_type, name in features) for name, sql_type in layout.types.items()
    )
    report(
        "Columns",
        create_small_dataframe(
            spark, schema_rows, "name string, type string, is_feature boolean"
        ),
    )
    return _fit_and_flag_outliers(
        loaded_df, layout, spec, LONG_FIT.with_k(k, seed), top_n
    )


def _fit_and_flag_outliers(
    parsed_df: DataFrame,
    layout: Layout,
    spec: FeatureSpec,
    settings: KMeans,
    top_n: int,
) -> DataFrame:
    with fitted_points(parsed_df, spec) as (feature_space, points):
        model = ClusterModel.of_points(feature_space, points, settings)
    columns = [quoted(name) for name in layout.columns]
    scored_df = model.assign(parsed_df).select(
        "line_id", *columns, "cluster", "sq_dist"
    )
    outliers_df = flag_farthest(scored_df, inclusive_threshold_rule(top_n)).rows
    report("Number of flagged rows", outliers_df.agg(count("*").alias("n_flagged")))
    report("Flagged rows", outliers_df.orderBy(desc("sq_dist")).select(columns))
    centres_col = model.centres_column(outliers_df, "line_id")
    return outliers_df.select(*columns, "cluster", "sq_dist", "threshold", centres_col)


def line_outlier_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 150,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Fit a detector on raw connection lines and return the lines that exceed its threshold.

    The detector is saved to ``folder`` so that ``apply_line_detector`` can score new lines.
    """
    parsed_df = read_parsed_connections(spark, tables)
    rule = exclusive_threshold_rule(top_n)
    with fitted_points(parsed_df, CONN_FULL_ZSCORES) as (feature_space, points):
        model = ClusterModel.of_points(
            feature_space, points, MULTI_START_FIT.with_k(k, seed)
        )
    outliers = flag_farthest(
        model.assign(parsed_df).select("line_id", "line", "cluster", "dist"), rule
    )
    Detector(model, rule, outliers.threshold).save(
        spark, folder or new_job_path(spark, "detector")
    )
    report(
        "Ten farthest lines",
        outliers.rows.orderBy(desc("dist")).select("line").limit(10),
    )
    centres_col = model.centres_column(outliers.rows, "line_id")
    return outliers.rows.select("line", "cluster", "dist", "threshold", centres_col)


def line_restart_detector_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 150,
    starts: int = 10,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Build the line detector from the best of several full restarts and compare their outliers.

    Returns one row per restart with its ``flagged_ids`` and ``n_shared``, the number also flagged
    by the lowest-cost fit. That fit's detector is saved to ``folder`` for ``apply_line_detector``.
    """
    parsed_df = read_parsed_connections(spark, tables)
    rule = exclusive_threshold_rule(top_n)
    with fitted_points(parsed_df, CONN_FULL_ZSCORES) as (feature_space, points):
        fits = fit_all(
            points, [TIGHT_FIT.with_k(k, seed + restart) for restart in range(starts)]
        )
        costs = [stats.cost for stats in measure(points, fits)]
    scored_df = assign_to_fits(parsed_df, feature_space, fits, top_n)
    scored_df = scored_df.select("model", "line_id", sqrt("sq_dist").alias("dist"))
    # Include rows at the threshold so its value is known even if no row exceeds it.
    # Fewer than top_n rows can exceed it, which bounds the collected id lists.
    candidates_df = flag_farthest_per_group(
        scored_df, replace(rule, inclusive=True), "model"
    )
    ids_col = collect_list(when(rule.flags(col("threshold")), col("line_id")))
    results = sorted(
        candidates_df.groupBy("model", "threshold").agg(sort_array(ids_col)).collect()
    )

    detector = Detector(ClusterModel.empty(feature_space), rule, None)
    summary_rows = []
    if fits:
        best_index, best_threshold, best_ids = results[costs.index(min(costs))]
        detector = Detector(
            ClusterModel(feature_space, fits[best_index].centres), rule, best_threshold
        )
        for (index, threshold, flagged_ids), fit, cost in zip(results, fits, costs):
            outlier_fields = threshold, flagged_ids, len({*flagged_ids} & {*best_ids})
            summary_rows.append(
                (
                    index + 1,
                    cost,
                    index == best_index,
                    *outlier_fields,
                    fit.centres.tolist(),
                )
            )
    detector.save(spark, folder or new_job_path(spark, "detector"))
    return create_small_dataframe(
        spark,
        summary_rows,
        "start_no int, cost double, is_best boolean, threshold double, "
        f"flagged_ids array<bigint>, n_shared int, {CENTRES_COLUMN}",
    )


def apply_line_detector(
    spark: SparkSession, tables: Tables, *, folder: str
) -> DataFrame:
    """Return the raw connection lines flagged by the detector saved in ``folder``."""
    outliers_df = Detector.load(spark, folder).outliers(
        read_parsed_connections(spark, tables)
    )
    return outliers_df.select("file_name", "line", "cluster", "dist", "threshold")


def conn_detector_on_new_data(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 150,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Fit and save a detector on the loaded connections, then reload it and score the feed.

    Returns one row per distinct valid feed connection. Unseen categories are encoded as all zeros.
    """
    folder = folder or new_job_path(spark, "detector")
    training_df = read_table(spark, tables, "net_connections")
    model = ClusterModel.fit(
        training_df, CONN_FULL_ZSCORES.fit(training_df), TIGHT_FIT.with_k(k, seed)
    )
    Detector.calibrate(model, exclusive_threshold_rule(top_n), training_df).save(
        spark, folder
    )

    detector = Detector.load(spark, folder)
    feed_df = CONN_FULL_ZSCORES.usable(read_table(spark, tables, "conn_feed"))
    scored_df = detector.score(feed_df).select(
        "conn_id", "cluster", "dist", "threshold", "is_outlier"
    )
    return scored_df.distinct().select(
        "*", detector.model.centres_column(feed_df, "conn_id")
    )


def fact_weekly_outliers(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 240,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag outlier transactions per week, scaling and clustering each week independently.

    Each week's centres are attached to its flagged row with the lowest ``fact_id``.
    """
    valid_df = repartition_if_small(
        FACT_SCALED.usable(read_table(spark, tables, "trans_facts"))
    )
    n_features = len(FACTS.features)
    settings = LONG_FIT.with_k(k, seed)
    scaled_df = scale_per_group(valid_df, FACT_SCALED.numbers(), n_features, "wk_id")
    vectors = VectorColumn(
        col("scaled"), PointReader(n_features), source=FACT_SCALED.numbers()
    )
    assigned_df, centres_df = cluster_per_group(scaled_df, vectors, "wk_id", settings)
    scored_df = assigned_df.select("fact_id", "wk_id", "label", "cluster", "sq_dist")
    outliers_df = flag_farthest_per_group(
        scored_df, inclusive_threshold_rule(top_n), "wk_id"
    )

    min_ids_df = outliers_df.groupBy("wk_id").agg(F.min("fact_id").alias("fact_id"))
    return outliers_df.join(
        min_ids_df.join(centres_df, "wk_id").drop("wk_id"), "fact_id", "left"
    )


def embedding_outliers(
    spark: SparkSession,
    tables: Tables,
    *,
    width: int = 64,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag outliers in a table of embeddings, choosing k with the square-root heuristic."""
    embeddings_df = read_table(spark, tables, "embeddings")
    spec = FeatureSpec(
        ("embedding",), Scaling.UNIT_DEVIATION, arrays={"embedding": width}
    )
    feature_space = spec.fit(embeddings_df)
    model = ClusterModel.fit(
        embeddings_df,
        feature_space,
        LONG_FIT.with_k(max(suggested_k(feature_space.n_rows), 1), seed),
    )
    scored_df = model.assign(embeddings_df).select(
        "vec_id", "label", "cluster", "sq_dist"
    )
    outliers_df = flag_farthest(scored_df, inclusive_threshold_rule(top_n)).rows
    return outliers_df.select("*", model.centres_column(outliers_df, "vec_id"))
