"""Equivalent Spark ML feature and K-means pipelines, for tools that expect a ``PipelineModel``."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, clustering
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, zip_with

from farflung.functions.columns import matrix, quoted
from farflung.operators.categories import Encoding, count_values
from farflung.operators.features import FeatureSpec, Scaling
from farflung.operators.kmeans import KMeans
from farflung.operators.nearest import check_broadcast_size


def prepare_ml_input(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Filter to usable rows and convert array columns to Spark ML vectors."""
    return spec.usable(df).withColumns(
        {name: array_to_vector(name) for name in spec.arrays}
    )


def build_one_hot_stage(spec: FeatureSpec, handle_invalid: str = "error") -> Pipeline:
    """Return a stage that one-hot encodes each categorical column NAME as the vector NAME_vec.

    ``handle_invalid`` controls how unseen values are handled: ``error``, ``skip`` or ``keep``.
    """
    key_cols, index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in spec.categorical]
        for suffix in ("key", "index", "vec")
    )
    # The encoder rejects empty strings, so add a common prefix, which preserves the sort order.
    prefixed = (
        f"'=' || {quoted(n)} AS {quoted(key)}"
        for n, key in zip(spec.categorical, key_cols)
    )
    drop_last = spec.encoding == Encoding.DROP_LAST
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(prefixed)} FROM __THIS__"),
        StringIndexer(
            inputCols=key_cols,
            outputCols=index_cols,
            stringOrderType="frequencyDesc" if drop_last else "alphabetAsc",
            handleInvalid=handle_invalid,
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=drop_last),
    ]
    return Pipeline(stages=stages)


def build_pipeline(
    spec: FeatureSpec, settings: KMeans, handle_invalid: str = "error"
) -> Pipeline:
    """Return a pipeline that adds ``features`` and ``cluster`` to ``prepare_ml_input`` output.

    Spark ML only supports the sample standard deviation, so its z-scores are smaller than those
    of a ``FeatureSpace`` by a constant factor. This does not affect cluster assignments.
    """
    stages = [build_one_hot_stage(spec, handle_invalid)] if spec.categorical else []
    input_cols = [
        f"{name}_vec" if name in spec.categorical else name for name in spec.columns
    ]
    if spec.scaling == Scaling.NONE:
        stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    else:
        with_mean = spec.scaling == Scaling.ZSCORE
        stages.append(VectorAssembler(inputCols=input_cols, outputCol="unscaled"))
        stages.append(
            StandardScaler(
                withMean=with_mean, inputCol="unscaled", outputCol="features"
            )
        )
    kmeans = clustering.KMeans(
        predictionCol="cluster",
        k=settings.k,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        seed=settings.seed,
        # The block solver fails if there are fewer distinct rows than clusters.
        solver="row",
    )
    return Pipeline(stages=[*stages, kmeans])


def fit_pipeline(
    df: DataFrame, spec: FeatureSpec, settings: KMeans, handle_invalid: str = "error"
) -> PipelineModel:
    """Fit the pipeline from ``build_pipeline`` on ``prepare_ml_input`` output.

    Categorical columns that would produce no indicators are excluded, because Spark ML rejects
    empty vectors.
    """
    counts = count_values(df, spec.categorical, spec.encoding)
    columns = tuple(name for name in spec.columns if counts.get(name, True))
    encodable_spec = replace(
        spec, columns=columns, categorical=tuple(filter(counts.get, counts))
    )
    return build_pipeline(encodable_spec, settings, handle_invalid).fit(df)


def centres(model: PipelineModel) -> np.ndarray:
    """Return the centres of a fitted pipeline, in feature space."""
    return np.array(model.stages[-1].clusterCenters())


def assign(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Transform a prepared DataFrame and add each row's ``sq_dist`` to its assigned centre."""
    fitted_centres = centres(model)
    check_broadcast_size([fitted_centres])
    centre = matrix(fitted_centres)[col("cluster")]
    sq_diffs = zip_with(
        vector_to_array("features"), centre, lambda x, c: (x - c) * (x - c)
    )
    sq_dist = aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)
    return model.transform(df).withColumn("sq_dist", sq_dist)
