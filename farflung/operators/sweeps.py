"""K-means hyperparameter sweeps. Features are fitted once and models share passes over the data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from farflung.frames import create_small_dataframe
from farflung.functions.columns import quoted
from farflung.kernels import labels
from farflung.operators.counting import sum_counts
from farflung.operators.features import FeatureSpace, FeatureSpec
from farflung.operators.kmeans import (
    KMeansFit,
    KMeans,
    fit_all,
    fit_as_completed,
    measure,
)
from farflung.operators.models import explode_matches, scaled_points
from farflung.operators.nearest import (
    check_broadcast_size,
    split_into_broadcast_batches,
)
from farflung.operators.outliers import Rule, flag_farthest_per_group
from farflung.operators.points import ClusterStats
from farflung.sources.sinks import ResultFolder
from farflung.workspace import materialize

_STORED_FIT = (
    "k int, run_no int, n_rows bigint, cost double, centres array<array<double>>, "
    "settings string, space string, input_hash string"
)


def fit_sweep(
    rows: DataFrame, space: FeatureSpace, settings: Sequence[KMeans]
) -> list[KMeansFit]:
    """Fit one model per entry in ``settings``. Returns no fits if there are no usable rows."""
    with scaled_points(rows, space) as points:
        return fit_all(points, settings)


def cost_sweep(
    rows: DataFrame, space: FeatureSpace, settings: Sequence[KMeans]
) -> list[tuple[KMeansFit, ClusterStats]]:
    """Like ``fit_sweep``, but also compute distance statistics for each fit's final centres."""
    with scaled_points(rows, space) as points:
        fits = fit_all(points, settings)
        return list(zip(fits, measure(points, fits)))


def resume_sweep(
    rows: DataFrame,
    space: FeatureSpace,
    settings: Sequence[KMeans],
    folder: str,
    max_fits: int,
) -> None:
    """Fit the k values missing from the sweep saved in ``folder``, in batches of ``max_fits``.

    Each fit is saved as soon as it completes, with its settings, feature space and input hash.
    Raises ``ValueError`` if the folder contains fits for different rows, features or settings.
    """
    spark = rows.sparkSession
    input_hash = _input_hash(rows, space.spec)
    json_by_k = {
        config.k: json.dumps(asdict(config) | {"k": None}) for config in settings
    }
    saved_fits = load_sweep(spark, folder).drop("centres", "space").collect()
    for row in saved_fits:
        if row.input_hash != input_hash:
            raise ValueError(f"{folder} holds a sweep over other rows or features.")
        if row.settings not in (
            [json_by_k[row.k]] if row.k in json_by_k else json_by_k.values()
        ):
            raise ValueError(
                f"{folder} holds a sweep with other settings: {row.settings}"
            )
    missing = [
        config for config in settings if config.k not in {row.k for row in saved_fits}
    ]
    if not missing:
        return

    store = ResultFolder(spark, folder)
    space_json = json.dumps(space.to_dict())
    first_run = max((row.run_no for row in saved_fits), default=0) + 1
    with scaled_points(rows, space) as points:
        for run_no, batch in enumerate(batched(missing, max_fits), first_run):
            for completed in fit_as_completed(points, batch):
                for fit, stats in zip(completed, measure(points, completed)):
                    k, results = fit.settings.k, (
                        stats.n_rows,
                        stats.cost,
                        fit.centres.tolist(),
                    )
                    row = k, run_no, *results, json_by_k[k], space_json, input_hash
                    store.put(
                        f"k-{k}", create_small_dataframe(spark, [row], _STORED_FIT)
                    )


def _input_hash(rows: DataFrame, spec: FeatureSpec) -> str:
    """Hash the feature spec and the usable rows' features, independently of row order."""
    hashes = xxhash64(lit(json.dumps(asdict(spec))), *map(quoted, spec.columns))
    n_rows, total = (
        spec.usable(rows).agg(count("*"), F.sum(hashes.cast("decimal(38)"))).first()
    )
    return f"{n_rows}:{total}"


def load_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Load the completed fits from ``folder``, each with the ``run_no`` that produced it."""
    return ResultFolder(spark, folder).read(_STORED_FIT)


def fits_to_dataframe(spark: SparkSession, fits: Sequence[KMeansFit]) -> DataFrame:
    """Return ``k`` and ``centres`` for each ``model`` ID used by ``assign_to_fits``."""
    records = (
        (model_id, fit.settings.k, fit.centres.tolist())
        for model_id, fit in enumerate(fits)
    )
    return create_small_dataframe(
        spark, records, "model int, k int, centres array<array<double>>"
    )


def assign_to_fits(
    rows: DataFrame,
    space: FeatureSpace,
    fits: Sequence[KMeansFit],
    top_n: int | None = None,
) -> DataFrame:
    """Assign rows to their nearest centre in each fit, like ``assign_to_centre_sets``."""
    matches = space.scaled_vectors().nearest_in_each(
        [fit.centres for fit in fits], top_n
    )
    return explode_matches(space.spec.usable(rows), matches)


def count_labels(
    rows: DataFrame, space: FeatureSpace, fits: Sequence[KMeansFit], label: str
) -> DataFrame:
    """Count labelled rows per ``model``, ``cluster`` and label in a single pass.

    Tasks return partial counts, which avoids duplicating each row per model.
    """
    vectors = space.scaled_vectors()
    labelled_df = space.spec.usable(rows.dropna(subset=label))
    input_df = labelled_df.select(
        vectors.column.alias("vector"), col(label).alias("label")
    )
    schema = (
        f"model int, cluster int, label {dict(input_df.dtypes)['label']}, n_rows bigint"
    )
    counts_df = create_small_dataframe(rows.sparkSession, [], schema)
    indexed_centres = [(model_id, fit.centres) for model_id, fit in enumerate(fits)]
    for batch in map(
        dict, split_into_broadcast_batches(indexed_centres, lambda item: item[1].size)
    ):
        check_broadcast_size(list(batch.values()))
        kernel = partial(labels.count, reader=vectors.reader, models=batch)
        counts_df = counts_df.union(input_df.mapInArrow(kernel, schema))
    counts_df = counts_df.withColumnRenamed("label", label)
    return materialize(sum_counts(counts_df, "model", "cluster", label))


def count_hits(
    rows: DataFrame,
    space: FeatureSpace,
    fits: Sequence[KMeansFit],
    top_n: int,
    hit_condition: Column,
) -> DataFrame:
    """Flag each ``model``'s ``top_n`` farthest rows, including ties, and count the hits."""
    assigned_df = assign_to_fits(rows, space, fits, top_n)
    scored_df = assigned_df.select("model", "sq_dist", hit_condition.alias("is_hit"))
    return (
        flag_farthest_per_group(scored_df, Rule(top_n=top_n), "model")
        .groupBy("model", "threshold")
        .agg(count("*").alias("n_flagged"), count_if("is_hit").alias("n_hits"))
    )


def choose_elbow_index(ks: Sequence[int], curves: Sequence[Sequence[float]]) -> int:
    """Return the index of the k at the common elbow of ``curves``, where lower is better.

    Each non-constant curve, and k itself, is min-max scaled to [0, 1]. The elbow minimizes the
    mean of the curves plus k, since beyond it the curves improve more slowly than k grows.
    """

    def min_max_scale(values: Sequence[float]) -> np.ndarray:
        return (np.array(values) - min(values)) / (np.ptp(values) or 1)

    scaled_curves = [min_max_scale(curve) for curve in curves if np.ptp(curve)]
    return int(
        np.argmin(min_max_scale(ks) + sum(scaled_curves) / max(len(scaled_curves), 1))
    )
