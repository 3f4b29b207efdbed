"""Tests for k-means fit quality, convergence and consistency of the large-input code paths."""

import os
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from farflung import ClusterModel, FeatureSpec, KMeans, cost_sweep
from farflung.kernels import blocks, picking
from farflung.kernels.blocks import Centres
from farflung.kernels.reading import PointReader
from farflung.operators import nearest, seeding, spark_ml
from farflung.operators import points as points_module
from farflung.operators.grouped import cluster_per_group
from farflung.operators.kmeans import fit_all, measure, refine_centres, suggested_k
from farflung.operators.nearest import VectorColumn
from farflung.operators.points import CachedPoints, packed_points
from farflung.operators.sweeps import choose_elbow_index
from farflung.plans.presets import FACT_SCALED
from farflung.sources.tables import read_table
from tests import brute_force as bf

MEANS = np.array([[0, 0], [0, 50], [50, 0], [1e9, 1e9], [1e9 + 50, 1e9]])
NOISE = np.random.default_rng(0).normal(size=(2000, 2))
# Five tight clusters, two very far from the origin, plus duplicates of one point making up a third of all rows.
POINTS = np.vstack([MEANS.repeat(400, axis=0) + NOISE, np.zeros((1000, 2))])


def vectors() -> VectorColumn:
    return VectorColumn(col("point"), PointReader(2))


@pytest.fixture(scope="module")
def rows(spark):
    table = pa.table({"point": POINTS.tolist(), "part": np.arange(len(POINTS)) % 3 - 1})
    return spark.createDataFrame(table).repartition(3)


@pytest.fixture
def points(rows):
    with packed_points(rows, vectors()) as packed:
        yield packed


def test_recovers_well_separated_clusters(points):
    (fit,) = fit_all(points, [KMeans(5)])
    assert np.sqrt(bf.assign(MEANS, fit.centres)[1]).max() < 0.3
    assert sorted(measure(points, [fit])[0].sizes) == [400, 400, 400, 400, 1400]


def test_large_k_returns_all_centres(points):
    for fit in fit_all(points, KMeans().sweep([1000, 5000])):
        bf.assert_good_fit(POINTS, fit.centres, fit.settings.k)


def test_seeding_partitions_large_candidate_pool_across_executors(points, monkeypatch):
    driver_pid = os.getpid()
    original_pick = picking.pick

    def checked_pick(batches, scale):
        for batch in batches:
            assert (
                os.getpid() != driver_pid
                and max(map(len, batch["weights"].to_pylist())) <= 8 * 50
            )
            yield from original_pick([batch], scale)

    monkeypatch.setattr(seeding, "MAX_PART_CANDIDATES", 50)
    monkeypatch.setattr(picking, "pick", checked_pick)
    (fit,) = fit_all(points, [KMeans(201)])
    bf.assert_good_fit(POINTS, fit.centres, 201)


def test_more_initializations_reduce_cost(points):
    def compute_costs(starts):
        settings = [
            KMeans(12, max_iterations=1, starts=starts, seed=seed) for seed in range(30)
        ]
        return [stats.cost for stats in measure(points, fit_all(points, settings))]

    assert np.mean(compute_costs(10)) < 0.99 * np.mean(compute_costs(1))


def test_nearby_heavily_duplicated_points_get_separate_centres(spark):
    duplicates = np.array([[x, 0.0] for x in range(10)]).repeat(3000, axis=0)
    all_points = np.vstack([duplicates, NOISE[:300] * 20])
    with packed_points(
        spark.createDataFrame(pa.table({"point": all_points.tolist()})), vectors()
    ) as cached_points:
        (fit,) = fit_all(cached_points, [KMeans(30)])
    assert bf.assign(duplicates, fit.centres)[1].max() < 0.01


def test_fits_share_data_passes(points, monkeypatch):
    passes, original_tally = [], CachedPoints.tally
    monkeypatch.setattr(
        CachedPoints,
        "tally",
        lambda *a, **kw: passes.append(1) or original_tally(*a, **kw),
    )
    fits = fit_all(points, KMeans(max_iterations=4, tolerance=0).sweep(range(20, 40)))
    assert [(len(fit.centres), fit.iterations) for fit in fits] == [
        (k, 4) for k in range(20, 40)
    ]
    assert len(passes) <= 11


def test_fit_depends_on_seed_and_is_reproducible_after_unpersist(points):
    settings = [KMeans(12, max_iterations=3, seed=seed) for seed in (1, 2)]
    first_fit, other_seed_fit = fit_all(points, settings)
    points.blocks.unpersist(blocking=True)
    refit, _ = fit_all(points, settings)
    assert np.array_equal(first_fit.centres, refit.centres)
    assert not np.array_equal(first_fit.centres, other_seed_fit.centres)


def test_fit_stops_at_tolerance_and_keeps_empty_clusters(points):
    initial_centres = np.vstack([MEANS + 1, [[-1e6, 0]]])
    assert refine_centres(points, initial_centres, KMeans(tolerance=2)).iterations == 1
    converged_fit = refine_centres(points, initial_centres, KMeans(tolerance=1))
    assert converged_fit.iterations == 2
    assert converged_fit.centres == bf.close(bf.kmeans_step(POINTS, initial_centres))


def test_trimming_selects_farthest_points_per_task_not_per_block(points):
    packed_batches = points.blocks.toArrow().to_batches()
    totals = pa.Table.from_batches(
        blocks.tally_near(packed_batches, {0: Centres(MEANS)}, 1.0, 10, 1.0)
    )
    trimmed_sq_dists = sorted(totals["sq_dist"].drop_null().to_pylist())
    assert trimmed_sq_dists == bf.close(np.sort(bf.assign(POINTS, MEANS)[1])[-10:])
    assert sum(row[0] for row in totals["totals"].to_pylist()) == len(POINTS)


def test_shuffle_aggregation_matches_driver_aggregation(points, monkeypatch):
    models = [Centres(MEANS), Centres(MEANS[:2])]
    driver_totals = points.tally(models)
    monkeypatch.setattr(points_module, "MAX_UNREDUCED_VALUES", 0)
    for expected, actual in zip(driver_totals, points.tally(models), strict=True):
        assert actual.sizes.tolist() == expected.sizes.tolist()
        assert (actual.cost, actual.mean_dist) == bf.close(
            (expected.cost, expected.mean_dist)
        )
        assert actual.means == bf.close(expected.means)


@pytest.mark.parametrize(
    "limit", [(points_module, "MAX_UNREDUCED_VALUES"), (nearest, "MAX_COORDINATES")]
)
def test_fit_is_unchanged_by_shuffle_aggregation_or_chunked_centres(
    points, monkeypatch, limit
):
    (expected,) = fit_all(points, [KMeans(25, max_iterations=2)])
    monkeypatch.setattr(*limit, 40)
    (fit,) = fit_all(points, [expected.settings])
    assert fit.centres == pytest.approx(expected.centres, rel=1e-12, abs=1e-9)


def test_models_are_batched_to_stay_within_coordinate_limit(rows, points, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_COORDINATES", 200)
    settings = KMeans(20, max_iterations=2)
    assigned_df, centres_df = cluster_per_group(rows, vectors(), "part", settings)
    centres_by_part = dict(centres_df.collect())
    for row in assigned_df.collect()[::50]:
        assert (
            row.cluster
            == bf.assign(np.array([row.point]), centres_by_part[row.part])[0][0]
        )

    models = [MEANS[::step] for step in (1, -1) * 15]
    matches = rows.select(vectors().nearest_in_each(models)["cluster"]).first()[0]
    assert matches == [matches[0], 4 - matches[0]] * 15
    assert (
        len(fit_all(points, [replace(settings, k=2, seed=seed) for seed in range(3)]))
        == 3
    )
    with pytest.raises(ValueError, match="coordinates"):
        vectors().nearest(np.zeros((101, 2)))


def test_finds_all_centres_with_many_identical_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    duplicates_df = session.range(3000).select(
        expr("array(double(id % 3), 0D) AS point")
    )
    with packed_points(duplicates_df, vectors()) as points:
        (fit,) = fit_all(points, [KMeans(3)])
    assert sorted(fit.centres.tolist()) == [[0, 0], [1, 0], [2, 0]]


def test_high_cardinality_categorical_is_processed_in_chunks(spark):
    df = spark.range(0, 3000, 1, 1).select(
        col("id").cast("string").alias("code"), (col("id") % 2 * 100).alias("x")
    )
    space = FeatureSpec(("code", "x"), categorical=("code",)).fit(df)
    assigned_rows = ClusterModel.fit(df, space, KMeans(2)).assign(df).collect()
    assert len({(row.x, row.cluster) for row in assigned_rows}) == 2
    assert [row.sq_dist for row in assigned_rows] == bf.close([1 - 1 / 1500] * 3000)


def test_cost_is_no_worse_than_spark_ml(spark, datasets):
    df = spark_ml.prepare_ml_input(
        read_table(spark, datasets["small"], "trans_facts"), FACT_SCALED
    )
    model = spark_ml.fit_pipeline(df, FACT_SCALED, KMeans(40))
    ((_, stats),) = cost_sweep(df, FACT_SCALED.fit(df), [KMeans(40)])
    assert (
        stats.cost <= 1.02 * spark_ml.assign(model, df).agg(avg("sq_dist")).first()[0]
    )


def test_suggested_k_and_elbow_selection():
    assert [suggested_k(n) for n in (1, 500, 100_009)] == [1, 16, 224]
    assert choose_elbow_index([10, 20, 30, 40], [[9, 2, 1.8, 1.7], [0, 0, 0, 0]]) == 1
    assert choose_elbow_index([10, 20, 30, 40], [[9, 6, 3, 2.9], [0, 0, -5, -5]]) == 2
    assert choose_elbow_index([10], [[1]]) == 0


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="positive"):
        KMeans(0)
