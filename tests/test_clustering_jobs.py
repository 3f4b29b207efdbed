"""Tests for cluster fitting, refinement and sampling jobs against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from farflung import FeatureSpace
from farflung.plans import clustering, exploration, vectors
from tests import brute_force as bf
from tests.comparing import parse_logged_reports, collect_rows

pytestmark = pytest.mark.parametrize("dataset", ["small", "awkward", "single"])


def assert_describes_clusters(results, points, k):
    centres = [result["centre"] for result in results]
    clusters, sq_dists = bf.assign(points, centres)
    bf.assert_good_fit(points, centres, k)
    for cluster, result in enumerate(results):
        assert (result["cluster"], result["n_rows"]) == (
            cluster,
            (clusters == cluster).sum(),
        )
        assert result["sum_sq_dist"] == bf.close(sq_dists[clusters == cluster].sum())


def test_saved_model(spark, datasets, dataset):
    features = bf.fact_numbers(bf.load(datasets[dataset], "facts"))
    results = collect_rows(
        clustering.fact_model_fit_and_save(spark, datasets[dataset]).sort("cluster")
    )
    assert_describes_clusters(results, bf.scale_to_unit_std(features), 240)
    assert results[-1]["deviations"] == bf.close(bf.deviations(features, 1))


def test_saved_spark_ml_model(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "complete_connections")
    summary_df = clustering.conn_ml_model_fit_and_save(spark, datasets[dataset])
    results = collect_rows(summary_df.sort("cluster"))
    encoded = bf.encode_drop_last(rows)
    stddevs = np.array(results[0]["deviations"])
    assert stddevs == bf.close(bf.deviations(encoded, 1))
    # Scale by the model's own standard deviations: rounding differences shift columns far from 0.
    assert_describes_clusters(
        results, encoded / np.where(stddevs, stddevs, np.inf), 180
    )


def test_assignments(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "complete_connections")
    points = bf.scale_to_unit_std(bf.encode_drop_last(rows))
    results = collect_rows(
        clustering.conn_cluster_assignments(spark, datasets[dataset]).sort("conn_id")
    )
    clusters, sq_dists = bf.assign(points, results[0]["centres"])

    bf.assert_good_fit(points, results[0]["centres"], 180)
    assert all(result["centres"] is None for result in results[1:])
    assert [(r["conn_id"], r["label"], r["cluster"]) for r in results] == [
        (row["conn_id"], row["label"], cluster) for row, cluster in zip(rows, clusters)
    ]
    assert [result["sq_dist"] for result in results] == bf.close(sq_dists)


def test_warm_start(spark, datasets, dataset):
    points = bf.fact_numbers(bf.load(datasets[dataset], "facts"))
    centre_rows = bf.load(datasets[dataset], "fact_centres")
    centres, divisors = bf.fact_numbers(centre_rows), bf.sample_divisors(points)
    iterations, max_shift = 0, np.inf
    while iterations < 40 and max_shift > 1e-5:
        new_centres = bf.kmeans_step(points, centres, divisors)
        max_shift = np.linalg.norm((new_centres - centres) / divisors, axis=1).max()
        centres, iterations = new_centres, iterations + 1
    sizes = Counter(bf.assign(points, centres, divisors)[0])

    results = collect_rows(
        clustering.fact_kmeans_warm_start(spark, datasets[dataset]).sort("centre_id")
    )
    assert [tuple(result.values()) for result in results] == [
        (row["centre_id"], pytest.approx(centre, rel=1e-12), sizes[cluster], iterations)
        for cluster, (row, centre) in enumerate(zip(centre_rows, centres))
    ]


def test_cost_by_iteration(spark, datasets, dataset):
    points = bf.conn_numbers(bf.load(datasets[dataset], "connections"))
    centres = bf.conn_numbers(bf.load(datasets[dataset], "conn_centres"))
    divisors = bf.population_divisors(points)
    expected = []
    for iteration in range(21):
        cost = bf.assign(points, centres, divisors)[1].mean()
        expected.append((iteration, len(points), bf.close(cost)))
        centres = bf.kmeans_step(points, centres, divisors)

    costs_df = clustering.conn_kmeans_cost_by_round(spark, datasets[dataset])
    assert sorted(map(tuple, costs_df.collect())) == expected


def test_trimmed_kmeans(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "facts")
    centre_rows = bf.load(datasets[dataset], "fact_centres")
    points = bf.fact_numbers(rows)
    centres = bf.fact_numbers(centre_rows)
    divisors = bf.sample_divisors(points)
    for _ in range(21):
        clusters, sq_dists = bf.assign(points, centres, divisors)
        flagged = sq_dists >= 0.999999 * bf.top_n_threshold(sq_dists)
        centres = bf.kmeans_step(points[~flagged], centres, divisors)

    results = (
        clustering.fact_trimmed_kmeans(spark, datasets[dataset])
        .sort("fact_id")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (
            row["fact_id"],
            row["label"],
            centre_rows[cluster]["centre_id"],
            bf.close(sq_dist),
        )
        for row, cluster, sq_dist, is_flagged in zip(rows, clusters, sq_dists, flagged)
        if is_flagged
    ]


@pytest.mark.parametrize(
    ("job", "source", "numbers"),
    [
        (exploration.fact_explore_job, "fact_lines", bf.fact_numbers),
        (exploration.conn_explore_job, "conn_lines", bf.conn_numbers),
    ],
)
def test_exploration(spark, datasets, dataset, job, source, numbers, caplog):
    rows = bf.load(datasets[dataset], source)
    results = collect_rows(job(spark, datasets[dataset]).sort("cluster"))
    centres = list({result["cluster"]: result["centre"] for result in results}.values())
    labels = [row["label"] for row in rows]

    bf.assert_good_fit(numbers(rows), centres, 2)
    cluster_label_counts = Counter(zip(bf.assign(numbers(rows), centres)[0], labels))
    assert {
        (r["cluster"], r["label"]): r["n_rows"] for r in results
    } == cluster_label_counts
    assert {r["label"]: r["label_rows"] for r in results} == Counter(labels)
    reports = parse_logged_reports(caplog)
    assert list(map(len, reports.values())) == [
        len({*labels}),
        len(centres),
        min(25, len(rows)),
        len(cluster_label_counts),
    ]
    by_label = [n for _, n in Counter(labels).most_common()]
    by_cluster = [
        n
        for _, n in sorted(
            cluster_label_counts.most_common(), key=lambda pair: pair[0][0]
        )
    ]
    assert [int(row[-1]) for row in reports["Rows per label"]] == by_label
    assert [int(row[-1]) for row in reports["Labels per cluster"]] == by_cluster


def assert_clustered_sample(results, sampled, points, fraction):
    expected = fraction * len(points)
    assert abs(len(results) - expected) <= 5 * np.sqrt(expected * (1 - fraction))
    assert Counter(map(tuple, sampled)) <= Counter(map(tuple, points))
    centres = {result["cluster"]: result["centre"] for result in results}
    for result, point in zip(results, sampled):
        (index,), _ = bf.assign(np.array([point]), list(centres.values()))
        assert list(centres.items())[index] == (result["cluster"], result["centre"])


def test_sample_export(spark, datasets, dataset, tmp_path):
    points = bf.conn_numbers(bf.load(datasets[dataset], "conn_lines"))
    folder = tmp_path / "export"
    export_df = exploration.line_sample_export_job(
        spark, datasets[dataset], folder=str(folder)
    )
    results = collect_rows(export_df)
    fields = [list(map(float, result["export_line"].split(","))) for result in results]

    assert [values[0] for values in fields] == [result["cluster"] for result in results]
    assert_clustered_sample(results, [values[1:] for values in fields], points, 0.05)
    written = [
        line for path in folder.glob("part-*") for line in path.read_text().splitlines()
    ]
    assert sorted(written) == sorted(result["export_line"] for result in results)


def assert_projected(results, points, projection):
    assert np.linalg.norm(projection, axis=1) == bf.close(np.ones(38))
    assert np.array([[r["x"], r["y"], r["z"]] for r in results]) == bf.close(
        points @ projection
    )


def test_projected_sample(spark, datasets, dataset):
    points = bf.conn_numbers(bf.load(datasets[dataset], "conn_lines"))
    results = collect_rows(exploration.conn_projection_job(spark, datasets[dataset]))
    assert_clustered_sample(
        results, [result["features"] for result in results], points, 0.01
    )
    for result in results:
        assert_projected([result], np.array([result["features"]]), results[0]["matrix"])


def test_projection_of_all_rows(spark, datasets, dataset):
    points = bf.conn_numbers(bf.load(datasets[dataset], "connections"))
    results = collect_rows(
        vectors.conn_random_projection(spark, datasets[dataset]).sort("conn_id")
    )
    assert_projected(results, points, results[0]["matrix"])
    assert all(result["matrix"] is None for result in results[1:])


def test_feature_table_saves_feature_space(spark, datasets, dataset, tmp_path):
    vectors.conn_feature_table(spark, datasets[dataset], folder=str(tmp_path))
    encoded = bf.encode_drop_last(bf.load(datasets[dataset], "complete_connections"))
    space = FeatureSpace.load(spark, str(tmp_path / "space"))
    assert space.deviations == bf.close(bf.deviations(encoded, 1))
