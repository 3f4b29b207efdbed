"""Tests that fitted detectors flag exactly the rows farthest from their reported centres."""

from collections import Counter

import numpy as np
import pytest

from farflung.operators import nearest
from farflung.plans import detection
from farflung.sources.layouts import CONNECTIONS, FACTS
from tests import brute_force as bf
from tests.comparing import collect_rows

pytestmark = pytest.mark.parametrize("dataset", ["small", "awkward", "single"])


def extract_centres(results: list[dict], key: str | None = None) -> list:
    (centres_row,) = (result for result in results if result["centres"] is not None)
    assert key is None or centres_row[key] == min(result[key] for result in results)
    return centres_row["centres"]


def assert_flags_farthest_rows(
    results, rows, points, centres, key_columns, distance_column="sq_dist"
):
    """Assert that exactly the farthest rows are flagged, allowing for rounding at the threshold."""
    clusters, distances = bf.assign(points, centres)
    distances = distances if distance_column == "sq_dist" else np.sqrt(distances)
    threshold = bf.top_n_threshold(distances)
    keys = [tuple(row[name] for name in key_columns) for row in rows]
    expected = dict(zip(keys, zip(clusters, distances)))

    flagged = Counter()
    for result in results:
        key = tuple(result[name] for name in key_columns)
        flagged[key] += 1
        assert (result["cluster"], result[distance_column]) == bf.close(expected[key])
        assert result["threshold"] == bf.close(threshold)
    tol = 1e-6 * (1 + threshold)
    assert flagged >= Counter(
        k for k, is_outlier in zip(keys, distances > threshold + tol) if is_outlier
    )
    assert flagged <= Counter(
        k for k, is_outlier in zip(keys, distances >= threshold - tol) if is_outlier
    )
    assert (
        len(results) >= min(100, len(rows))
        if distance_column == "sq_dist"
        else len(results) < 100
    )


def test_flags_outliers_in_transaction_lines(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "fact_lines")
    points = bf.scale_to_unit_std(bf.fact_numbers(rows))
    results = collect_rows(detection.fact_outlier_job(spark, datasets[dataset]))
    bf.assert_good_fit(points, extract_centres(results), 240)
    assert_flags_farthest_rows(
        results, rows, points, extract_centres(results), FACTS.columns
    )


def test_flags_outliers_in_connection_lines(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "conn_lines")
    points = bf.scale_to_unit_std(bf.encode_drop_last(rows))
    results = collect_rows(detection.conn_outlier_job(spark, datasets[dataset]))
    bf.assert_good_fit(points, extract_centres(results), 180)
    assert_flags_farthest_rows(
        results, rows, points, extract_centres(results), CONNECTIONS.columns
    )


def test_line_detector_flags_same_outliers_after_reload(
    spark, datasets, dataset, tmp_path
):
    rows = bf.load(datasets[dataset], "conn_lines")
    folder = str(tmp_path / "detector")
    points = bf.zscores(bf.encode_full(rows))
    results = collect_rows(
        detection.line_outlier_job(spark, datasets[dataset], folder=folder)
    )
    reloaded_results = collect_rows(
        detection.apply_line_detector(spark, datasets[dataset], folder=folder)
    )

    assert Counter((r["line"], r["dist"]) for r in reloaded_results) == Counter(
        (r["line"], r["dist"]) for r in results
    )
    if len(rows) == 1:
        assert not results
    else:
        bf.assert_good_fit(points, extract_centres(results), 150)
        assert_flags_farthest_rows(
            results, rows, points, extract_centres(results), ["line"], "dist"
        )


def test_detector_uses_best_of_ten_restarts(spark, datasets, dataset, tmp_path):
    rows = bf.load(datasets[dataset], "conn_lines")
    folder = str(tmp_path / "detector")
    points = bf.zscores(bf.encode_full(rows))
    ids = np.array([row["line_id"] for row in rows])
    results = detection.line_restart_detector_job(
        spark, datasets[dataset], folder=folder
    ).collect()
    best = min(results, key=lambda result: result.cost)

    assert [(r.start_no, r.is_best) for r in results] == [
        (n, n == best.start_no) for n in range(1, 11)
    ]
    assert len({result.cost for result in results}) == (10 if len(rows) > 1 else 1)
    for result in results:
        dists = np.sqrt(bf.assign(points, result.centres)[1])
        required_ids, allowed_ids = (
            {*ids[dists > result.threshold + tol]} for tol in (1e-6, -1e-6)
        )
        bf.assert_good_fit(points, result.centres, 150)
        assert (result.cost, result.threshold) == bf.close(
            (np.mean(dists**2), bf.top_n_threshold(dists))
        )
        assert (
            required_ids <= {*result.flagged_ids} <= allowed_ids
            and len(result.flagged_ids) < 100
        )
        assert result.flagged_ids == sorted(result.flagged_ids)
        assert result.n_shared == len({*result.flagged_ids} & {*best.flagged_ids})
    reloaded_results = detection.apply_line_detector(
        spark, datasets[dataset], folder=folder
    ).collect()
    expected_lines = (row["line"] for row in rows if row["line_id"] in best.flagged_ids)
    assert Counter(row.line for row in reloaded_results) == Counter(expected_lines)


def test_detector_on_new_data(spark, datasets, dataset):
    history = bf.load(datasets[dataset], "complete_connections")
    feed = bf.load(datasets[dataset], "complete_feed")
    results = collect_rows(
        detection.conn_detector_on_new_data(spark, datasets[dataset]).sort("conn_id")
    )
    centres = extract_centres(results, "conn_id")
    train_features = bf.encode_full(history)

    bf.assert_good_fit(bf.zscores(train_features), centres, 150)
    threshold = np.sqrt(
        bf.top_n_threshold(bf.assign(bf.zscores(train_features), centres)[1])
    )
    clusters, sq_dists = bf.assign(
        bf.zscores(bf.encode_full(feed, history), train_features), centres
    )
    assert [result["conn_id"] for result in results] == [row["conn_id"] for row in feed]
    assert [result["cluster"] for result in results] == clusters.tolist()
    assert [result["dist"] for result in results] == bf.close(np.sqrt(sq_dists))
    assert results[0]["threshold"] == bf.close(threshold)
    assert all(r["is_outlier"] == (r["dist"] > r["threshold"]) for r in results)


def test_fits_one_detector_per_week(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "facts")
    results = collect_rows(detection.fact_weekly_outliers(spark, datasets[dataset]))
    for week in {row["wk_id"] for row in rows + results}:
        week_rows = [row for row in rows if row["wk_id"] == week]
        week_results = [result for result in results if result["wk_id"] == week]
        points = bf.scale_to_unit_std(bf.fact_numbers(week_rows))
        centres = extract_centres(week_results, "fact_id")
        bf.assert_good_fit(points, centres, 240)
        assert_flags_farthest_rows(
            week_results, week_rows, points, centres, ["fact_id", "label"]
        )


@pytest.mark.parametrize(
    "coordinates", [nearest.MAX_COORDINATES, 15 * 64], ids=["whole", "sliced"]
)
def test_flags_outliers_in_embeddings(
    spark, datasets, dataset, monkeypatch, coordinates
):
    monkeypatch.setattr(nearest, "MAX_COORDINATES", coordinates)
    rows = bf.load(datasets[dataset], "embeddings")
    points = bf.scale_to_unit_std(np.array([row["embedding"] for row in rows]))
    results = collect_rows(detection.embedding_outliers(spark, datasets[dataset]))
    centres = extract_centres(results, "vec_id")
    bf.assert_good_fit(points, centres, round((len(rows) / 2) ** 0.5))
    assert_flags_farthest_rows(results, rows, points, centres, ["vec_id", "label"])
