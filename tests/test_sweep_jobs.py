"""Test fit quality in sweep and tuning jobs, and recompute their scores from the centres."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from farflung.operators.sampling import in_sample
from farflung.plans import sweeps, tuning
from farflung.sources.tables import read_table
from tests import brute_force as bf
from tests.comparing import parse_logged_reports, collect_rows

DATASETS = ["small", "awkward", "single"]

_SPACES = {
    "raw facts": bf.fact_numbers,
    "scaled facts": lambda rows: bf.scale_to_unit_std(bf.fact_numbers(rows)),
    "raw": bf.conn_numbers,
    "scaled": lambda rows: bf.scale_to_unit_std(bf.conn_numbers(rows)),
    "zscores": lambda rows: bf.zscores(bf.conn_numbers(rows)),
    "encoded": lambda rows: bf.scale_to_unit_std(bf.encode_drop_last(rows)),
    "full": lambda rows: bf.zscores(bf.encode_full(rows)),
}

SWEEPS = {
    sweeps.fact_cost_sweep_job: ("fact_lines", "raw facts", [*range(20, 301, 20)] * 2),
    sweeps.fact_scaled_sweep_job: ("fact_lines", "scaled facts", range(100, 401, 20)),
    sweeps.fact_entropy_sweep_job: ("fact_lines", "scaled facts", range(100, 401, 20)),
    sweeps.conn_cost_sweep_job: ("conn_lines", "raw", [*range(20, 101, 20)] * 2),
    sweeps.conn_scaled_sweep_job: ("conn_lines", "scaled", range(60, 271, 30)),
    sweeps.conn_encoded_sweep_job: ("conn_lines", "encoded", range(60, 271, 30)),
    sweeps.conn_entropy_sweep_job: ("conn_lines", "encoded", range(60, 271, 30)),
    sweeps.line_distance_sweep_job: (
        "conn_lines",
        "raw",
        [*range(5, 31, 5), *range(30, 101, 10)],
    ),
    sweeps.line_zscore_sweep_job: ("conn_lines", "zscores", range(60, 121, 10)),
    sweeps.line_encoded_sweep_job: ("conn_lines", "full", range(80, 161, 10)),
    sweeps.line_entropy_sweep_job: ("conn_lines", "full", range(80, 161, 10)),
    tuning.fact_sweep_resume: ("facts", "scaled facts", range(100, 401, 20)),
    tuning.fact_outlier_hits_by_k: ("facts", "scaled facts", tuning.DETECTOR_KS),
}


def reference_scores(points, rows, centres) -> dict:
    clusters, sq_dists = bf.assign(points, centres)
    threshold = bf.top_n_threshold(sq_dists)
    is_wrong = np.array([row["label"] == 0 for row in rows])
    return {
        "n_rows": len(rows),
        "cost": sq_dists.mean(),
        "mean_dist": np.sqrt(sq_dists).mean(),
        "entropy": bf.weighted_entropy(clusters, rows),
        "threshold": threshold,
        "n_wrong": is_wrong.sum(),
    }


@pytest.mark.parametrize("job", SWEEPS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("dataset", DATASETS)
def test_sweep_matches_reference_scores(spark, datasets, dataset, job):
    source, space, ks = SWEEPS[job]
    rows = bf.load(datasets[dataset], source)
    points = _SPACES[space](rows)
    results = collect_rows(job(spark, datasets[dataset]))

    assert sorted(result["k"] for result in results) == sorted(ks)
    assert len({(result.get("setting"), result["k"]) for result in results}) == len(ks)
    for result in results:
        bf.assert_good_fit(points, result["centres"], result["k"])
        for name, score in reference_scores(points, rows, result["centres"]).items():
            assert name not in result or result[name] == bf.close(score), name


def test_inspect_k_outside_sweep_is_logged_but_not_returned(spark, datasets, caplog):
    result = sweeps.fact_entropy_sweep_job(
        spark, datasets["medium"], ks=[3, 2], inspect_k=1100
    )
    reports = parse_logged_reports(caplog)
    n_rows = len(bf.load(datasets["medium"], "fact_lines"))
    inspected = [list(map(int, row)) for row in reports["Labels per cluster at k=1100"]]

    assert [row.k for row in result.collect()] == [2, 3]
    assert inspected == sorted(inspected) and {row[0] for row in inspected} == set(
        range(1100)
    )
    assert sum(row[-1] for row in inspected) == n_rows
    assert sum(int(row[-1]) for row in reports["Rows per cluster"]) == 3 * n_rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_inspection_writes_cluster_and_label_counts(spark, datasets, dataset, tmp_path):
    inspection_df = sweeps.cluster_inspection_job(
        spark, datasets[dataset], folder=str(tmp_path)
    )
    results = collect_rows(inspection_df.sort("cluster"))
    for source, space, k in (
        ("fact_lines", "scaled facts", 220),
        ("conn_lines", "encoded", 180),
    ):
        rows = bf.load(datasets[dataset], source)
        source_results, points = [
            r for r in results if r["source_table"] == source
        ], _SPACES[space](rows)
        centres = {result["cluster"]: result["centre"] for result in source_results}
        clusters = np.array(list(centres))[bf.assign(points, centres.values())[0]]

        bf.assert_good_fit(points, list(centres.values()), k)
        label_counts = Counter(zip(clusters, (str(row["label"]) for row in rows)))
        assert {
            (r["cluster"], r["label"]): r["n_rows"] for r in source_results
        } == label_counts
        assert {r["cluster"]: r["cluster_rows"] for r in source_results} == Counter(
            clusters
        )
    assert spark.read.parquet(str(tmp_path / "labels")).count() == len(results)


@pytest.mark.parametrize("dataset", DATASETS)
def test_backtest_scores_each_day_with_model_fitted_on_prior_data(
    spark, datasets, dataset
):
    history = bf.load(datasets[dataset], "connections")
    feed = bf.load(datasets[dataset], "feed")
    results = tuning.conn_daily_refit_backtest_job(spark, datasets[dataset]).collect()

    assert [result.sent_day for result in results] == sorted(
        {row["sent_at"].date() for row in feed}
    )
    for result in results:
        train_points = bf.conn_numbers(
            history + [r for r in feed if r["sent_at"].date() < result.sent_day]
        )
        day_rows = [row for row in feed if row["sent_at"].date() == result.sent_day]
        threshold = (
            bf.top_n_threshold(bf.assign(bf.zscores(train_points), result.centres)[1])
            ** 0.5
        )
        dists = (
            bf.assign(
                bf.zscores(bf.conn_numbers(day_rows), train_points), result.centres
            )[1]
            ** 0.5
        )
        is_attack = np.array(
            [row["label"] not in (None, "normal", "normal.") for row in day_rows]
        )

        bf.assert_good_fit(bf.zscores(train_points), result.centres, 150)
        assert result[1:4] == (len(train_points), len(day_rows), is_attack.sum())
        assert result.threshold == bf.close(threshold)
        for count, scores in (
            (result.n_flagged, dists),
            (result.n_hits, dists[is_attack]),
        ):
            assert (
                (scores > threshold + 1e-6).sum()
                <= count
                <= (scores > threshold - 1e-6).sum()
            )


def test_hits_count_wrong_bookings_at_or_above_threshold(spark, datasets):
    rows = bf.load(datasets["awkward"], "facts")
    points = _SPACES["scaled facts"](rows)
    is_wrong = np.array([row["label"] == 0 for row in rows])
    for result in collect_rows(
        tuning.fact_outlier_hits_by_k(spark, datasets["awkward"], ks=[1, 2, 9])
    ):
        is_flagged = bf.assign(points, result["centres"])[1] >= result["threshold"] * (
            1 - 1e-7
        )
        assert (result["n_flagged"], result["n_hits"]) == (
            is_flagged.sum(),
            (is_flagged & is_wrong).sum(),
        )


@pytest.mark.parametrize("dataset", DATASETS)
def test_first_lowest_cost_restart_is_marked_best(spark, datasets, dataset):
    points = _SPACES["zscores"](bf.load(datasets[dataset], "connections"))
    results = collect_rows(
        tuning.conn_best_of_restarts(spark, datasets[dataset]).orderBy("start_no")
    )

    assert [result["start_no"] for result in results] == list(range(1, 11))
    costs = [result["cost"] for result in results]
    assert len(set(costs)) == (10 if len(points) > 1 else 1)
    assert [result["is_best"] for result in results] == [
        i == np.argmin(costs) for i in range(10)
    ]
    for result in results:
        bf.assert_good_fit(points, result["centres"], 100)
        assert result["cost"] == bf.close(
            bf.assign(points, result["centres"])[1].mean()
        )


@pytest.mark.parametrize("dataset", DATASETS)
def test_sample_fit_is_scored_on_all_rows(spark, datasets, dataset):
    points = _SPACES["scaled facts"](bf.load(datasets[dataset], "facts"))
    (result,) = collect_rows(
        tuning.fact_sample_fit_full_score(spark, datasets[dataset])
    )

    assert result["n_rows"] == len(points)
    assert result["n_fitted"] > 0
    assert abs(result["n_fitted"] - 0.1 * len(points)) <= 5 * np.sqrt(
        0.09 * len(points)
    )
    assert result["cost"] == bf.close(bf.assign(points, result["centres"])[1].mean())
    facts_df = read_table(spark, datasets[dataset], "trans_facts")
    sampled_ids = {
        row.fact_id for row in facts_df.filter(in_sample("fact_id", 0.1, 42)).collect()
    }
    is_sampled = [
        row["fact_id"] in sampled_ids for row in bf.load(datasets[dataset], "facts")
    ]
    sample = points[is_sampled] if any(is_sampled) else points
    assert result["n_fitted"] == len(sample)
    assert result["sample_cost"] == bf.close(
        bf.assign(sample, result["centres"])[1].mean()
    )
    bf.assert_good_fit(sample, result["centres"], 240)


@pytest.mark.parametrize("dataset", DATASETS)
def test_selected_k_curves_and_flagged_rows_match_reference(
    spark, datasets, dataset, monkeypatch
):
    rows = bf.load(datasets[dataset], "facts")
    ks = [2, 10, 30, 100, 300]
    points = _SPACES["scaled facts"](rows)
    is_wrong = np.array([row["label"] == 0 for row in rows])
    fits, cost_sweep = [], tuning.cost_sweep
    monkeypatch.setattr(
        tuning, "cost_sweep", lambda *args: fits.extend(cost_sweep(*args)) or fits
    )
    flagged = collect_rows(
        tuning.fact_choose_k_and_detect(spark, datasets[dataset], ks=ks)
    )

    curves, outlier_sets = flagged[0]["curves"], []
    for k, (fit, _), curve_point in zip(ks, fits, curves, strict=True):
        scores, sq_dists = (
            reference_scores(points, rows, fit.centres),
            bf.assign(points, fit.centres)[1],
        )
        strict_mask, loose_mask = (
            sq_dists >= scores["threshold"] + tol for tol in (1e-7, -1e-7)
        )
        outlier_sets.append(
            [
                {row["fact_id"] for row in np.array(rows)[mask]}
                for mask in (strict_mask, loose_mask)
            ]
        )
        assert list(curve_point.values())[:3] == bf.close(
            [k, scores["cost"], scores["entropy"]]
        )
        assert (
            (strict_mask & is_wrong).sum()
            <= curve_point["n_hits"]
            <= (loose_mask & is_wrong).sum()
        )

    metrics = np.array(
        [[point["cost"], point["entropy"], -point["n_hits"]] for point in curves]
    )
    normalised = [
        (curve - curve.min()) / np.ptp(curve) for curve in metrics.T if np.ptp(curve)
    ]
    elbow = np.argmin((np.array(ks) - 2) / 298 + np.mean(normalised or [0], axis=0))
    assert {row["k"] for row in flagged} == {ks[elbow]}
    assert (
        outlier_sets[elbow][0]
        <= {row["fact_id"] for row in flagged}
        <= outlier_sets[elbow][1]
    )
    assert len(flagged) >= min(100, len(rows))


def test_sweep_resume_rejects_changed_data_or_seed(spark, datasets, tmp_path):
    def run_sweep(df, seed=42):
        options = {"ks": [2], "seed": seed, "folder": str(tmp_path)}
        return tuning.fact_sweep_resume(spark, {"trans_facts": df}, **options).collect()

    facts_df = read_table(spark, datasets["small"], "trans_facts")
    is_first = col("fact_id") == bf.load(datasets["small"], "facts")[0]["fact_id"]
    assert run_sweep(facts_df) == run_sweep(facts_df.repartition(3))
    with pytest.raises(ValueError, match="other rows"):
        run_sweep(
            facts_df.withColumn("trans_amt", col("trans_amt") + is_first.cast("int"))
        )
    with pytest.raises(ValueError, match="other settings"):
        run_sweep(facts_df, seed=1)


def test_sweep_resume_reuses_completed_fits_and_ignores_partial_writes(
    spark, datasets, tmp_path
):
    def run_sweep(ks, dataset="small"):
        result = tuning.fact_sweep_resume(
            spark, datasets[dataset], ks=ks, folder=str(tmp_path)
        )
        return result.orderBy("k")

    initial_df = run_sweep([3, 5])
    initial_df.filter("k = 5").replace(5, 7, "k").write.parquet(
        str(tmp_path / "k-7" / "stopped")
    )
    resumed = collect_rows(run_sweep([3, 5, 7]))

    assert resumed[:2] == collect_rows(initial_df)
    assert [(row["run_no"], len(row["centres"])) for row in resumed] == [
        (1, 3),
        (1, 5),
        (2, 7),
    ]
    assert collect_rows(run_sweep([3, 5, 7])) == resumed
    with pytest.raises(ValueError, match="other rows"):
        run_sweep([3, 5, 7], "awkward")
