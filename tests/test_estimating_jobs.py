"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from farflung.plans import conn_scoring, fact_scoring, profiling
from farflung.plans.common_sql import CONN_SCORING_CTES
from farflung.plans.fact_scoring_sql import FACT_NEAREST_CENTRE
from farflung.sources.tables import read_table
from tests import brute_force as bf
from tests.comparing import assert_same_rows, collect_rows, run_sql

pytestmark = pytest.mark.parametrize("dataset", ["medium", "awkward", "single"])


def assert_between_ranks(
    value: float, sorted_values: list[float], min_rank: float, max_rank: float
) -> None:
    ranks = (
        min(max(rank, 1), len(sorted_values))
        for rank in (math.floor(min_rank), math.ceil(max_rank))
    )
    low, high = sorted(sorted_values[rank - 1] for rank in ranks)
    assert low * (1 - 1e-7) <= value <= high * (1 + 1e-7)


def test_approx_top_percent(spark, datasets, dataset):
    scores = run_sql(datasets[dataset], FACT_NEAREST_CENTRE)
    sq_dists_desc = sorted(scores["sq_dist"].to_pylist(), reverse=True)
    n_rows = scores.num_rows
    flagged_df = fact_scoring.fact_approx_top_percent(spark, datasets[dataset])
    ((threshold,),) = flagged_df.select("threshold").distinct().collect()

    assert_between_ranks(threshold, sq_dists_desc, 0.009 * n_rows, 0.011 * n_rows + 1)
    expected = scores.filter(pc.field("sq_dist") >= threshold * (1 - 1e-8))
    assert_same_rows(flagged_df.drop("threshold"), expected)


def test_approx_distance_quantiles(spark, datasets, dataset):
    sql = f"WITH {CONN_SCORING_CTES} SELECT centre_id, list(dist ORDER BY dist) FROM live GROUP BY 1"
    dists_by_centre = dict(zip(*run_sql(datasets[dataset], sql).to_pydict().values()))
    results = conn_scoring.conn_approx_distance_quantiles(
        spark, datasets[dataset]
    ).collect()

    expected_keys = [
        (centre_id, permille)
        for centre_id in dists_by_centre
        for permille in (500, 900, 990, 999)
    ]
    assert sorted(result[:2] for result in results) == sorted(expected_keys)
    for centre_id, permille, n_rows, quantile in results:
        assert n_rows == len(dists_by_centre[centre_id])
        min_rank, max_rank = (
            n_rows * (permille + error) / 1000 for error in (-0.5, 0.5)
        )
        assert_between_ranks(quantile, dists_by_centre[centre_id], min_rank, max_rank)


def test_approx_distinct_vectors(spark, datasets, dataset):
    rows = bf.load(datasets[dataset], "connections")
    vectors_by_label = defaultdict(list)
    for row, vector in zip(rows, bf.conn_numbers(rows)):
        vectors_by_label[row["label"]].append(tuple(vector))
    results = profiling.conn_approx_distinct_vectors(spark, datasets[dataset]).collect()

    assert {label: (n_rows, n_distinct) for label, n_rows, n_distinct in results} == {
        label: (len(vectors), pytest.approx(len(set(vectors)), rel=0.02))
        for label, vectors in vectors_by_label.items()
    }


def test_row_sample_is_unbiased_and_independent_of_partitioning(
    spark, datasets, dataset
):
    table = run_sql(datasets[dataset], "FROM net_connections")
    sample = collect_rows(profiling.conn_row_sample(spark, datasets[dataset]))
    sample_counts = Counter(row["label"] for row in sample)

    for label, n_rows in Counter(table["label"].to_pylist()).most_common(3):
        assert abs(sample_counts[label] - 0.05 * n_rows) <= 5 * math.sqrt(
            0.0475 * n_rows
        )
    repartitioned_df = read_table(
        spark, datasets[dataset], "net_connections"
    ).repartition(5)
    ids = pa.array([row["conn_id"] for row in sample], pa.int64())
    resampled_df = profiling.conn_row_sample(
        spark, {"net_connections": repartitioned_df}
    )
    assert_same_rows(resampled_df, table.filter(pc.field("conn_id").isin(ids)))
