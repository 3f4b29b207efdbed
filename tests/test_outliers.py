"""Tests for outlier thresholds and ranking, with a focus on tie handling."""

import math
import random

import pytest

from farflung import Detector, Rule, flag_farthest
from farflung.frames import create_small_dataframe
from farflung.operators.outliers import flag_farthest_per_group, flag_farthest_fraction
from farflung.operators.ranking import with_cumulative_weight
from farflung.plans.inputs import HistoricalBaseline

DISTANCES = {
    "few": [1.0, 2.0],
    "distinct": [float(value) for value in range(3000)],
    "some ties": [9.0, 8.0] + [5.0] * 4 + [1.0] * 600,
    "a flood of ties": [9.0] + [5.0] * 2500 + [1.0] * 600,
    "zeros": [0.0] * 300,
}


def scored(spark, groups):
    rows = [(name, value) for name in groups for value in DISTANCES[name]]
    random.Random(0).shuffle(rows)
    return create_small_dataframe(spark, rows, "name string, sq_dist double")


def expected_outliers(name, top_n, inclusive=True):
    threshold = sorted(DISTANCES[name])[-top_n:][0]
    outlier_distances = (
        x for x in DISTANCES[name] if x > threshold or (inclusive and x == threshold)
    )
    return [(name, value, threshold) for value in sorted(outlier_distances)]


@pytest.mark.parametrize("name", DISTANCES)
@pytest.mark.parametrize("inclusive", [True, False])
def test_threshold_ties_are_all_included_or_all_excluded(spark, name, inclusive):
    outliers = flag_farthest(scored(spark, [name]), Rule(inclusive=inclusive, top_n=3))
    assert sorted(outliers.rows.collect()) == expected_outliers(name, 3, inclusive)


@pytest.mark.parametrize("top_n", [3, 2000])
@pytest.mark.parametrize("groups", [["few", "distinct", "some ties"], list(DISTANCES)])
def test_threshold_is_computed_per_group(spark, groups, top_n):
    flagged_df = flag_farthest_per_group(
        scored(spark, groups), Rule(top_n=top_n), "name"
    )
    expected = [row for name in groups for row in expected_outliers(name, top_n)]
    assert sorted(flagged_df.collect()) == sorted(expected)


@pytest.mark.parametrize("one_in", [1, 7, 1000])
def test_farthest_fraction_is_exact(spark, one_in):
    flagged_df = flag_farthest_fraction(
        scored(spark, DISTANCES), "sq_dist", "name", one_in
    )
    expected = (
        expected_outliers(name, math.ceil(len(values) / one_in))
        for name, values in DISTANCES.items()
    )
    assert sorted(flagged_df.drop("group_rows").collect()) == sorted(sum(expected, []))


def test_cumulative_weights_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("ab"), rng.randrange(80) - 40.0, rng.randrange(9))
        for _ in range(300)
    ]
    counts_df = create_small_dataframe(spark, rows, "name string, x double, n bigint")
    ranked = with_cumulative_weight(counts_df, "x", "n", ["name"]).collect()

    assert sorted(row[:3] for row in ranked) == sorted(rows)
    for row in ranked:
        group_rows = [(x, n) for name, x, n in rows if name == row.name]
        assert row.weight_below == sum(n for x, n in group_rows if x < row.x)
        assert row.weight_tied == sum(n for x, n in group_rows if x == row.x)
        assert row.weight_total == sum(n for _, n in group_rows)


def test_detector_with_supplied_centres_preserves_scores_after_reload(
    spark, datasets, tmp_path
):
    baseline = HistoricalBaseline.of_facts(spark, datasets["small"])
    path = str(tmp_path / "detector")
    detector = baseline.detector(Rule(top_n=10))
    detector.save(spark, path)
    flagged = Detector.load(spark, path).outliers(baseline.rows).collect()
    assert len(flagged) >= 10
    assert flagged == detector.outliers(baseline.rows).collect()
