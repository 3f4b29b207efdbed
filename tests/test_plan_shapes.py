"""Query plan checks for performance properties that timings on small tables cannot reveal."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import array, desc, rand

from farflung.frames import broadcast_if_small
from farflung.kernels.reading import PointReader
from farflung.operators.models import explode_matches
from farflung.operators.nearest import VectorColumn
from farflung.operators.ranking import filter_top_n_candidates, get_top_n_per_group
from farflung.plans import conn_scoring, detection, fact_scoring, loading, vectors
from farflung.plans.inputs import HistoricalBaseline
from farflung.plans.presets import exclusive_threshold_rule


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scoring_avoids_shuffles_and_joins_and_prunes_scan(spark, datasets, plan_of):
    plan = plan_of(
        fact_scoring.fact_nearest_centre(spark, datasets["small"]), "formatted"
    )
    assert not re.search("Exchange|Join|label", plan)
    assert "IsNotNull(trans_qty)" in plan


def test_distance_filter_evaluates_search_udf_once(spark, datasets, plan_of):
    baseline = HistoricalBaseline.of_connections(spark, datasets["small"])
    flagged_df = baseline.detector(exclusive_threshold_rule()).outliers(baseline.rows)
    assert plan_of(flagged_df).count("ArrowEvalPython") == 1


def test_exemplars_apply_group_limit_before_shuffle(spark, datasets, plan_of):
    plan = plan_of(conn_scoring.conn_cluster_exemplars(spark, datasets["small"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*5, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        loading.line_numeric_vectors,
        vectors.conn_zscore_vectors,
        vectors.conn_one_hot_full,
        vectors.conn_feed_features,
        vectors.conn_random_projection,
        conn_scoring.conn_cluster_label_counts,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, datasets, plan_of, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = plan_of(job(session, datasets["small"]), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_top_n_salts_first_shuffle_to_avoid_skew(spark, plan_of, by):
    df = spark.range(0, 1000, 1, 10).selectExpr("id % 2 AS kind", "id")
    plan = plan_of(get_top_n_per_group(df, 5, desc("id"), by=by))
    assert re.search(
        r"Exchange hashpartitioning\(.*_salt.*\n.*WindowGroupLimit.*5, Partial", plan
    )
    assert "_salt" in re.findall("Exchange.*", plan)[-1]


def test_tasks_prune_top_n_candidates_across_batches(spark):
    df = spark.range(0, 300_000, 1, 1).select(rand(1).alias("x"))
    matches = VectorColumn(array("x"), PointReader(1)).nearest_in_each(
        [np.zeros((1, 1))], 100
    )
    assert 100 <= filter_top_n_candidates(df, "x", 100).count() < 1000
    assert 100 <= explode_matches(df, matches).count() < 1000


def test_broadcasts_only_within_row_limit(spark, plan_of):
    assert "broadcast" in plan_of(
        broadcast_if_small(spark.range(3), limit=3), "extended"
    )
    assert "broadcast" not in plan_of(
        broadcast_if_small(spark.range(4), limit=3), "extended"
    )


def test_job_does_not_leak_cached_rdds(spark, datasets):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    detection.fact_outlier_job(spark, datasets["single"]).collect()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
