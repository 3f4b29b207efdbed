"""Score transactions against analyst-supplied cluster centres.

``sq_dist`` sums each feature's squared difference from the nearest centre, divided by the
feature's sample variance in the historical data. A row is flagged if its ``sq_dist`` is at least
the ``top_n``-th largest historical value. Rows with a null, NaN or infinite feature are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from farflung.frames import create_small_dataframe
from farflung.functions.columns import array_literal
from farflung.operators.models import assign_to_centre_sets, describe_centre_sets
from farflung.operators.outliers import (
    flag_above_quantile,
    flag_farthest,
    flag_farthest_per_group,
    flag_farthest_fraction,
)
from farflung.operators.quality import compute_silhouette_scores
from farflung.operators.revisions import get_latest_revisions
from farflung.plans.inputs import HistoricalBaseline
from farflung.plans.presets import FACT_SCALED, TOP_N, inclusive_threshold_rule
from farflung.sources.layouts import FACTS, WRONG_BOOKING
from farflung.sources.tables import Tables, read_table


def fact_nearest_centre(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each transaction's nearest live centre and its squared distance to that centre."""
    return (
        HistoricalBaseline.of_facts(spark, tables)
        .assigned()
        .select("fact_id", "centre_id", "sq_dist")
    )


def fact_cluster_profiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute size, wrong booking count, feature means and distance statistics per live cluster.

    Empty clusters are included.
    """
    baseline = HistoricalBaseline.of_facts(spark, tables)
    profiles = (
        baseline.assigned()
        .groupBy("centre_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("label") == WRONG_BOOKING).alias("n_wrong"),
            array(*map(avg, FACTS.features)).alias("mean_features"),
            avg("sq_dist").alias("mean_sq_dist"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
    )
    centres = create_small_dataframe(spark, zip(baseline.live.ids), "centre_id bigint")
    return centres.join(profiles, "centre_id", "left").fillna(0, ["n_rows", "n_wrong"])


def fact_centre_set_costs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the mean squared distance and mean distance for every centre set in one pass."""
    baseline = HistoricalBaseline.of_facts(spark, tables)
    scores = (
        assign_to_centre_sets(baseline.rows, baseline.sets)
        .groupBy("model")
        .agg(
            count_distinct("cluster").cast("int").alias("n_used"),
            count("*").alias("n_rows"),
            avg("sq_dist").alias("cost"),
            avg(sqrt("sq_dist")).alias("mean_dist"),
        )
    )
    summary = describe_centre_sets(spark, baseline.sets).join(scores, "model", "left")
    return summary.drop("model").fillna(0, ["n_used", "n_rows"])


def fact_centre_set_silhouette(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each centre set's silhouette score, which need not improve with more clusters."""
    baseline = HistoricalBaseline.of_facts(spark, tables)
    scores = zip(baseline.sets, compute_silhouette_scores(baseline.rows, baseline.sets))
    score_rows = ((centre_set.name, *score) for centre_set, score in scores)
    return create_small_dataframe(
        spark, score_rows, "set_name string, n_used int, silhouette double"
    )


def fact_outliers_given_centres(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """Return the flagged transactions with their original columns, ranked by distance."""
    baseline = HistoricalBaseline.of_facts(spark, tables)
    scored = baseline.assigned().select(
        "fact_id", *FACTS.columns, "centre_id", "sq_dist"
    )
    outliers = flag_farthest(scored, inclusive_threshold_rule(top_n))
    return outliers.rows.withColumn("dist_rank", outliers.rank("sq_dist"))


def fact_outlier_explanations(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N, min_share: float = 0.1
) -> DataFrame:
    """List the features contributing at least ``min_share`` of each outlier's squared distance."""
    baseline = HistoricalBaseline.of_facts(spark, tables)
    flagged = flag_farthest(baseline.assigned(), inclusive_threshold_rule(top_n)).rows
    return baseline.live.explain(flagged, "fact_id").filter(col("share") >= min_share)


def fact_outliers_per_cluster(
    spark: SparkSession, tables: Tables, *, one_in: int = 1000
) -> DataFrame:
    """Flag the farthest transactions in each cluster (0.1% by default).

    Per-cluster thresholds stop high-variance clusters from masking outliers in compact ones.
    """
    scored = fact_nearest_centre(spark, tables)
    flagged = flag_farthest_fraction(scored, "sq_dist", "centre_id", one_in)
    cluster_rows = col("group_rows").alias("cluster_rows")
    return flagged.select("fact_id", "centre_id", "sq_dist", "threshold", cluster_rows)


def fact_approx_top_percent(
    spark: SparkSession, tables: Tables, *, quantile: float = 0.99
) -> DataFrame:
    """Flag transactions using an approximate distance quantile (the farthest 1% by default).

    Intended for large tables, where a fixed top N would flag too few rows.
    """
    return flag_above_quantile(fact_nearest_centre(spark, tables), "sq_dist", quantile)


def fact_detector_agreement(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """List the centre sets that flag each transaction.

    Transactions flagged by every set are the highest-confidence outliers.
    """
    baseline = HistoricalBaseline.of_facts(spark, tables)
    assigned = assign_to_centre_sets(baseline.rows, baseline.sets, top_n)
    scored = assigned.select("fact_id", "label", "model", "sq_dist")
    set_name = array_literal([s.name for s in baseline.sets], "array<string>")[
        col("model")
    ]
    return (
        flag_farthest_per_group(scored, inclusive_threshold_rule(top_n), "model")
        .groupBy("fact_id", "label")
        .agg(sort_array(collect_list(set_name)).alias("set_names"))
        .withColumn("n_sets", size("set_names"))
        .withColumn("flagged_by_all", col("n_sets") == len(baseline.sets))
    )


def fact_detector_precision_recall(
    spark: SparkSession,
    tables: Tables,
    *,
    top_ns: Sequence[int] = (10, 100, 1000, 10000),
) -> DataFrame:
    """Compute precision and recall for detecting wrong bookings at each cutoff in ``top_ns``."""
    baseline = HistoricalBaseline.of_facts(spark, tables)
    scored = baseline.assigned().select("label", "sq_dist")
    outliers = flag_farthest(scored, inclusive_threshold_rule(max(top_ns)))
    cutoffs = [
        {"top_n": top_n, "threshold": min(outliers.top_distances[:top_n], default=None)}
        for top_n in sorted(set(top_ns))
    ]
    is_positive = col("label") == WRONG_BOOKING
    n_positives = (
        FACT_SCALED.usable(baseline.rows).filter(is_positive).agg(count("*")).scalar()
    )
    exploded_cutoffs = inline(
        array_literal(cutoffs, "array<struct<top_n: int, threshold: double>>")
    )
    return (
        outliers.rows.select("label", "sq_dist", exploded_cutoffs)
        .filter(col("sq_dist") >= col("threshold"))
        .groupBy("top_n", "threshold")
        .agg(count("*").alias("n_flagged"), count_if(is_positive).alias("n_hits"))
        .withColumn("precision", col("n_hits") / col("n_flagged"))
        .withColumn("recall", try_divide("n_hits", n_positives))
    )


def fact_feed_scores(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """Score each new transaction's latest revision using the baseline scaling and threshold.

    Scores are null if that revision has invalid features; there is no fallback to an earlier one.
    """
    detector = HistoricalBaseline.of_facts(spark, tables).detector(
        inclusive_threshold_rule(top_n)
    )
    feed = get_latest_revisions(read_table(spark, tables, "fact_feed"), "fact_id")
    scored = detector.score(feed, keep_unusable=True)
    return scored.select("fact_id", "revision", "centre_id", "sq_dist", "is_outlier")


def fact_incomplete_row_scores(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """Score incomplete transactions on their available features and impute the missing values.

    Other jobs skip these rows. Imputing from the nearest centre minimises the distance, so a row
    flagged here would be an outlier regardless of its missing values.
    """
    baseline = HistoricalBaseline.of_facts(spark, tables)
    detector = baseline.detector(inclusive_threshold_rule(top_n))
    incomplete = baseline.rows.filter(
        ~FACT_SCALED.is_usable(baseline.rows).eqNullSafe(True)
    )
    return baseline.live.assign_incomplete(incomplete).select(
        "fact_id",
        "missing_features",
        "centre_id",
        "sq_dist",
        "filled_features",
        detector.rule.flags(detector.threshold).alias("is_outlier"),
    )


def shop_week_outlier_summary(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """Aggregate distances and flagged amounts by shop and week to identify shops to investigate."""
    baseline = HistoricalBaseline.of_facts(spark, tables)
    flagged_amt = when(col("is_outlier"), F.abs("trans_amt")).otherwise(0.0)
    return (
        baseline.detector(inclusive_threshold_rule(top_n))
        .score(baseline.rows)
        .groupBy("shop_cd", "wk_id")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_outlier").alias("n_flagged"),
            F.sum(flagged_amt).alias("flagged_amt"),
            avg("sq_dist").alias("mean_sq_dist"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
    )
