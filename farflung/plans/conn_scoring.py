"""Jobs that score connections against analyst-supplied centres.

``dist`` is the Euclidean distance to the nearest centre, with each feature scaled by its population
standard deviation in the historical baseline. A row is flagged if its ``dist`` strictly exceeds the
baseline's ``top_n``-th largest. Rows with a null, NaN or infinite numeric feature are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
)

from farflung.frames import with_bounded_fan_in
from farflung.functions.columns import utc_day
from farflung.operators.counting import count_rows, fraction_of_group, sum_counts
from farflung.operators.models import assign_to_centre_sets, describe_centre_sets
from farflung.operators.outliers import flag_farthest
from farflung.operators.quality import (
    distance_auc,
    entropy,
    weighted_entropy,
    with_information,
)
from farflung.plans.attacks import NORMAL, attack_name, with_attack_category
from farflung.plans.inputs import HistoricalBaseline
from farflung.plans.presets import TOP_N, exclusive_threshold_rule
from farflung.sources.layouts import CONNECTIONS
from farflung.sources.tables import Tables, read_table

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def conn_cluster_label_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cross-tabulate the live clusters against labels, ranked both by count and by label."""
    counts_df = count_rows(
        HistoricalBaseline.of_connections(spark, tables).assigned(),
        "centre_id",
        "label",
    )
    cluster_window = Window.partitionBy("centre_id")
    label_order = asc_nulls_last("label")
    return counts_df.withColumns(
        {
            "count_rank": row_number().over(
                cluster_window.orderBy(desc("n_rows"), label_order)
            ),
            "label_rank": row_number().over(cluster_window.orderBy(label_order)),
        }
    )


def conn_cluster_entropy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the label distribution and label entropy of each live cluster."""
    baseline = HistoricalBaseline.of_connections(spark, tables)
    labelled_df = baseline.live.assign(baseline.rows.dropna(subset="label"))
    counts_df = count_rows(labelled_df, "centre_id", "label")
    sorted_counts = sort_array(collect_list(struct("label", "n_rows")))
    return (
        with_information(counts_df, "centre_id")
        .groupBy("centre_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sorted_counts["label"].alias("labels"),
            sorted_counts["n_rows"].alias("label_counts"),
            entropy(),
        )
    )


def conn_centre_set_entropy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score all supplied centre sets by size-weighted label entropy in a single pass."""
    baseline = HistoricalBaseline.of_connections(spark, tables)
    assigned_df = assign_to_centre_sets(
        baseline.rows.dropna(subset="label"), baseline.sets
    )
    entropy_df = weighted_entropy(count_rows(assigned_df, "model", "cluster", "label"))
    summary_df = describe_centre_sets(spark, baseline.sets).join(
        entropy_df, "model", "left"
    )
    return summary_df.drop("model").fillna(0, ["n_rows"])


def conn_cluster_exemplars(
    spark: SparkSession, tables: Tables, *, count: int = 5
) -> DataFrame:
    """Return up to ``count`` connections nearest each cluster's centre, regardless of its size."""
    distance_window = Window.partitionBy("centre_id").orderBy("dist", "conn_id")
    rank = row_number().over(distance_window).alias("exemplar_rank")
    assigned_df = HistoricalBaseline.of_connections(spark, tables).assigned()
    # Spark applies the rank limit in each task before the shuffle, avoiding shuffling whole clusters.
    ranked_df = assigned_df.select(
        "centre_id", rank, "conn_id", "service", "label", "dist"
    )
    return ranked_df.filter(col("exemplar_rank") <= count)


def conn_approx_distance_quantiles(
    spark: SparkSession,
    tables: Tables,
    *,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of each live cluster's distances, as candidates for alert thresholds."""
    probabilities = [permille / 1000 for permille in permilles]
    return (
        HistoricalBaseline.of_connections(spark, tables)
        .assigned()
        .transform(with_bounded_fan_in)
        .groupBy("centre_id")
        .agg(
            F.count("*").alias("n_rows"),
            percentile_approx("dist", probabilities, _QUANTILE_ACCURACY).alias(
                "quantile_dist"
            ),
        )
        .withColumn("permille", lit(list(permilles)))
        .select("centre_id", "n_rows", inline(arrays_zip("permille", "quantile_dist")))
        .select("centre_id", "permille", "n_rows", "quantile_dist")
    )


def conn_outliers_given_centres(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """Return the flagged connections with their categorical columns, label, centre and distance."""
    assigned_df = HistoricalBaseline.of_connections(spark, tables).assigned()
    scored_df = assigned_df.select(
        "conn_id", *CONNECTIONS.categorical, "label", "centre_id", "dist"
    )
    return flag_farthest(scored_df, exclusive_threshold_rule(top_n)).rows


def conn_outlier_explanations(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N, min_share: float = 0.1
) -> DataFrame:
    """Return the features contributing at least ``min_share`` of each outlier's squared distance."""
    baseline = HistoricalBaseline.of_connections(spark, tables)
    outliers_df = flag_farthest(
        baseline.assigned(), exclusive_threshold_rule(top_n)
    ).rows
    return baseline.live.explain(outliers_df, "conn_id").filter(
        col("share") >= min_share
    )


def conn_distance_auc(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the ROC AUC of each attack versus normal traffic, using distance as the score."""
    scored_df = (
        HistoricalBaseline.of_connections(spark, tables)
        .assigned()
        .select("dist", attack_name())
    )
    return distance_auc(scored_df, "dist", "attack", NORMAL)


def conn_feed_detection_by_category(
    spark: SparkSession, tables: Tables, *, top_n: int = TOP_N
) -> DataFrame:
    """Report the detection rate per attack category and the false positive rate on new connections."""
    detector = HistoricalBaseline.of_connections(spark, tables).detector(
        exclusive_threshold_rule(top_n)
    )
    counts_df = (
        detector.score(read_table(spark, tables, "conn_feed"))
        .transform(_deduplicate_connections, "label", "is_outlier")
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"), count_if("is_outlier").alias("n_flagged"))
    )
    return (
        with_attack_category(counts_df, read_table(spark, tables, "attack_types"))
        .groupBy("category")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_flagged").alias("n_flagged"))
        .withColumn("flagged_share", col("n_flagged") / col("n_rows"))
    )


def conn_feed_label_confusion(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the feed's confusion matrix, predicting each cluster's most frequent baseline label."""
    baseline = HistoricalBaseline.of_connections(spark, tables)
    labelled_df = baseline.live.assign(baseline.rows.dropna(subset="label"))
    cluster_labels_df = (
        count_rows(labelled_df, "centre_id", "label")
        .groupBy("centre_id")
        .agg(min_by("label", struct(-col("n_rows"), "label")).alias("predicted_label"))
    )
    return (
        baseline.live.assign(read_table(spark, tables, "conn_feed"))
        .transform(_deduplicate_connections, "centre_id", "label")
        .transform(count_rows, "centre_id", "label")
        .join(cluster_labels_df, "centre_id", "left")
        .transform(sum_counts, "label", "predicted_label")
    )


def conn_feed_cluster_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the daily drift of new traffic from the baseline, to indicate when to refit.

    ``drift`` is the total variation distance between the daily and baseline cluster distributions.
    It equals the sum of the positive changes in share, so clusters absent on a day need no row.
    """
    baseline = HistoricalBaseline.of_connections(spark, tables)
    baseline_shares_df = count_rows(baseline.assigned(), "centre_id").select(
        "centre_id", (col("n_rows") / baseline.space.n_rows).alias("usual_share")
    )
    feed_df = read_table(spark, tables, "conn_feed").dropna(subset="seen_at")
    daily_stats_df = (
        baseline.live.assign(feed_df.withColumn("seen_day", utc_day("seen_at")))
        .transform(_deduplicate_connections, "seen_day", "centre_id", "dist")
        .groupBy("seen_day", "centre_id")
        .agg(F.count("*").alias("n_rows"), F.sum("dist").alias("total_dist"))
    )
    share_delta = fraction_of_group("seen_day") - coalesce("usual_share", lit(0.0))
    return (
        daily_stats_df.join(baseline_shares_df, "centre_id", "left")
        .withColumn("gain", greatest(share_delta, lit(0.0)))
        .groupBy("seen_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total_dist") / F.sum("n_rows")).alias("mean_dist"),
            least(F.sum("gain"), lit(1.0)).alias("drift"),
        )
    )


def _deduplicate_connections(scored_feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``conn_id`` and ``columns`` and deduplicate redelivered connections.

    Duplicates get identical scores, so deduplication can run after scoring, on fewer columns.
    """
    return scored_feed.select("conn_id", *columns).distinct()
