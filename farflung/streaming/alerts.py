"""Streaming outlier alerts, using the live centres and a threshold calibrated on historical data.

Each row counts once, even if it is duplicated or arbitrarily late, so no stream has a watermark.
Connections are scored before deduplication so that state holds ids for alerts, not for all traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lag,
    row_number,
    unix_micros,
)

from farflung.functions.columns import time_bucket
from farflung.operators.ranking import filter_top_n_candidates, get_top_n_per_group
from farflung.operators.revisions import get_latest_revisions, upsert
from farflung.plans.inputs import HistoricalBaseline
from farflung.plans.presets import (
    TOP_N,
    inclusive_threshold_rule,
    exclusive_threshold_rule,
)
from farflung.sources.layouts import FACTS
from farflung.sources.tables import Tables, stream_table
from farflung.streaming.copies import drop_copies
from farflung.streaming.models import live_connection_centres, live_detector
from farflung.streaming.running import StreamJob


def stream_conn_alerts(
    spark: SparkSession,
    tables: Tables,
    *,
    top_n: int = TOP_N,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Append one alert for each incoming connection whose distance exceeds the threshold."""
    job = StreamJob.open(spark, "conn-alerts", folder, every_seconds)
    return job.append(_build_connection_alerts(job, tables, top_n))


def stream_alert_bursts(
    spark: SparkSession,
    tables: Tables,
    *,
    top_n: int = TOP_N,
    gap_seconds: int = 600,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Sessionise each service's alerts into bursts, so that a series of attacks is one incident.

    A burst ends at a gap longer than ``gap_seconds``. The stream pre-aggregates alerts into time
    buckets of that length, which cannot span two bursts, and the stored buckets are merged into
    bursts. This reduces a spike on one service to a few rows and lets late alerts merge bursts.
    """
    job = StreamJob.open(spark, "alert-bursts", folder, every_seconds)
    buckets_df = (
        _build_connection_alerts(job, tables, top_n)
        .filter(col("seen_at").isNotNull())
        .groupBy("service", time_bucket("seen_at", gap_seconds).alias("slot"))
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("n_alerts"),
            F.max("dist").alias("max_dist"),
        )
    )
    stored_buckets_df = job.keep_aggregate(buckets_df, "service", "slot")

    window = Window.partitionBy("service").orderBy("slot")
    gap_micros = unix_micros("first_seen") - unix_micros(lag("last_seen").over(window))
    return (
        stored_buckets_df.withColumn("after_gap", gap_micros > gap_seconds * 1_000_000)
        .withColumn("burst", count_if("after_gap").over(window))
        .groupBy("service", "burst")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("max_dist").alias("max_dist"),
        )
        .drop("burst")
    )


def _build_connection_alerts(job: StreamJob, tables: Tables, top_n: int) -> DataFrame:
    detector = live_detector(
        job, HistoricalBaseline.of_connections, tables, exclusive_threshold_rule(top_n)
    )
    outliers_df = detector.outliers(stream_table(job.spark, tables, "conn_feed"))
    alerts_df = outliers_df.select(
        "conn_id", "seen_at", "service", "centre_id", "dist", "threshold"
    )
    return drop_copies(alerts_df, "conn_id")


def stream_top_outliers(
    spark: SparkSession,
    tables: Tables,
    *,
    top_n: int = TOP_N,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain a running top N of incoming connections by distance from their centres.

    The top N is the only state: a duplicate connection is either already in it or still below the
    cutoff. Each task emits only its top-N candidates.
    """
    job = StreamJob.open(spark, "top-outliers", folder, every_seconds)
    sort_order = [desc("dist"), asc("conn_id")]

    def merge_top_n(top_df: DataFrame | None, candidates_df: DataFrame) -> DataFrame:
        if top_df is not None:
            cutoff = top_df.filter(col("dist_rank") == top_n).first()
            candidates_df = candidates_df.filter(
                col("dist") >= (cutoff.dist if cutoff else 0)
            )
            candidates_df = candidates_df.union(top_df.drop("dist_rank"))
        rank = row_number().over(Window.orderBy(sort_order)).alias("dist_rank")
        return get_top_n_per_group(candidates_df.distinct(), top_n, *sort_order).select(
            rank, "*"
        )

    scored_df = live_connection_centres(job, tables).assign(
        stream_table(spark, tables, "conn_feed")
    )
    distances_df = scored_df.select("conn_id", "service", "centre_id", "dist")
    return job.keep_current(
        filter_top_n_candidates(distances_df, "dist", top_n, distinct=True), merge_top_n
    )


def stream_fact_alert_upsert(
    spark: SparkSession,
    tables: Tables,
    *,
    top_n: int = TOP_N,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain open transaction alerts, inserting, updating and deleting them as revisions arrive.

    Streaming state tracks each record's highest revision, so a late-arriving older revision cannot
    reopen an alert.
    """
    job = StreamJob.open(spark, "fact-alerts", folder, every_seconds)
    detector = live_detector(
        job, HistoricalBaseline.of_facts, tables, inclusive_threshold_rule(top_n)
    )

    def upsert_alerts(alerts_df: DataFrame | None, updates_df: DataFrame) -> DataFrame:
        scored_df = detector.model.assign(updates_df, keep_unusable=True).select(
            "fact_id", "revision", "shop_cd", "trans_amt", "centre_id", "sq_dist"
        )
        return upsert(alerts_df, scored_df, "fact_id").filter(
            detector.rule.flags(detector.threshold)
        )

    feed_df = stream_table(spark, tables, "fact_feed").select(
        "fact_id", "revision", *FACTS.features
    )
    return job.keep_current(get_latest_revisions(feed_df, "fact_id"), upsert_alerts)
