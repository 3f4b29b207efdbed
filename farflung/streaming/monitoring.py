"""Streaming connection metrics. Each connection is counted once, even if duplicated or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from farflung.frames import broadcast_if_small
from farflung.functions.columns import utc_hour
from farflung.operators.categories import unpivot_categories
from farflung.operators.statistics import compute_moments, with_feature_names
from farflung.plans.presets import CONN_RAW
from farflung.sources.layouts import CONNECTIONS
from farflung.sources.tables import Tables, read_table, stream_table
from farflung.streaming.copies import drop_copies
from farflung.streaming.models import live_connection_centres
from farflung.streaming.running import StreamJob


def stream_cluster_hourly_stats(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Aggregate traffic by live cluster and UTC hour of event time; late rows update their hour."""
    job = StreamJob.open(spark, "hourly-stats", folder, every_seconds)
    live_centres = live_connection_centres(job, tables)
    feed = stream_table(spark, tables, "conn_feed").filter(col("seen_at").isNotNull())
    hourly_stats = (
        live_centres.assign(feed)
        .select("conn_id", utc_hour("seen_at").alias("hour_start"), "centre_id", "dist")
        .transform(drop_copies, "conn_id")
        .groupBy("hour_start", "centre_id")
        .agg(
            count("*").alias("n_rows"),
            avg("dist").alias("mean_dist"),
            F.max("dist").alias("max_dist"),
        )
    )
    return job.keep_aggregate(hourly_stats, "hour_start", "centre_id")


def stream_feature_stats(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Track each feature's running mean, standard deviation and range for later rescaling."""
    feed = CONN_RAW.usable(stream_table(spark, tables, "conn_feed"))
    deduped = drop_copies(
        feed.select("conn_id", CONN_RAW.numbers().alias("features")), "conn_id"
    )
    job = StreamJob.open(spark, "feature-stats", folder, every_seconds)
    moments = job.keep_aggregate(compute_moments(deduped, col("features")), "position")
    feature_stats = with_feature_names(moments, CONNECTIONS.numeric).filter(
        col("n_rows") > 0
    )
    return feature_stats.select(
        "feature", "n_rows", "mean", "std_pop", "min_value", "max_value"
    )


def stream_new_categories(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Detect protocols, services and flags that are absent from the historical connections.

    Known values are filtered out first, so only connections with a new value enter the state store.
    """
    job = StreamJob.open(spark, "new-categories", folder, every_seconds)

    def load_known_values() -> DataFrame:
        connections = read_table(spark, tables, "net_connections")
        return unpivot_categories(connections, CONNECTIONS.categorical).distinct()

    known_values = broadcast_if_small(job.models.get_or_put("known", load_known_values))
    feed = stream_table(spark, tables, "conn_feed")
    new_values = (
        unpivot_categories(feed, CONNECTIONS.categorical, keep=["conn_id", "seen_at"])
        .join(known_values, ["column_name", "value"], "left_anti")
        .transform(drop_copies, "conn_id", "column_name")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("n_rows"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    return job.keep_aggregate(new_values, "column_name", "value")
