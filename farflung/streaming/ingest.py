"""Streaming ingestion of transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from farflung.sources.layouts import FACTS
from farflung.sources.lines import LOADED, REJECTED, classify_lines
from farflung.sources.tables import Tables, stream_table
from farflung.streaming.running import StreamJob


def stream_fact_line_ingest(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Ingest new transaction lines, quarantine invalid ones and return per-file audit metrics.

    A single stateless, shuffle-free stream appends both typed and quarantined rows to
    ``folder``/table, partitioned by ``outcome``, so each processed line is in exactly one
    partition. The audit metrics are computed from that table.
    """
    job = StreamJob.open(spark, "fact-ingest", folder, every_seconds)
    lines = classify_lines(stream_table(spark, tables, "fact_lines"), FACTS)
    lines_by_file = job.append(lines, ["outcome"]).groupBy("file_name")
    return lines_by_file.agg(
        count_if(col("outcome") == LOADED).alias("n_loaded"),
        count_if(col("outcome") == REJECTED).alias("n_rejected"),
        coalesce(F.sum("trans_qty"), lit(0)).alias("total_qty"),
        F.min("trans_dt").alias("min_trans_dt"),
        F.max("trans_dt").alias("max_trans_dt"),
    )
