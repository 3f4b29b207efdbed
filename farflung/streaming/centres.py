"""Incremental updates of cluster centres from streaming connections."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from farflung.frames import collect_bounded, create_small_dataframe
from farflung.functions.columns import utc_day
from farflung.operators.counting import count_rows
from farflung.operators.models import CentreSet
from farflung.plans.presets import CONN_RAW
from farflung.sources.layouts import CONNECTIONS
from farflung.sources.sinks import ResultFolder
from farflung.sources.tables import Tables, stream_table
from farflung.streaming.copies import drop_copies
from farflung.streaming.models import live_connection_centres
from farflung.streaming.running import StreamJob

_STATE = "centre_id bigint, centre array<double>, weight bigint"


def stream_centre_updates(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Update the live centres once per UTC day of ``sent_at``, avoiding a full refit.

    Each centre starts with weight 1 and is the running mean of its initial value and its assigned
    rows. The stream writes deduplicated connections partitioned by day, and the days are applied
    in ascending order. The state after each day is keyed by date and cumulative row count, so a
    completed day is skipped unless late data has changed it or an earlier day.
    """
    job = StreamJob.open(spark, "centre-updates", folder, every_seconds)
    live = live_connection_centres(job, tables)
    if live.space.n_rows == 0:
        return create_small_dataframe(spark, [], _STATE)

    feed = CONN_RAW.usable(stream_table(spark, tables, "conn_feed"))
    events = feed.select(
        "conn_id", *CONNECTIONS.numeric, utc_day("sent_at").alias("sent_day")
    )
    apply_updates = partial(
        _apply_daily_updates, live, ResultFolder(spark, f"{job.folder}/centres")
    )
    return apply_updates(
        job.append(drop_copies(events, "conn_id"), ["sent_day"], apply_updates)
    )


def _apply_daily_updates(
    live: CentreSet, states: ResultFolder, filed: DataFrame
) -> DataFrame:
    spark = states.spark
    counts = dict(sorted(collect_bounded(count_rows(filed, "sent_day"), "days")))
    state_keys = {
        day: f"{day}-rows-{n}" for day, n in zip(counts, accumulate(counts.values()))
    }

    completed_keys = states.finished()
    last_day = max(
        (day for day, key in state_keys.items() if key in completed_keys), default=None
    )
    current = live
    weights = np.ones(len(live.ids), np.int64)
    if last_day:
        ids, centres, stored_weights = zip(
            *sorted(states.read(_STATE, state_keys[last_day]).collect())
        )
        current = replace(current, ids=list(ids), centres=np.array(centres))
        weights = np.array(stored_weights)

    for day in (day for day in state_keys if not last_day or day > last_day):
        current, weights = _update_centres(
            current, weights, filed.filter(col("sent_day") == day)
        )
        states.put(state_keys[day], _state_to_dataframe(spark, current, weights))
    return _state_to_dataframe(spark, current, weights)


def _update_centres(
    current: CentreSet, weights: np.ndarray, rows: DataFrame
) -> tuple[CentreSet, np.ndarray]:
    """Assign ``rows`` to clusters and update each centre's running mean and weight."""
    totals = (
        current.assign(rows)
        .select("cluster", posexplode(CONN_RAW.numbers()).alias("position", "value"))
        .groupBy("cluster", "position")
        .agg(count("*"), F.sum("value"))
    )
    centres = current.centres.copy()
    new_weights = weights.copy()
    for cluster, position, n_rows, total in totals.collect():
        new_weights[cluster] = weights[cluster] + n_rows
        centres[cluster, position] += (
            total - n_rows * centres[cluster, position]
        ) / new_weights[cluster]
    return replace(current, centres=centres), new_weights


def _state_to_dataframe(
    spark: SparkSession, current: CentreSet, weights: np.ndarray
) -> DataFrame:
    return create_small_dataframe(
        spark, zip(current.ids, current.centres.tolist(), weights.tolist()), _STATE
    )
